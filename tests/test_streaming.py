"""Streaming jobs against their batch twins, including a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoal.plans import status as st
from shoal.plans.context import Fleet
from shoal.sources.readings import READING_COLUMNS
from shoal.streaming import jobs


def bag(df):
    rows = df.select(*READING_COLUMNS).collect()
    return sorted((tuple(sorted(r["sensors"].items())), r["source"], r["seq"], r["record_id"], r["device_id"],
                   r["ts"], r["date"], r["location"], tuple(r["alerts"])) for r in rows)


def test_stream_ingest_equals_batch_and_survives_restart(spark, data_root):
    base = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings, quarantine = jobs.stream_ingest(spark, base, root=root)
    first = bag(spark.read.parquet(readings))
    # A second run resumes from the checkpoint: nothing new, nothing repeated.
    jobs.stream_ingest(spark, base, root=root)
    again = bag(spark.read.parquet(readings))
    f = Fleet(spark, base)
    batch = bag(f.valid_readings)
    assert first == batch
    assert again == batch
    total = f.raw_telemetry.count()
    assert spark.read.parquet(readings).count() + spark.read.parquet(quarantine).count() == total


def test_stream_fleet_status_equals_batch(spark, data_root):
    base = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.stream_fleet_status(spark, base, root=root)
    cols = ["device_id", "connection", "health", "status", "alias", "location"]
    expected = st.status_frame(Fleet(spark, base))
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_stream_offline_matches_watermark_rule(spark, data_root):
    base = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = jobs.stream_offline(spark, base, root=root)
    got = {r["device_id"]: (r["last_ts"], r["silent_since"])
           for r in jobs.current_silences(spark.read.parquet(path)).collect()}
    valid = Fleet(spark, base).valid_readings
    last = {r["device_id"]: r["m"] for r in valid.groupBy("device_id").agg(F.max("ts").alias("m")).collect()}
    w = max(last.values()) - dt.timedelta(minutes=10)
    expected = {d: (t, t + dt.timedelta(seconds=60)) for d, t in last.items() if t < w - dt.timedelta(seconds=60)}
    assert got == expected
    # Restarting emits nothing twice.
    before = spark.read.parquet(path).count()
    jobs.stream_offline(spark, base, root=root)
    assert spark.read.parquet(path).count() == before
    assert os.path.isdir(os.path.join(root, "_checkpoints", "offline_alarms"))
