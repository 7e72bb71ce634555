"""Structured Streaming jobs over landed telemetry.

Telemetry tables are read as file streams with a fixed schema; every job keeps
a checkpoint, so a stopped job restarts where it left off. Outputs and
checkpoints live under :func:`shoal.sources.sinks.output_root`, in a folder
named after the landing folder so two deployments never share state.

* :func:`stream_ingest` appends normalized valid readings (partitioned by
  date) and quarantines the rest, exactly once, through file sinks.
* :func:`stream_fleet_status` keeps each device's latest reading in streaming
  state and regrades the fleet in every micro-batch against thresholds read
  fresh, rewriting the status table.
* :func:`stream_offline_devices` raises a staleness alarm per device with an
  event-time watermark and per-device state with event-time timeouts.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shoal.functions.params import TimeLike, epoch_micros
from shoal.functions.times import DEFAULT_OFFSET
from shoal.operators import fleet as FL
from shoal.operators.normalize import normalize_telemetry
from shoal.plans.context import REPORT_AS_OF, Fleet
from shoal.sources.readings import READING_COLUMNS
from shoal.sources.sinks import output_root
from shoal.sources.tables import table_path

LANDING_SCHEMA = "seq long, landed_at timestamp, doc string"

# Range of the watermark column: from one second after the epoch to the
# start of 2262 (the end of pandas' nanosecond range), in microseconds.
EVENT_MIN_US = 1_000_000
EVENT_MAX_US = 9_214_646_400_000_000



def stream_root(spark: SparkSession, base_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "streams", tag)


def telemetry_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed telemetry of every source as one stream (``source, source_rank, seq, landed_at, doc``)."""
    fleet = Fleet(spark, base_dir)
    frames = []
    for s in fleet.sources:
        if not s.telemetry_table:
            continue
        reader = spark.readStream.schema(LANDING_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = table_path(base_dir, s.telemetry_table)
        if not os.path.isdir(path):
            # A table landed as one file: watch its folder for files of that name.
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        frames.append(
            reader.parquet(path).select(
                F.lit(s.name).alias("source"), F.lit(s.rank).cast("int").alias("source_rank"),
                "seq", "landed_at", "doc")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_ingest(spark: SparkSession, base_dir: str, offset: str = DEFAULT_OFFSET,
                  root: str | None = None) -> tuple[str, str]:
    """Run the streaming ingest until all landed documents are processed.

    Valid readings are appended to ``<root>/readings`` (partitioned by local
    date) and the rest to ``<root>/quarantine``, each through a file sink with
    its own checkpoint: a restart resumes exactly once. Late rows are kept (no
    watermark is involved). Returns the two table paths.
    """
    root = root or stream_root(spark, base_dir)
    norm = normalize_telemetry(telemetry_stream(spark, base_dir), offset, keep=["doc"])
    reason = F.when(F.col("ts").isNull(), F.lit("invalid_time")).when(
        F.col("device_id") == F.lit("unknown"), F.lit("unknown_device"))
    tagged = norm.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).withColumn("date", F.to_date("ts")).select(*READING_COLUMNS)
    bad = tagged.filter(F.col("reason").isNotNull()).select("source", "seq", "doc", "reason")
    paths = {}
    queries = []
    for name, df, parts in [("readings", valid, ["date"]), ("quarantine", bad, [])]:
        path = os.path.join(root, name)
        w = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(root, "_checkpoints", name))
            .outputMode("append")
            .trigger(availableNow=True)
        )
        if parts:
            w = w.partitionBy(*parts)
        queries.append(w.start())
        paths[name] = path
    for q in queries:
        q.awaitTermination()
    return paths["readings"], paths["quarantine"]


def stream_ingest_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming ingest; returns the readings table as committed by the file sink."""
    readings, _ = stream_ingest(spark, base_dir)
    return spark.read.parquet(readings).select(*READING_COLUMNS)


def stream_fleet_status(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF,
                        timeout_s: float = FL.DEFAULT_TIMEOUT_S, root: str | None = None) -> DataFrame:
    """Keep each device's latest reading in streaming state and rewrite the
    graded status table in every micro-batch.

    The latest reading per device is a streaming aggregation (``max_by`` on
    source priority, time and record id), so a late row never replaces a newer
    one and an earlier source keeps priority whatever the landing order.
    Registries and thresholds are read again in every micro-batch.
    """
    from shoal.plans.status import global_config

    root = root or stream_root(spark, base_dir)
    status_path = os.path.join(root, "fleet_status")
    readings = normalize_telemetry(telemetry_stream(spark, base_dir))
    latest = FL.latest_per_device(readings)

    def regrade(batch: DataFrame, batch_id: int) -> None:
        fleet = Fleet(batch.sparkSession, base_dir)
        snap = FL.fleet_snapshot(batch, fleet.devices)
        status = FL.fleet_status(snap, fleet.device_thresholds, global_config(fleet), as_of, timeout_s)
        status.write.mode("overwrite").parquet(status_path)

    q = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(regrade)
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "fleet_status"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(status_path)


def _silence_tracker(timeout_ms: int):
    """Per-device state handler: remember the last reading time, raise the alarm
    when the watermark passes it by ``timeout_ms``, clear it when the device
    reports again."""

    def handle(key, batches, state):
        device = key[0]
        if state.hasTimedOut:
            last_us, _ = state.get
            state.update((last_us, True))
            last = pd.Timestamp(last_us, unit="us")
            yield pd.DataFrame({"device_id": [device], "last_ts": [last],
                                "silent_since": [last + pd.Timedelta(milliseconds=timeout_ms)]})
            return
        newest = None
        for b in batches:
            m = int(b["event_us"].max())
            newest = m if newest is None else max(newest, m)
        last_us, alarmed = state.get if state.exists else (None, False)
        if newest is not None and (last_us is None or newest > last_us):
            if alarmed:
                # The device spoke again: close the silence with an empty alarm row.
                yield pd.DataFrame({"device_id": [device], "last_ts": [pd.Timestamp(newest, unit="us")],
                                    "silent_since": [pd.NaT]})
            last_us, alarmed = newest, False
        state.update((last_us, alarmed))
        if not alarmed:
            state.setTimeoutTimestamp(max(last_us // 1000 + timeout_ms, 1))

    return handle


def stream_offline(spark: SparkSession, base_dir: str, timeout_s: float = FL.DEFAULT_TIMEOUT_S,
                   watermark: str = "10 minutes", root: str | None = None) -> str:
    """Run the staleness alarm until all landed documents are processed; returns
    the path of its append-only alarm table (one row per silence, plus a row
    with null ``silent_since`` when a silent device reports again)."""
    root = root or stream_root(spark, base_dir)
    path = os.path.join(root, "offline_alarms")
    readings = normalize_telemetry(telemetry_stream(spark, base_dir), measured=False)
    valid = readings.filter(F.col("ts").isNotNull() & (F.col("device_id") != F.lit("unknown")))
    # Watermarks need an instant; the naive local time is carried as if it were UTC.
    # The watermark column is an instant. Streaming watermarks start at the
    # epoch, so a reading before 1970 (an unsynchronized clock) would count as
    # late and be dropped: the watermark column is clamped into the range the
    # Python side can hold, while the state keeps the exact time in event_us.
    micros = epoch_micros(F.col("ts"))
    clamped = F.least(F.greatest(micros, F.lit(EVENT_MIN_US)), F.lit(EVENT_MAX_US))
    events = valid.select(
        "device_id",
        F.timestamp_micros(clamped).alias("event_time"),
        micros.alias("event_us"),
    ).withWatermark("event_time", watermark)
    timeout_ms = int(timeout_s * 1000)
    alarms = events.groupBy("device_id").applyInPandasWithState(
        _silence_tracker(timeout_ms),
        outputStructType="device_id string, last_ts timestamp_ntz, silent_since timestamp_ntz",
        stateStructType="last_us long, alarmed boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    q = (
        alarms.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "offline_alarms"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return path


def current_silences(alarms: DataFrame) -> DataFrame:
    """Devices silent now: each device's latest alarm row, when it is an alarm.

    A device that spoke once between two silences has a clearing row and an
    alarm with the same ``last_ts``; the alarm came after it.
    """
    order = F.struct("last_ts", F.col("silent_since").isNotNull())
    latest = alarms.groupBy("device_id").agg(F.max_by(F.struct("last_ts", "silent_since"), order).alias("_a"))
    return latest.select("device_id", "_a.last_ts", "_a.silent_since").filter(F.col("silent_since").isNotNull())


def stream_offline_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    path = stream_offline(spark, base_dir)
    return current_silences(spark.read.parquet(path))
