"""Cut-off documents, JSON nulls and what edits leave as it was."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from shoal.operators import config as C
from shoal.operators.normalize import normalize_telemetry, parse_timestamps, resolve_device_ids
from shoal.operators.registry import merge_legacy_thresholds, normalize_thresholds
from shoal.sources.tables import Source
from shoal.streaming.jobs import current_silences

RAW = "source string, source_rank int, seq long, doc string"
REGISTRY = "source string, source_rank int, device_key string, doc string"
WHEN = datetime(2026, 3, 1, 12)


def test_every_prefix_of_a_document_is_malformed(spark):
    # Made up for the test and cut off on purpose.
    doc = '{"device_id": "tank-1", "timestamp": "2026-03-01T10:00:00", "sensors": {"ph": {"value": 7.1}}, "alerts": ["low"]}'
    raw = spark.createDataFrame([("main", 0, n, doc[:n]) for n in range(len(doc) + 1)], RAW)
    whole = len(doc)
    readings = normalize_telemetry(raw).where("ts is not null or device_id != 'unknown' or size(sensors) > 0")
    assert [(r.seq, r.device_id) for r in readings.collect()] == [(whole, "tank-1")]
    assert [r.seq for r in resolve_device_ids(raw).where("device_id != 'unknown'").collect()] == [whole]
    assert [r.seq for r in parse_timestamps(raw).where("ts is not null").collect()] == [whole]


def test_a_document_with_anything_after_it_is_malformed(spark):
    # Made up for the test and damaged on purpose.
    doc = '{"device_id": "tank-1", "timestamp": "2026-03-01T10:00:00", "sensors": {"ph": 7.1}}'
    tails = ["", " \n", " more", doc, "," + doc, "]", "] x", ",", ",null", "}"]
    raw = spark.createDataFrame([("main", 0, n, doc + tail) for n, tail in enumerate(tails)], RAW)
    assert {r.seq for r in normalize_telemetry(raw).where("ts is not null or device_id != 'unknown'").collect()} == {0, 1}
    assert {r.seq for r in resolve_device_ids(raw).where("device_id != 'unknown'").collect()} == {0, 1}
    assert {r.seq for r in parse_timestamps(raw).where("ts is not null").collect()} == {0, 1}


def test_a_payload_of_the_wrong_shape_keeps_the_other_fields(spark):
    raw = spark.createDataFrame([("main", 0, 1, '{"device_id": "tank-1", "sensors": [1, 2]}')], RAW)
    assert normalize_telemetry(raw).first().device_id == "tank-1"


def test_json_null_thresholds_keep_their_text(spark):
    raw = spark.createDataFrame([("main", 0, "a", '{"umbrales": {"ph_min": null}, "thresholds": {"ph_max": 8}}')], REGISTRY)
    assert {r.key: r.value_json for r in merge_legacy_thresholds(raw).collect()} == {"ph_min": "null", "ph_max": "8"}


def test_device_edits_lose_no_document_and_no_field(spark):
    raw = spark.createDataFrame([("main", 0, "old", '{"alias": "A", "note": null, "size": 3}')], REGISTRY)
    edits = spark.createDataFrame(
        [(1, "new", None, None, WHEN), (2, "old", "B", None, WHEN)],
        "edit_id long, device_id string, alias string, location string, requested_at timestamp_ntz")
    _, registry = C.upsert_devices(raw, edits, [Source("main", 0, None, "registry_main", True)])
    docs = {r.device_key: json.loads(r.doc) for r in registry.collect()}
    assert docs == {"new": {"_id": "new"}, "old": {"alias": "B", "note": None, "size": 3}}


def test_threshold_edits_copy_the_record_in_force(spark):
    doc = '{"umbrales": {"ph": {"min": 5, "max": 9, "unit": "pH", "note": "x", "label": "old"}}}'
    stored = normalize_thresholds(spark.createDataFrame([("main", 0, "a", doc)], REGISTRY))
    settings = spark.createDataFrame(
        [("ph", "pH", "pH", 0.0, 14.0, 6.0, 8.0), ("salinity", "S", "ppt", 0.0, 40.0, 10.0, 30.0)],
        "sensor string, label string, unit string, min double, max double, optimal_min double, optimal_max double")
    edits = spark.createDataFrame(
        [(1, "a", " PH", 1.0, 2.0, 3.0, 4.0, WHEN), (2, "a", "salinity", 1.0, 2.0, 3.0, 4.0, WHEN)],
        "edit_id long, device_id string, sensor string, critical_min double, min_value double, max_value double, "
        "critical_max double, requested_at timestamp_ntz")
    records, _ = C.upsert_device_thresholds(stored, settings, edits, edits.select("edit_id", F.lit("updated").alias("outcome")))
    after = {r.sensor: r for r in C.apply_threshold_records(stored, records).collect()}
    assert set(after) == {"ph", "salinity"}
    assert (after["ph"].min, after["ph"].max, after["ph"].critical_max) == (5.0, 9.0, 4.0)
    assert {k: v for k, v in after["ph"].extra.items() if k != "label"} == {"unit": "pH", "note": "x"}
    assert after["ph"].extra["label"] != "old"
    assert after["salinity"].extra["unit"] == "ppt" and after["salinity"].max == 40.0


def test_a_device_that_speaks_once_and_falls_silent_again_is_silent(spark):
    rows = [("a", WHEN, None), ("a", WHEN, datetime(2026, 3, 1, 13))]
    for order in (rows, rows[::-1]):
        alarms = spark.createDataFrame(order, "device_id string, last_ts timestamp_ntz, silent_since timestamp_ntz").coalesce(1)
        assert [r.device_id for r in current_silences(alarms).collect()] == ["a"]
