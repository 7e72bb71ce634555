"""Fleet snapshot, connection, grading and status against the row model."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from landing_rows import raw_frame
from row_model import fleet_status as model_status
from row_model import normalize, registry
from shoal.operators import fleet as FL
from shoal.plans import status as st
from shoal.plans.context import Fleet

AS_OF = dt.datetime(2026, 3, 30)


def model_for(root):
    readings = []
    for rank, table in [(0, "telemetry_main"), (1, "telemetry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            dev, ts, loc, sensors, alerts, rid = normalize(r["doc"])
            readings.append(dict(source_rank=rank, device_id=dev, ts=ts, location=loc, sensors=sensors,
                                 alerts=alerts, record_id=rid))
    reg_rows = []
    for rank, table in [(0, "registry_main"), (1, "registry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            reg_rows.append((rank, r["device_key"], r["doc"]))
    settings = pq.read_table(f"{root}/sensor_settings.parquet").to_pylist()
    return model_status(readings, registry(reg_rows), settings, AS_OF)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fleet_status_matches_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r["device_id"]: (r["connection"], r["health"], r["status"])
           for r in st.status_frame(Fleet(spark, root), AS_OF).collect()}
    expected = model_for(root)
    assert set(got) == set(expected)
    diff = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not diff


def test_summary_laws(spark, data_root):
    s = st.fleet_summary(spark, f"{data_root}/sf0.01").first()
    assert s["online"] + s["offline"] == s["total"]
    assert s["ok"] + s["warning"] + s["critical"] == s["online"]


def test_connection_boundaries(spark):
    snap = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 29, 23, 59)), ("b", dt.datetime(2026, 3, 29, 23, 58, 59, 500000)),
         ("c", dt.datetime(2026, 3, 30, 0, 1, 1)), ("d", None)],
        "device_id string, ts timestamp_ntz")
    got = {r["device_id"]: r["connection"] for r in FL.connection_status(snap, AS_OF).collect()}
    assert got == {"a": "online", "b": "offline", "c": "offline", "d": "offline"}


def test_source_priority_beats_newer_reading(spark):
    # Made-up readings: the primary source's older row wins over a newer partner row.
    main = raw_frame(spark, ['{"_id":"1","device_id":"x","timestamp":"2026-03-29T10:00:00","sensors":{"ph":7}}'])
    partner = raw_frame(spark, ['{"_id":"2","device_id":"x","timestamp":"2026-03-29T11:00:00","sensors":{"ph":8}}'],
                        "partner", 1)
    from shoal.operators.normalize import normalize_telemetry
    latest = FL.latest_per_device(normalize_telemetry(main.unionByName(partner))).collect()
    assert len(latest) == 1 and latest[0]["source"] == "main" and latest[0]["sensors"] == {"ph": 7.0}


def test_grading_bounds(spark):
    snap = spark.createDataFrame(
        [("d", dt.datetime(2026, 3, 30), {"temperature": v}, []) for v in [26.0]],
        "device_id string, ts timestamp_ntz, sensors map<string,double>, alerts array<string>")
    cfg = spark.createDataFrame([("temperature", "T", "C", 0.0, 40.0, 26.0, 30.0)],
                                "sensor string, label string, unit string, min double, max double, "
                                "optimal_min double, optimal_max double")
    empty = spark.createDataFrame([], "device_id string, sensor string, min double, max double, optimal_min double, "
                                      "optimal_max double, critical_min double, critical_max double, "
                                      "min_value double, max_value double, is_empty boolean")
    values = [26.0, 30.0, 30.01, 40.0, 40.01, -0.01]
    expected = ["ok", "ok", "warning", "warning", "critical", "critical"]
    for v, e in zip(values, expected):
        s = snap.selectExpr("device_id", "ts", f"map('temperature', cast({v} as double)) as sensors", "alerts")
        g = FL.classify_measurements(FL.effective_thresholds(s, empty, cfg)).first()["grade"]
        assert g == e, (v, g)
