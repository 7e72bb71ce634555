"""Configuration edits, registry thresholds and exports."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from row_model import load, num, registry, thresholds
from shoal.operators import config as C
from shoal.plans import config as cfg
from shoal.plans import registry as reg


def test_normalize_thresholds_matches_model(spark, data_root):
    root = f"{data_root}/odd"
    rows = []
    for rank, table in [(0, "registry_main"), (1, "registry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            rows.append((rank, r["device_key"], r["doc"]))
    expected = {}
    for dev, (_, _, doc) in registry(rows).items():
        for sensor, rec in thresholds(doc).items():
            expected[(dev, sensor)] = ({k: num(rec.get(k)) for k in ("min", "max", "critical_min", "critical_max",
                                                                      "min_value", "max_value")}, not rec)
    got = {}
    for r in reg.normalize_thresholds(spark, root).collect():
        got[(r["device_id"], r["sensor"])] = (
            {k: r[k] for k in ("min", "max", "critical_min", "critical_max", "min_value", "max_value")}, r["is_empty"])
    assert got == expected


def test_validations(spark):
    # Change requests made up for the test, one per rule.
    edits = spark.createDataFrame(
        [(1, 1, " PH ", "pH", "", 0.0, 14.0, 6.5, 8.5), (2, 1, "x", "X", None, 0.0, 1.0, 0.0, 1.0),
         (3, 2, "y", "Y", "u", 0.0, 10.0, 0.0, 1.0), (4, 2, "z", "Z", "u", 5.0, 10.0, 4.0, 6.0)],
        "edit_id long, batch_id long, sensor string, label string, unit string, min double, max double, "
        "optimal_min double, optimal_max double")
    got = {r["edit_id"]: (r["sensor"], r["valid"], r["reason"]) for r in C.validate_sensor_config(edits).collect()}
    assert got == {1: ("ph", True, None), 2: ("x", False, "missing_field"), 3: ("y", True, None),
                   4: ("z", False, "bounds_order")}
    bounds = spark.createDataFrame(
        [(1, "d", "ph", 0.0, 0.0, 1.0, 10.0), (2, "d", "ph", 6.0, 6.5, 8.5, 9.0), (3, "d", "ph", 1.0, 2.0, 2.0, 3.0),
         (4, "d", "ph", 1.0, 2.0, 3.0, 3.0), (5, "d", "ph", None, 2.0, 3.0, 4.0)],
        "edit_id long, device_id string, sensor string, critical_min double, min_value double, max_value double, "
        "critical_max double")
    got = {r["edit_id"]: r["error"] for r in C.validate_device_thresholds(bounds).collect()}
    assert got == {1: "Crit Min >= Opt Min", 2: None, 3: "Opt Min >= Opt Max", 4: "Opt Max >= Crit Max",
                   5: "missing_bound"}


def test_upsert_sensor_config_simulated(spark, data_root):
    root = f"{data_root}/sf0.01"
    settings = {r["sensor"]: r for r in pq.read_table(f"{root}/sensor_settings.parquet").to_pylist()}
    edits = pq.read_table(f"{root}/config_edits.parquet").to_pylist()
    fields = ["label", "unit", "min", "max", "optimal_min", "optimal_max"]
    state = {k: {f: v[f] for f in fields} for k, v in settings.items()}
    for b in sorted({e["batch_id"] for e in edits}):
        batch = [e for e in edits if e["batch_id"] == b]
        ok = all(all(e[f] is not None for f in fields)
                 and e["min"] <= e["optimal_min"] <= e["optimal_max"] <= e["max"] for e in batch)
        if not ok:
            continue
        for e in sorted(batch, key=lambda e: (e["requested_at"], e["edit_id"])):
            state[e["sensor"].strip().lower()] = {f: e[f] for f in fields}
    got = {r["sensor"]: {f: r[f] for f in fields} for r in cfg.upsert_sensor_config(spark, root).collect()}
    assert got == state
    # Applying the same edits to the result changes nothing.
    once = cfg.upsert_sensor_config(spark, root)
    again, _ = C.upsert_sensor_config(once.withColumnRenamed("last_updated", "updated_at").drop("last_batch"),
                                      spark.read.parquet(f"{root}/config_edits.parquet"))
    assert sorted(again.select("sensor", *fields).collect()) == sorted(once.select("sensor", *fields).collect())


def test_upsert_devices_simulated(spark, data_root):
    root = f"{data_root}/odd"
    owners = {}
    for table, source, writable in [("registry_partner", "partner", False), ("registry_main", "main", True)]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            owners[r["device_key"]] = (source, writable)
    expected = {}
    for e in sorted(pq.read_table(f"{root}/device_edits.parquet").to_pylist(),
                    key=lambda e: (e["requested_at"], e["edit_id"])):
        if e["device_id"] not in owners:
            owners[e["device_id"]] = ("main", True)
            expected[e["edit_id"]] = ("main", "created")
        elif not owners[e["device_id"]][1]:
            expected[e["edit_id"]] = (owners[e["device_id"]][0], "rejected_read_only")
        else:
            expected[e["edit_id"]] = ("main", "updated")
    got = {r["edit_id"]: (r["source"], r["outcome"]) for r in cfg.upsert_devices(spark, root).collect()}
    assert got == expected


def test_overlay_keeps_other_fields(spark):
    # Registry documents and edits made up for the test.
    regs = spark.createDataFrame(
        [("main", 0, "a", '{"_id": "a", "alias": "A", "estado": "activo", "n": 1.50}'),
         ("partner", 1, "b", '{"_id": "b", "nombre": "B"}')],
        "source string, source_rank int, device_key string, doc string")
    edits = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "a", "New", None), (2, dt.datetime(2026, 1, 2), "c", None, "Pond 9"),
         (3, dt.datetime(2026, 1, 3), "b", "X", None)],
        "edit_id long, requested_at timestamp, device_id string, alias string, location string")
    from shoal.sources.tables import Source
    sources = [Source("main", 0, "t", "r", True), Source("partner", 1, "t2", "r2", False)]
    outcomes, registry_next = C.upsert_devices(regs, edits, sources)
    got = {r["edit_id"]: r["outcome"] for r in outcomes.collect()}
    assert got == {1: "updated", 2: "created", 3: "rejected_read_only"}
    docs = {r["device_key"]: r["doc"] for r in registry_next.collect()}
    assert json.loads(docs["a"]) == {"_id": "a", "alias": "New", "estado": "activo", "n": 1.5}
    assert json.loads(docs["c"]) == {"_id": "c", "location": "Pond 9"}
    assert docs["b"] == '{"_id": "b", "nombre": "B"}'


@pytest.mark.parametrize("name", ["delete_sensor_config", "resolve_sensor_config"])
def test_config_reads(spark, data_root, name):
    df = getattr(cfg, name)(spark, f"{data_root}/sf0.01")
    sensors = {r["sensor"] for r in df.collect()}
    stored = {r["sensor"] for r in pq.read_table(f"{data_root}/sf0.01/sensor_settings.parquet").to_pylist()}
    if name == "delete_sensor_config":
        assert sensors == stored - {"turbidity", "conductivity", "salinity"}
    else:
        assert sensors == stored
    assert load("{}") == {}
