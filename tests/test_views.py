"""Dashboard views, previews and profiles against plain-Python computations."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from row_model import load, local_ts, normalize, registry
from shoal.plans import history as hist
from shoal.plans import registry as reg
from shoal.plans import status as st
from shoal.plans import trends as tr
from shoal.plans.context import Fleet


@pytest.fixture(scope="module")
def model(data_root):
    root = f"{data_root}/sf0.01"
    rows = []
    for rank, source, table in [(0, "main", "telemetry_main"), (1, "partner", "telemetry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            dev, ts, loc, sensors, alerts, rid = normalize(r["doc"])
            rows.append(dict(source=source, source_rank=rank, seq=r["seq"], device_id=dev, ts=ts, location=loc,
                             sensors=sensors, alerts=alerts, record_id=rid, doc=r["doc"]))
    reg_rows = []
    for rank, table in [(0, "registry_main"), (1, "registry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            reg_rows.append((rank, r["device_key"], r["doc"]))
    return dict(root=root, rows=rows, reg=registry(reg_rows), reg_rows=reg_rows)


def newest(rows, k):
    def key(r):
        return r["ts"] is not None, r["ts"] or dt.datetime.min, r["record_id"], r["seq"]

    return sorted(rows, key=key, reverse=True)[:k]


def json_number(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def test_silent_devices(spark, model):
    recent = set()
    for source in ("main", "partner"):
        recent |= {r["device_id"] for r in newest([r for r in model["rows"] if r["source"] == source], 2000)}
    latest = {}
    for r in model["rows"]:
        if r["device_id"] in ("", "unknown"):
            continue
        k = (-r["source_rank"], r["ts"] is not None, r["ts"] or dt.datetime.min, r["record_id"])
        if r["device_id"] not in latest or k > latest[r["device_id"]][0]:
            latest[r["device_id"]] = (k, r)
    expected = {}
    for d in model["reg"]:
        if d in recent:
            continue
        expected[d] = ("historical_fetch", latest[d][1]["ts"]) if d in latest else ("registry_fallback", None)
    got = {r["device_id"]: (r["kind"], r["ts"]) for r in st.silent_devices(spark, model["root"]).collect()}
    assert got == expected


def test_recent_history(spark, model):
    lo, hi = dt.datetime(2026, 3, 23), dt.datetime(2026, 3, 29, 23, 59, 59, 999999)
    exp_rows = []
    for source in ("main", "partner"):
        top = newest([r for r in model["rows"] if r["source"] == source], 2600)
        exp_rows += [(r["source"], r["seq"]) for r in top if r["ts"] is not None and lo <= r["ts"] <= hi]
    got = [(r["source"], r["seq"]) for r in hist.recent_history(spark, model["root"]).collect()]
    assert sorted(got) == sorted(exp_rows)


def test_fleet_page_order(spark, model):
    status = st.status_frame(Fleet(spark, model["root"])).collect()
    order = sorted(status, key=lambda r: (r["alias"] if r["registered"] else r["device_id"].lower(),
                                          r["device_id"]))
    page = st.fleet_page(spark, model["root"]).collect()
    assert [(r["position"], r["device_id"]) for r in page] == [(27 + i, r["device_id"])
                                                               for i, r in enumerate(order[27:36])]


def test_history_preview(spark, model):
    lo, hi = dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 15, 23, 59, 59, 999999)
    sel = [r for r in model["rows"] if r["ts"] is not None and r["device_id"] != "unknown" and lo <= r["ts"] <= hi]
    sel.sort(key=lambda r: (-r["ts"].timestamp(), r["source"], -r["seq"]))
    got = hist.history_preview(spark, model["root"]).collect()
    assert [r["ts"] for r in got] == [r["ts"] for r in sel[:500]]
    alias = {k: v[0] for k, v in model["reg"].items()}
    assert all(r["alias"] == alias.get(r["device_id"], r["device_id"]) for r in got)


def test_trailing_window(spark, model):
    rows = hist.trend_history(spark, model["root"]).collect()
    anchor = {}
    for r in rows:
        anchor[r["device_id"]] = max(anchor.get(r["device_id"], r["ts"]), r["ts"])
    expected = sorted((r["source"], r["seq"]) for r in rows if r["ts"] >= anchor[r["device_id"]] - dt.timedelta(hours=24))
    got = tr.trailing_window(spark, model["root"]).collect()
    assert sorted((r["source"], r["seq"]) for r in got) == expected
    assert all(r["anchor"] == anchor[r["device_id"]] for r in got)
