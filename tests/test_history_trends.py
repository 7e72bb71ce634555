"""History and trend jobs against plain-Python computations over the row model."""

import datetime as dt
import statistics

import pyarrow.parquet as pq
import pytest

from row_model import normalize, registry
from shoal.plans import history as hist
from shoal.plans import registry as reg
from shoal.plans import trends as tr

AS_OF = dt.datetime(2026, 3, 30)


@pytest.fixture(scope="module")
def model(data_root):
    root = f"{data_root}/sf0.01"
    rows = []
    for rank, source, table in [(0, "main", "telemetry_main"), (1, "partner", "telemetry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            dev, ts, loc, sensors, alerts, rid = normalize(r["doc"])
            rows.append(dict(source=source, source_rank=rank, seq=r["seq"], device_id=dev, ts=ts, location=loc,
                             sensors=sensors, alerts=alerts, record_id=rid))
    reg_rows = []
    for rank, table in [(0, "registry_main"), (1, "registry_partner")]:
        for r in pq.read_table(f"{root}/{table}.parquet").to_pylist():
            reg_rows.append((rank, r["device_key"], r["doc"]))
    valid = [r for r in rows if r["ts"] is not None and r["device_id"] != "unknown"]
    return dict(root=root, rows=rows, valid=valid, reg=registry(reg_rows))


def trend_model(valid):
    lo = AS_OF - dt.timedelta(days=7, hours=1)
    out = []
    for r in valid:
        s = r["sensors"]
        if not (lo <= r["ts"] <= AS_OF):
            continue
        if "temperature" in s and not (0 <= s["temperature"] <= 60):
            continue
        if "ph" in s and not (0 <= s["ph"] <= 14):
            continue
        if r["ts"] < dt.datetime(2020, 1, 1):
            continue
        s = dict(s)
        if "humedad" in s:
            v = s.pop("humedad")
            s.setdefault("humidity", v)
        out.append(dict(r, sensors=s))
    return out


def test_trend_history(spark, model):
    got = hist.trend_history(spark, model["root"]).collect()
    exp = trend_model(model["valid"])
    assert sorted((r["source"], r["seq"], tuple(sorted(r["sensors"].items()))) for r in got) == sorted(
        (r["source"], r["seq"], tuple(sorted(r["sensors"].items()))) for r in exp)
    ts = [r["ts"] for r in got]
    assert ts == sorted(ts)


def test_range_history_and_audit(spark, model):
    lo, hi = dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 15, 23, 59, 59, 999999)
    got = hist.range_history(spark, model["root"]).collect()
    exp = [r for r in model["valid"] if lo <= r["ts"] <= hi]
    assert len(got) == len(exp)
    audit = {r["source"]: r for r in hist.rejection_audit(spark, model["root"]).collect()}
    for source in ("main", "partner"):
        rows = [r for r in model["rows"] if r["source"] == source]
        inv = [r for r in rows if r["ts"] is None or r["device_id"] == "unknown"]
        ok = [r for r in rows if r not in inv and lo <= r["ts"] <= hi]
        a = audit[source]
        assert (a["loaded"], a["invalid"], a["valid"]) == (len(rows), len(inv), len(ok))
        assert a["valid"] + a["rejected"] == a["loaded"]
        assert a["invalid"] + a["device_filter"] + a["out_of_range"] == a["rejected"]


def test_merge_registries(spark, model):
    got = {r["device_id"]: (r["alias"], r["location"]) for r in reg.merge_registries(spark, model["root"]).collect()}
    assert got == {k: (v[0], v[1]) for k, v in model["reg"].items()}


def test_device_sensors_and_discovery(spark, model):
    got = {r["device_id"]: r["sensors"] for r in tr.device_sensors(spark, model["root"]).collect()}
    exp = {}
    for r in model["valid"]:
        exp.setdefault(r["device_id"], set()).update(k for k in r["sensors"] if k not in ("lat", "lon"))
    assert got == {k: sorted(v) for k, v in exp.items()}
    disc = {r["sensor"]: r["readings"] for r in tr.discover_sensors(spark, model["root"]).collect()}
    counts = {}
    for r in model["rows"]:
        for k in r["sensors"]:
            counts[k] = counts.get(k, 0) + 1
    assert disc == counts


def test_sensor_stats_and_means(spark, model):
    names = {k: v[0] for k, v in model["reg"].items()}
    series = {}
    for r in trend_model(model["valid"]):
        name = names.get(r["device_id"], r["device_id"])
        for k, v in r["sensors"].items():
            series.setdefault((k, name), []).append(v)
    got = {(r["sensor"], r["device_name"]): r for r in tr.sensor_stats(spark, model["root"]).collect()}
    assert set(got) == set(series)
    for key, values in series.items():
        g = got[key]
        assert g["n"] == len(values)
        assert g["median"] == pytest.approx(statistics.median(values))
        assert g["mean"] == pytest.approx(statistics.fmean(values))
    means = {(r["sensor"], r["device_name"]): r for r in tr.sensor_means(spark, model["root"]).collect()}
    for sensor in {k for k, _ in series}:
        allv = [v for (k, _), vs in series.items() if k == sensor for v in vs]
        assert means[(sensor, None)]["n"] == len(allv)
        assert means[(sensor, None)]["mean"] == pytest.approx(statistics.fmean(allv))


def test_moving_average_matches_rolling_mean(spark, model):
    rows = tr.moving_average(spark, model["root"]).collect()
    by_series = {}
    for r in rows:
        by_series.setdefault((r["sensor"], r["device_name"]), []).append(r)
    per_sensor = {}
    for (sensor, _), rs in by_series.items():
        per_sensor[sensor] = per_sensor.get(sensor, 0) + len(rs)
    for (sensor, _), rs in by_series.items():
        n = per_sensor[sensor]
        w = 5 if n < 1000 else 20 if n < 10000 else 50
        rs.sort(key=lambda r: (r["ts"], r["record_id"], r["source"], r["seq"]))
        for i, r in enumerate(rs):
            assert r["window"] == w
            if len(rs) <= w:
                assert r["sma"] is None
            else:
                frame = [x["value"] for x in rs[max(0, i - w + 1): i + 1]]
                assert r["sma"] == pytest.approx(sum(frame) / len(frame))


def test_quantiles_within_rank_error(spark, model):
    groups = {}
    for r in model["valid"]:
        for k, v in r["sensors"].items():
            groups.setdefault((r["device_id"], k), []).append(v)
    for r in tr.sensor_quantiles_approx(spark, model["root"]).collect():
        values = sorted(groups[(r["device_id"], r["sensor"])])
        n = len(values)
        assert r["n"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_alarm_episodes_are_runs_of_critical_readings(spark, model):
    from shoal.operators.alarms import alarm_episodes, graded_readings
    from shoal.plans.context import Fleet
    from shoal.plans.status import global_config

    f = Fleet(spark, model["root"])
    graded = graded_readings(f.valid_readings, f.device_thresholds, global_config(f))
    rows = graded.collect()
    series = {}
    for r in rows:
        series.setdefault((r["device_id"], r["sensor"]), []).append(r)
    expected = {}
    for key, rs in series.items():
        rs.sort(key=lambda r: (r["ts"], r["record_id"], r["source"], r["seq"]))
        run = []
        for r in rs + [None]:
            if r is not None and r["severity"] == 2:
                run.append(r)
                continue
            if run:
                n = sum(1 for k in expected if k[:2] == key)
                expected[(*key, n)] = (run[0]["ts"], run[-1]["ts"], len(run), min(x["value"] for x in run),
                                       max(x["value"] for x in run))
                run = []
    got = {(r["device_id"], r["sensor"], r["episode"]): (r["start_ts"], r["end_ts"], r["readings"], r["min_value"],
                                                          r["max_value"])
           for r in alarm_episodes(graded).collect()}
    assert got == expected
    assert expected
