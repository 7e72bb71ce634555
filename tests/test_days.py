"""Day-by-day reports against plain computations over small fleets with late, repeated and tied readings."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
import row_model as model

from shoal.plans import registry as registry_jobs
from shoal.plans import status, trends
from shoal.sources.tables import read_table

GRADES = {0: "ok", 1: "warning", 2: "critical", None: "ungraded"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fleet(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def readings(spark, fleet):
    """Valid readings as the row model sees them: rank, seq, device, time, location, sensors, alerts, record id."""
    rows = []
    for rank, source in enumerate(("main", "partner")):
        for r in read_table(spark, fleet, f"telemetry_{source}").select("seq", "doc").collect():
            n = model.normalize(r.doc)
            if n[1] is not None and n[0] != "unknown":
                rows.append((rank, r.seq, *n))
    return rows


@pytest.fixture(scope="module")
def graded(spark, fleet):
    """The registry, and the grade of one value of a device: 0, 1, 2, or None without bands."""
    registry = {}
    for source in ("main", "partner"):
        for r in read_table(spark, fleet, f"registry_{source}").collect():
            if r.device_key:
                registry.setdefault(r.device_key, r.doc)
    own = {k: {s.lower(): rec for s, rec in sorted(model.thresholds(model.load(d) or {}).items())} for k, d in registry.items()}
    settings = {r.sensor.lower(): r.asDict() for r in read_table(spark, fleet, "sensor_settings").collect()}

    def grade(device, sensor, value):
        record = own.get(device, {}).get(sensor.lower())
        if record is not None:
            return model.grade(value, record, True) if record else None
        return model.grade(value, settings[sensor.lower()], False) if sensor.lower() in settings else None

    return registry, grade


def test_fleet_status_history(spark, fleet, readings, graded):
    registry, grade = graded
    found = {r.day: tuple(r)[1:] for r in status.fleet_status_history(spark, fleet).collect()}
    assert sorted(found) == [date(2026, 3, 2) + timedelta(days=i) for i in range(28)]
    for day, counters in found.items():
        end, latest = datetime(day.year, day.month, day.day) + timedelta(days=1), {}
        for rank, seq, device, ts, _, sensors, alerts, record in readings:
            if ts <= end and device:
                latest[device] = max(latest.get(device, ((-9,),)), ((-rank, ts, record, seq), sensors, alerts), key=lambda x: x[0])
        count = Counter()
        for device, ((_, ts, _, _), sensors, alerts) in latest.items():
            worst = max([grade(device, s, v) or 0 for s, v in sensors.items()], default=0)
            health = "critical" if alerts else GRADES[worst]
            count["last_" + health] += 1
            if end - ts <= timedelta(seconds=60):
                count["online"] += 1
                count[health] += 1
        total = len(set(latest) | set(registry))
        assert counters == (total, count["online"], total - count["online"], count["ok"], count["warning"], count["critical"],
                            count["last_warning"], count["last_critical"])


def uptime(times, start, end):
    """Seconds online, outages, the longest and when it began, by walking through the readings."""
    gaps, at, online = [], start, timedelta()
    for t in sorted(times):
        a, z = max(t, start), min(t + timedelta(seconds=60), end)
        if a < z:
            if a > at:
                gaps.append((a - at, at))
            online += max(timedelta(), z - max(a, at))
            at = max(at, z)
    if at < end:
        gaps.append((end - at, at))
    longest = max(gaps, key=lambda g: (g[0], start - g[1]), default=(timedelta(), None))
    return online.total_seconds(), len(gaps), longest[0].total_seconds(), longest[1]


def test_device_uptime(spark, fleet, readings, graded):
    times = defaultdict(list)
    for r in readings:
        times[r[2]].append(r[3])
    start, end = datetime(2026, 3, 2), datetime(2026, 3, 30)
    found = {r.device_id: r for r in status.device_uptime(spark, fleet).collect()}
    assert set(found) == set(times) | set(graded[0])
    for device, r in found.items():
        online, outages, longest, began = uptime(times[device], start, end)
        assert (r.online_seconds, r.outages, r.longest_outage_seconds, r.longest_outage_start) == (
            pytest.approx(online, abs=1e-6), outages, pytest.approx(longest, abs=1e-6), began), device
        assert r.uptime == pytest.approx(online / (end - start).total_seconds())


def test_uptime_at_the_edges(spark):
    from shoal.operators.days import device_uptime

    start, end = datetime(2026, 3, 2), datetime(2026, 3, 2, 1)
    rng = random.Random(5)
    times = {
        "gapless": [start + timedelta(seconds=60 * i) for i in range(60)],
        "early": [start - timedelta(seconds=30)], "just too early": [start - timedelta(seconds=60)], "at the end": [end],
        "repeated": [start + timedelta(seconds=s) for s in (100, 100, 100.5, 220)],
        **{f"random {i}": [start + timedelta(seconds=rng.uniform(-90, 3700)) for _ in range(40)] for i in range(20)},
    }
    rows = spark.createDataFrame([(d, t) for d, ts in times.items() for t in ts], "device_id string, ts timestamp_ntz")
    for r in device_uptime(rows, rows.limit(0), start, end).collect():
        online, outages, longest, began = uptime(times[r.device_id], start, end)
        assert (r.online_seconds, r.outages, r.longest_outage_seconds, r.longest_outage_start) == (
            pytest.approx(online, abs=1e-6), outages, pytest.approx(longest, abs=1e-6), began), r.device_id


def test_daily_sensor_summary(spark, fleet, readings, graded):
    _, grade = graded
    distinct = {(r[0], r[2], r[3], r[4], tuple(sorted(r[5].items())), tuple(r[6])) for r in readings}
    values = defaultdict(list)
    for _, device, ts, _, sensors, _ in distinct:
        s = dict(sensors)
        if ts >= datetime(2020, 1, 1) and 0 <= s.get("temperature", 0) <= 60 and 0 <= s.get("ph", 0) <= 14:
            if "humedad" in s:
                s.setdefault("humidity", s["humedad"])
                del s["humedad"]
            for sensor, v in s.items():
                values[device, sensor, ts.date()].append(v)
    found = {(r.device_id, r.sensor, r.date): r for r in trends.daily_sensor_summary(spark, fleet).collect()}
    assert set(found) == set(values)
    for k, v in values.items():
        r, grades = found[k], Counter(GRADES.get(grade(k[0], k[1], x)) for x in v)
        assert (r.n, r.min, r.max, r["mean"]) == (len(v), min(v), max(v), pytest.approx(sum(v) / len(v)))
        assert {g: r[g] for g in ("ok", "warning", "critical", "ungraded") if r[g]} == dict(grades), k


def test_integration_checklist(spark, fleet):
    expected = Counter()
    for source in ("main", "partner"):
        for r in read_table(spark, fleet, f"telemetry_{source}").select("doc").collect():
            device, _, _, sensors, _, _ = model.normalize(r.doc)
            doc = model.load(r.doc)
            expected[source, "timestamp"] += isinstance(doc, dict) and model.local_ts(doc.get("timestamp")) is not None
            expected[source, "device_id"] += device != "unknown"
            expected[source, "sensors"] += bool(sensors)
        for r in read_table(spark, fleet, f"registry_{source}").collect():
            doc = model.load(r.doc)
            expected[source, "registry_id"] += r.device_key != ""
            expected[source, "registry_alias"] += isinstance(doc, dict) and bool(model.nonempty(doc.get("alias")) or model.nonempty(doc.get("nombre")))
    rows = registry_jobs.integration_checklist(spark, fleet).collect()
    assert {(r.source, r["item"]): r.passed for r in rows} == dict(expected)
    for r in rows:
        table = "registry" if r["item"].startswith("registry") else "telemetry"
        assert r.total == r.passed + r.failed == read_table(spark, fleet, f"{table}_{r.source}").count()
