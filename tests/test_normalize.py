"""Normalization of raw telemetry documents: dialects, time encodings, payloads."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from landing_rows import raw_frame
from row_model import normalize
from shoal.operators.normalize import coerce_sensor_values, normalize_telemetry, parse_timestamps

# Documents made up for the test, covering both dialects and odd shapes.
DOCS = [
    '{"_id":"r1","device_id":"d1","timestamp":"2026-02-02T10:30:00","location":"Tank 1","sensors":{"temperature":27,"ph":7.0}}',
    '{"_id":"r2","dispositivo_id":"d2","timestamp":"2026-02-02T13:30:00Z","ubicacion":"Pond 2",'
    '"datos":{"temperatura":{"value":31},"oxigeno":{"value":"5.5"}}}',
    '{"_id":"r3","metadata":{"device_id":"d3"},"timestamp":1770039000,"sensors":{},"datos":{" OD ":6},"alerts":"pump"}',
    '{"_id":"r4","device_id":"","dispositivo_id":"d4","timestamp":{"$date":1770039000000},'
    '"sensors":{"temperature":1,"Temp":2,"on":true,"ph":"7","relay":{"value":true}}}',
    '{"_id":"r5","timestamp":"garbage","sensors":{"ph":null}}',
    '[{"_id":"x"}]',
    '{"_id":"r7","device_id":"d7","timestamp":"2026-02-02T10:30:00","datos":[1,2]}',
    '{"_id":"r8","device_id":"d8","timestamp":"2026',
    '{"_id":9,"device_id":"d9","timestamp":{"$date":{"$numberLong":"1"}},"sensors":{"ph":7.1,"PH ":NaN}}',
    '{"device_id":"d10","timestamp":"2026/02/02 10:30:00","sensors":{"ph":7},"alerts":["a",1]}',
    '{"_id":"r11","device_id":"d11","timestamp":"2026-02-02T10:30:00+02:00","sensors":{"ph":7},"alerts":{"k":1}}',
    '{"_id":"r12","device_id":"d12","timestamp":0,"location":"","ubicacion":"U","sensors":{"ph":7}}',
    '{"_id":"r13","device_id":"d13","timestamp":100000000000,"sensors":{"ph":7},"alerts":""}',
    '{"_id":"r14","device_id":"d14","timestamp":100000000001,"sensors":{"ph":{"value":"abc"},"tss":{"value":null}}}',
]


def rows_by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def test_dialects_and_payloads(spark):
    got = rows_by_seq(normalize_telemetry(raw_frame(spark, DOCS)))
    assert got[0]["device_id"] == "d1" and got[0]["location"] == "Tank 1"
    assert got[0]["sensors"] == {"temperature": 27.0, "ph": 7.0}
    assert got[0]["ts"] == dt.datetime(2026, 2, 2, 10, 30)
    assert got[1]["device_id"] == "d2" and got[1]["location"] == "Pond 2"
    assert got[1]["sensors"] == {"temperature": 31.0, "oxygen": 5.5}
    assert got[1]["ts"] == dt.datetime(2026, 2, 2, 10, 30)
    assert got[2]["device_id"] == "d3" and got[2]["sensors"] == {"oxygen": 6.0}
    assert got[2]["alerts"] == ["pump"] and got[2]["location"] == "Sin Asignar"
    assert got[3]["device_id"] == "d4"
    # The last valid spelling of temperature wins; bare strings and booleans drop.
    assert got[3]["sensors"] == {"temperature": 2.0, "relay": 1.0}
    assert got[4]["device_id"] == "unknown" and got[4]["ts"] is None and got[4]["sensors"] == {}


def test_malformed_documents_are_rows_with_null_time(spark):
    got = rows_by_seq(normalize_telemetry(raw_frame(spark, DOCS)))
    assert got[5]["device_id"] == "unknown" and got[5]["ts"] is None and got[5]["record_id"] == ""
    assert got[6]["device_id"] == "d7" and got[6]["ts"] is None and got[6]["sensors"] == {}
    assert got[7]["device_id"] == "unknown" and got[7]["ts"] is None


def test_time_encodings(spark):
    got = rows_by_seq(normalize_telemetry(raw_frame(spark, DOCS)))
    assert got[8]["ts"] is None  # only one $date wrapper is removed
    assert got[8]["record_id"] == "9"
    # NaN wins the collision for ph and is then dropped.
    assert got[8]["sensors"] == {}
    assert got[9]["ts"] == dt.datetime(2026, 2, 2, 7, 30)
    assert got[10]["ts"] == dt.datetime(2026, 2, 2, 5, 30)
    assert got[11]["ts"] == dt.datetime(1969, 12, 31, 21, 0)
    assert got[11]["location"] == "U"
    assert got[12]["ts"] is None
    assert got[13]["ts"] == dt.datetime(1973, 3, 3, 6, 46, 40, 1000)


def test_alerts(spark):
    got = rows_by_seq(normalize_telemetry(raw_frame(spark, DOCS)))
    assert got[9]["alerts"] == ["a", "1"]
    assert got[10]["alerts"] == []
    assert got[12]["alerts"] == [""]


def test_parse_timestamps_flags_instants(spark):
    got = rows_by_seq(parse_timestamps(raw_frame(spark, DOCS)))
    assert got[0]["zoned"] is False and got[1]["zoned"] is True
    assert got[4]["zoned"] is None and got[4]["raw"] == '"garbage"'
    assert got[5]["raw"] is None  # not a JSON object


def test_dropped_entry_count(spark):
    got = rows_by_seq(coerce_sensor_values(raw_frame(spark, DOCS)))
    assert got[3]["dropped"] == 3  # "on", "ph" text, and the overwritten temperature
    assert got[13]["dropped"] == 2


@pytest.mark.parametrize("table", ["telemetry_main", "telemetry_partner"])
def test_matches_row_model_on_odd_tables(spark, data_root, table):
    path = f"{data_root}/odd/{table}.parquet"
    t = pq.read_table(path).to_pylist()
    raw = spark.read.parquet(path).selectExpr("'s' as source", "0 as source_rank", "seq", "doc")
    got = normalize_telemetry(raw).collect()
    assert len(got) == len(t)
    expected = {}
    for r in t:
        expected.setdefault(r["seq"], set()).add(_key(normalize(r["doc"])))
    mismatches = []
    for r in got:
        k = _key((r["device_id"], r["ts"], r["location"], r["sensors"], r["alerts"], r["record_id"]))
        if k not in expected[r["seq"]]:
            mismatches.append((r["seq"], k, expected[r["seq"]]))
    assert not mismatches[:5]


def _key(row):
    dev, ts, loc, sensors, alerts, rid = row
    s = tuple(sorted((k, round(v, 9)) for k, v in sensors.items() if not math.isnan(v)))
    return dev, ts, loc, s, tuple(alerts), rid
