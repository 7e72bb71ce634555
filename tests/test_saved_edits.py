"""Saved edits take effect, can be applied again, and leave all other text as it is."""

import json

import pytest

from shoal.functions.json_text import edited_document, members
from shoal.operators.registry import FLAT_SENSOR_ALIASES
from shoal.plans import config, status
from shoal.plans.context import Fleet
from shoal.sources.tables import read_table
from shoal.sources.versions import newest_version


def test_members_keep_their_text():
    text = ' {"a" :1.50, "b\\u00e9": {"x": [1e3, "}"]} ,"a":0.12345678901234567891, "n":null}\n'
    assert members(text) == [("a", '"a"', "1.50"), ("bé", '"b\\u00e9"', '{"x": [1e3, "}"]}'), ("a", '"a"', "0.12345678901234567891"),
                             ("n", '"n"', "null")]
    assert members("{}") == members(" { } ") == []
    assert members(None) is members("") is members("[1]") is members('{"a": 1') is members('{"a"}') is None


def test_edits_change_only_what_they_name():
    doc = ('{"_id": "a", "size": 1.50, "umbrales": {"PH": {"min": 5}, "oxygen": {"min": 1e3}, "temp_max": 30.0, "ph_offset": 2, "flat": 1},'
           ' "thresholds": {"ph_min": 6.0, "od_min": 4.10}, "alias": "old"}')
    found = edited_document(doc, {"alias": 'ne"w'}, {"ph": '{"min":7}', "temperature": '{"max":9}'}, FLAT_SENSOR_ALIASES)
    assert found == ('{"_id": "a", "size": 1.50, "umbrales": {"oxygen": {"min": 1e3}, "flat": 1, "ph": {"min":7}, "temperature": {"max":9}},'
                     ' "thresholds": {"od_min": 4.10}, "alias": "ne\\"w"}')
    assert edited_document(doc, {}, {}, {}) == doc
    assert json.loads(edited_document('{"umbrales": "none"}', {}, {"ph": "{}"}, {})) == {"umbrales": {"ph": {}}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_edits_take_effect(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    first = sorted(map(tuple, config.apply_fleet_edits(spark, base).collect()))
    saved = Fleet(spark, base, edited=True)
    # The saved tables are what each kind of edit gives by itself.
    columns = ["sensor", "label", "unit", "min", "max", "optimal_min", "optimal_max"]
    expected = config.upsert_sensor_config(spark, base).select(*columns)
    assert sorted(map(tuple, saved.sensor_settings.select(*columns).collect())) == sorted(map(tuple, expected.collect()))
    bounds = ["device_id", "sensor", "critical_min", "min_value", "max_value", "critical_max"]
    records = {tuple(r) for r in config.upsert_device_thresholds(spark, base).select(*bounds).collect()}
    stored = [tuple(r) for r in saved.device_thresholds.select(*bounds).collect()]
    assert records and records <= set(stored)
    keys = {r[:2] for r in records}
    assert sum((d, s.lower()) in keys for d, s, *_ in stored) == len(records)
    # Later jobs see the edits.
    later = {r.device_id: (r.alias, r.location, r.connection, r.status) for r in status.fleet_status(spark, base, edited=True).collect()}
    assert later == {r[0]: (r[1], *r[3:6]) for r in first}
    before = {r.device_id: r.alias for r in status.fleet_status(spark, base).collect()}
    assert any(before.get(r[0]) != r[1] for r in first)
    # Rejected edits have a reason, and untouched documents their text.
    assert newest_version(spark, base, "rejected_edits").where("reason is null").count() == 0
    edited = {r.device_id for t in ("device_edits", "bound_edits") for r in read_table(spark, base, t).select("device_id").collect()}
    for source in ("main", "partner"):
        old = {r.device_key: r.doc for r in read_table(spark, base, f"registry_{source}").collect()}
        new = {r.device_key: r.doc for r in saved.table(f"registry_{source}").collect()}
        assert set(old) <= set(new) and all(new[k] == d for k, d in old.items() if k not in edited)
    # The same edits on top of the saved versions change nothing.
    assert sorted(map(tuple, config.apply_fleet_edits(spark, base, edited=True).collect())) == first
