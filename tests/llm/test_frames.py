"""Picking saved rows by their ids without moving the rows themselves."""

import re

import pytest
from pyspark.sql import functions as F

from shoal.llm.exact_copies import drop_copies
from shoal.llm.frames import SAVED_ID, parted, picked
from shoal.llm.mixing import take_mix
from shoal.llm.repeats import drop_repeats

IDS = [0, 1, 5, 62, 63, 64, 127, 128, (3 << 33) + 63, (3 << 33) + 64]


def test_rows_are_picked_by_their_ids(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in [*IDS, 2, 65, 3 << 33]], f"{SAVED_ID} long, text string")
    chosen = spark.createDataFrame([(i, k) for i in IDS for k in range(1 + i % 2)], f"{SAVED_ID} long, copy int")
    found = picked(rows, chosen)
    assert found.columns == [SAVED_ID, "text", "copy"]
    assert sorted(map(tuple, found.collect())) == sorted((i, f"text {i}", k) for i in IDS for k in range(1 + i % 2))
    inside, outside = parted(rows, chosen.select(SAVED_ID))
    assert sorted(r[0] for r in inside.collect()) == sorted(IDS)
    assert sorted(r[0] for r in outside.collect()) == sorted([2, 65, 3 << 33])


@pytest.mark.parametrize("drop", [drop_copies, drop_repeats, take_mix])
def test_texts_that_stay_are_not_shuffled(spark, drop):
    docs = spark.createDataFrame([(i, f"some text with the number {i % 7}") for i in range(20)], "doc_id long, text string").withColumn("source", F.lit("s"))
    plan = drop(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [shiftright(" in plan
    assert not re.search(r"hashpartitioning\(_saved_row_id|SortMergeJoin \[row_id#\d+L\], \[row_id#\d+L\], LeftOuter", plan)
