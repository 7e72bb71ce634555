"""The stored readings table: loads that can run again, late readings, date pruning, distinct readings."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
import row_model as model

from shoal.plans import history
from shoal.sources.tables import read_table

COUNTED = ["source", "seq", "record_id", "device_id", "ts", "date", "location", "sensors", "alerts"]


def key(row):
    return tuple(tuple(sorted(v.items())) if isinstance(v, dict) else tuple(v) if isinstance(v, list) else v for v in row)


def rows_of(df):
    return Counter(key(r) for r in df.select(*COUNTED).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_trend_audit(spark, base):
    as_of = datetime(2026, 3, 23)
    expected = defaultdict(Counter)
    for source in ("main", "partner"):
        for r in read_table(spark, base, f"telemetry_{source}").select("doc").collect():
            device, t, _, s, _, _ = model.normalize(r.doc)
            expected[source][
                "invalid" if t is None or device == "unknown" else "after_cutoff" if t > as_of
                else "corrupt_clock" if t < datetime(2020, 1, 1) else "too_old" if t < as_of - timedelta(days=7, hours=1)
                else "impossible_temperature" if not 0 <= s.get("temperature", 0) <= 60
                else "impossible_ph" if not 0 <= s.get("ph", 0) <= 14 else "kept"] += 1
    kept = Counter(r.source for r in history.trend_history(spark, base, as_of).select("source").collect())
    for r in history.trend_audit(spark, base).collect():
        row = r.asDict()
        assert row.pop("loaded") == sum(expected[row["source"]].values()) and row["kept"] == kept[row["source"]]
        assert Counter({k: v for k, v in row.items() if k != "source" and v}) == expected[row["source"]]
