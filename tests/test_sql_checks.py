"""Jobs compared with their plain-SQL statements run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from shoal.plans import config as cfg

CASES = [
    ("validate_device_thresholds", cfg.VALIDATE_DEVICE_THRESHOLDS_SQL),
    ("validate_sensor_config", cfg.VALIDATE_SENSOR_CONFIG_SQL),
    ("delete_sensor_config", cfg.RETIRED_SENSOR_CONFIG_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_sql(spark, data_root, folder, name, sql):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    for table in ["bound_edits", "config_edits", "sensor_settings"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    expected = sorted(tuple(norm(v) for v in row) for row in rel.fetchall())
    got = sorted(tuple(norm(r[c]) for c in cols) for r in getattr(cfg, name)(spark, root).collect())
    assert got == expected
