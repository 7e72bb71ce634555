"""Jobs parse the landed documents once: what they return no longer reads the landing tables."""

import pytest
from pyspark.sql import functions as F

from landing_rows import raw_frame
from shoal.operators.alarms import alarm_episodes
from shoal.operators.normalize import normalize_telemetry
from shoal.plans import history, status, trends


@pytest.mark.parametrize("job", [
    status.eligible_devices,
    trends.trend_smoothing, trends.trailing_window, history.trend_history, history.range_history,
])
def test_documents_are_parsed_once(spark, data_root, job):
    got = job(spark, f"{data_root}/sf0.001")
    assert not [f for f in got.inputFiles() if "telemetry" in f]
    assert got.count() > 0


def test_readings_without_measurements(spark):
    # Documents made up for the test.
    raw = raw_frame(spark, ['{"device_id":"a","timestamp":1700000000,"sensors":{"ph":7}}',
                            '{"device_id":"b","timestamp":1700000000,"sensors":5}', "no document"])
    short = normalize_telemetry(raw, measured=False)
    assert short.columns == ["source", "source_rank", "seq", "record_id", "device_id", "ts", "location"]
    assert short.collect() == normalize_telemetry(raw).select(*short.columns).collect()


def test_episodes_go_on_over_days_without_a_copy_of_all_readings(spark, tmp_path):
    # Gradings made up for the test: critical over midnight, well for a day, critical again.
    times = [("2026-03-01 23:00:00", 2), ("2026-03-01 23:30:00", 2), ("2026-03-02 00:10:00", 2),
             ("2026-03-02 09:00:00", 0), ("2026-03-03 09:00:00", 0), ("2026-03-05 09:00:00", 2),
             ("2026-03-09 09:00:00", 2)]
    rows = [("d", "main", i, str(i), t, "ph", float(i), s) for i, (t, s) in enumerate(times)]
    path = str(tmp_path / "graded")
    spark.createDataFrame(
        rows, "device_id string, source string, seq long, record_id string, ts string, sensor string, value double, severity int",
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz")).write.parquet(path)
    graded = spark.read.parquet(path)
    got = alarm_episodes(graded)
    assert sorted(got.inputFiles()) == sorted(graded.inputFiles())
    assert [(r["episode"], r["readings"], r["min_value"], r["max_value"], r["duration_s"])
            for r in got.orderBy("episode").collect()] == [(0, 3, 0.0, 2.0, 4200.0), (1, 2, 5.0, 6.0, 345600.0)]
