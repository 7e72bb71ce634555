"""Landing rows for tests."""


def raw_frame(spark, docs, source="main", rank=0):
    """Telemetry landing rows from a list of JSON texts."""
    rows = [(source, rank, i, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "source string, source_rank int, seq long, doc string")
