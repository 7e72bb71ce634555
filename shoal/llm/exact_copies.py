"""Exact copies by content-defined chunk recipes.

Every text is cut once, at places that its own content decides, into chunks of
about a thousand characters. Each distinct chunk moves once, to prove that its
64-bit identifier stands for one content only. From there on a document is its
recipe, the ordered list of chunk identifiers: a few bytes for each thousand
characters. Documents with equal recipes are copies, so long texts never move
to be compared with one another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import SAVED_ID, picked, saved, saved_id, with_row_id, with_saved_id
from shoal.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
# A chunk ends at the first punctuation mark after 1024 characters, after 8192 at the latest.
CHUNK = r"(?s).{1024}.{0,7167}?\p{P}|.{1024}.{7168}|.+"


def without(text: Column, chars: str) -> Column:
    """The text (null: empty) without the given characters."""
    out = F.coalesce(text, F.lit(""))
    for c in chars:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore: str = WHITE_SPACE,
    digests: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``row_id, id, keep_id, group_size, kept`` and the ``digests``.

    Texts are equal when they are identical without the characters of
    ``ignore``. Of equal texts the row with the most characters stays, then
    the one with the smallest id (null ids last), then the first such row, so
    exactly one row of each group is kept, repeated rows included. Null and
    empty texts are equal. ``digests`` are columns computed from the
    normalised text while it is read. ``row_id`` is the saved one if
    ``docs`` has it. Other columns of ``docs`` are not looked at.
    """
    digests = digests or {}
    rows = with_row_id(docs.select(*saved_id(docs), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "row_id")
    recipes = saved(
        rows.withColumn("norm", without(F.col("text"), ignore))
        .withColumn("chunks", F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0)))
        .select("row_id", "id", F.coalesce(F.length("text"), F.lit(0)).alias("n"),
                F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"), "chunks",
                *[make(F.col("norm")).alias(name) for name, make in digests.items()]),
        "recipes",
    )
    distinct = recipes.select(F.explode("chunks").alias("chunk")).groupBy(F.xxhash64("chunk").alias("h"), "chunk").agg(
        F.count(F.lit(1)).alias("n"))
    # Two contents under one identifier: n^2 / 2^65 of n distinct chunks, some hundreds in 100 TB.
    shared = distinct.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.collect_list("h"))
    # The recipe of a document with such a chunk is told apart by its whole text.
    exact = F.when(F.arrays_overlap("recipe", shared.scalar()), F.concat_ws("", "chunks")).otherwise("")
    keyed = saved(recipes.withColumn("exact", exact).drop("chunks"), "keyed")
    best = F.min(F.struct(-F.col("n"), F.col("id").isNull(), "id", "row_id")).alias("best")
    groups = keyed.groupBy("recipe", "exact").agg(best, F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups, ["recipe", "exact"]).select(
        "row_id", "id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"), *digests)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    rows = with_saved_id(docs)
    kept = find_copies(rows, id_col, text_col).where("kept").select(F.col("row_id").alias(SAVED_ID))
    return picked(rows, kept).select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays for it: texts are compared without white space."""
    found = find_copies(read_table(spark, base_dir, "documents"), digests={"text_sha256": lambda t: F.sha2(t, 256)})
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
