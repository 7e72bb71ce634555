"""The language of texts, from the language of each of their words.

A linear-chain conditional random field labels every word, so a text that
switches between languages is seen part by part; the language that most of its
words are in names the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.chains import Chain, by_text, tokens_of
from shoal.llm.tokens import slices
from shoal.sources.tables import read_table

TRAINING_TEXTS = 2000
TRAINING_CHARS = 8_000
UNKNOWN = "und"


def some_rows(rows: DataFrame, most: int, order: Column) -> DataFrame:
    """At most ``most`` rows, chosen evenly by a hash."""
    share = most / max(1, rows.count())
    return rows.where(F.pmod(order, F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))).limit(most)


def stretch(text: str, most: int) -> Column:
    """The texts of column ``text``; of one longer than ``most`` characters a stretch of that length from a place that its hash gives."""
    spare = F.greatest(F.length(text) - most, F.lit(0))
    return F.substring(F.col(text), (F.pmod(F.xxhash64(text), spare + 1) + 1).cast("int"), F.lit(most))


def fit_languages(texts: DataFrame, most: int = TRAINING_TEXTS, longest: int = TRAINING_CHARS) -> Chain:
    """Learn from ``text`` and ``lang`` of at most ``most`` texts, and of at most ``longest`` characters of each.

    Each word counts as one of its text's language. Rows without a text or
    language teach nothing; without any row there is no language to find.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    some = some_rows(known.select("text", "lang"), most, F.xxhash64("text"))
    rows = some.select(stretch("text", longest).alias("text"), "lang").toArrow().combine_chunks()
    labels = sorted(set(rows.column("lang").to_pylist()))
    chain = Chain(labels or [UNKNOWN])
    if len(labels) > 1:
        words, codes, starts = tokens_of(pa.array(rows.column("text").to_pylist(), pa.string()))
        which = {x: i for i, x in enumerate(labels)}
        of_text = np.array([which[x] for x in rows.column("lang").to_pylist()])
        chain.fit(words, codes, starts, np.repeat(of_text, np.diff(starts)))
    return chain


def identify_languages(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each text: ``doc_id, lang_pred, score, shares``.

    ``shares`` has the part of the words in each language, ``score`` the
    largest one. Texts that are null or have no letter are ``und`` with score 0.
    Each row of ``docs`` gives one row.
    """
    names = pa.array(chain.labels)
    kinds = pa.map_(pa.string(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                p, starts = chain.label(part.column("text"))
                share = by_text(p, starts) / np.maximum(1, np.diff(starts))[:, None]
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                share[~letters] = 0
                best = pa.array(np.where(letters, share.argmax(1), -1))
                found = pc.fill_null(names.take(pc.if_else(pc.less(best, 0), None, best)), UNKNOWN)
                k = len(names)
                shares = pa.MapArray.from_arrays(
                    pa.array(np.arange(0, len(share) * k + 1, k), pa.int32()),
                    names.take(pa.array(np.tile(np.arange(k), len(share)))), pa.array(share.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), found, pa.array(np.clip(share.max(1), 0, 1)), shares.cast(kinds)],
                    ["doc_id", "lang_pred", "score", "shares"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), letters).mapInArrow(
        run, "doc_id long, lang_pred string, score double, shares map<string, double>")


def fold(count: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, base_dir, "documents")
    chain = fit_languages(docs.where(fold(4) != 2).select("text", "lang"))
    found = identify_languages(docs, chain)
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
