"""Toxic spans and toxicity scores of texts.

Labels say which documents are toxic, not which words. Words that begin like
words found in many toxic and hardly any clean documents count as toxic tokens
there. A linear-chain conditional random field learns from these tokens; the
forward-backward marginals of a document's words give its offending spans and,
through a logistic curve fitted to the labelled documents, its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from shoal.llm.chains import UNSPACED_START, Chain, by_text, pieces, tokens_of
from shoal.llm.languages import fold, some_rows, stretch
from shoal.llm.tokens import slices
from shoal.sources.tables import read_table

TRAINING_TEXTS = 1000
TRAINING_CHARS = 8_000
THRESHOLD = 0.7
WORD = re.compile(r"[^\t\n\v\f\r ]+")


def _stems(word: str) -> list[int]:
    w = (word.strip(".,;:!?\"'()[]|") or word).lower()
    if UNSPACED_START.match(w):
        return [crc32(w[i : i + k].encode()) for k in (2, 3) for i in range(len(w) - k + 1)] or [crc32(w.encode())]
    inner = [crc32(w[i : i + 6].encode(), 1) for i in range(3, len(w) - 5)]
    return [crc32(f"<{w}>".encode())] + [crc32(w[:k].encode()) for k in range(3, min(len(w), 9))] + inner


def toxic_words(words: list[str], codes: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which of the words tell toxic texts from clean ones.

    A word does when one of its beginnings, six letters within it, or the whole
    word (in scripts without spaces: two or three letters in a row) is in at
    least one of a hundred toxic texts (and in three) and is over twenty times
    rarer among clean texts.
    """
    found = [_stems(w) for w in words]
    n = np.fromiter(map(len, found), np.int64, len(found))
    stems, flat = np.unique(np.fromiter((s for x in found for s in x), np.int64, int(n.sum())), return_inverse=True)
    at, counts = np.cumsum(n) - n, np.zeros((2, len(stems)))
    for i, label in enumerate(toxic):
        seen = np.unique(codes[starts[i] : starts[i + 1]])
        if len(seen):
            counts[int(label), np.unique(np.concatenate([flat[at[c] : at[c] + n[c]] for c in seen]))] += 1
    bad, good = toxic.sum(), max(1, (~toxic).sum())
    tells = (counts[1] >= max(3, bad / 100)) & (counts[0] / good * 20 < counts[1] / max(1, bad))
    return np.maximum.reduceat(tells[flat], at) if len(words) else np.zeros(0, bool)


@dataclass
class Model:
    """Tags words and turns what it finds in a text into a score."""

    chain: Chain = field(default_factory=lambda: Chain(["clean", "toxic"]))
    curve: np.ndarray = field(default_factory=lambda: np.array([-9.0, 0.0, 0.0]))

    @staticmethod
    def signs(p: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One, the surest word's log-odds and the logarithm of the expected number of toxic words."""
        most = np.zeros(len(starts) - 1)
        full = np.diff(starts) > 0
        if full.any():
            most[full] = np.maximum.reduceat(p, starts[:-1][full])
        most = np.clip(most, 1e-4, 1 - 1e-4)
        return np.stack([np.ones(len(most)), np.log(most / (1 - most)), np.log(by_text(p, starts) + 1e-2)], 1)

    def fit_curve(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        c = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
            slope = (x * (weight * (y - p))[:, None]).sum(0) - 0.1 * c
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            c = c + np.linalg.solve(bend, slope)
        self.curve = c

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's score, each word's probability to be toxic and where each text's words begin."""
        p, starts = self.chain.label(texts)
        x = self.signs(p[:, 1], starts)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30))), p[:, 1], starts


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, longest: int = TRAINING_CHARS) -> Model:
    """Learn from ``doc_id, text`` of ``docs`` and ``doc_id, toxic`` of ``labels``.

    At most ``most`` toxic and twice as many clean texts are used, and at most
    ``longest`` characters of each. Without toxic examples every score is near 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [some_rows(known.where(F.col("toxic") == t), most * (2 - t), F.xxhash64("doc_id")) for t in (1, 0)]
    chosen = F.broadcast(some[0].union(some[1]))  # at most three times ``most`` rows of two numbers
    rows = docs.where("text is not null").select("doc_id", stretch("text", longest).alias("text")).join(chosen, "doc_id").select("text", "toxic").toArrow()
    model, toxic = Model(), np.array(rows.column("toxic").to_pylist(), dtype=bool)
    if not toxic.any() or toxic.all():
        return model
    words, codes, starts = tokens_of(pa.array(rows.column("text").to_pylist(), pa.string()))
    tells = toxic_words(words, codes, starts, toxic)
    model.chain.fit(words, codes, starts, (tells[codes] & np.repeat(toxic, np.diff(starts))).astype(np.int64))
    p = model.chain.marginals(model.chain.evidence(words)[codes], starts)[:, 1]
    weight = np.where(toxic, size[1] / toxic.sum(), size[0] / (~toxic).sum())
    model.fit_curve(model.signs(p, starts), toxic.astype(float), weight / weight.mean())
    return model


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score: str = "toxicity", spans: str = "toxic_spans") -> DataFrame:
    """``docs`` with each text's score from 0 to 1 and its toxic spans.

    A span has the first character's offset and the one after the last; words
    next to each other make one span. Texts of any length are read to their end,
    those without spaces in pieces. Null and empty texts have no words and
    get the score of a text without signs. ``score`` and ``spans`` name the new
    columns and must not be among the old ones.
    """
    ints = pa.list_(pa.list_(pa.int32()))

    def offsets(text: str, marked: np.ndarray) -> list[list[int]]:
        found: list[list[int]] = []
        last = -2
        tokens = ((word.start() + a, word.start() + b) for word in WORD.finditer(text) for a, b in pieces(word[0]))
        for i, (start, end) in enumerate(tokens):
            if marked[i]:
                if last == i - 1:
                    found[-1][1] = end
                else:
                    found.append([start, end])
                last = i
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(text_col)):
                part = batch.slice(start, stop - start)
                scores, p, starts = model.score(part.column(text_col))
                hits = by_text((p > 0.5).astype(float), starts)
                where = [[] if not h else offsets(part.column(text_col)[i].as_py(), p[starts[i] : starts[i + 1]] > 0.5)
                         for i, h in enumerate(hits)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(where, ints)], [*part.schema.names, score, spans])

    more = [StructField(score, DoubleType()), StructField(spans, ArrayType(ArrayType(IntegerType())))]
    return docs.mapInArrow(run, StructType([*docs.schema, *more]))


def learned_toxicity(spark: SparkSession, base_dir: str) -> Model:
    """The model that two of three folds of the labelled documents teach."""
    labels = read_table(spark, base_dir, "labels").where(fold(3) != 1)
    return fit_toxicity(read_table(spark, base_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score and spans of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = score_toxicity(docs, learned_toxicity(spark, base_dir))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    scored = score_toxicity(docs, model, score="_toxicity", spans="_toxic_spans")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity", "_toxic_spans")
