"""Packing documents into training sequences of a fixed number of tokens.

Pieces of equal length are interchangeable, so the packing is decided on the
count of each length, a table that has as many rows as a sequence has tokens
however large the corpus is. Small sets that provably dominate every other
filling are fixed first (Martello and Toth); best fit packs what remains.
Spark then numbers the pieces of each length and reads their places off the
plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoal.llm.frames import numbered, saved
from shoal.llm.tokens import encoder, slices, vocabulary
from shoal.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
# Text that is encoded at once; the more, the fewer times a word is looked up.
ENCODED_BYTES = 4 << 20

# How often a filling occurs, and its lengths with their numbers: (times, {length: number}).
Filling = tuple[int, dict[int, int]]


def fix_dominant(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Take the sets out of ``counts`` that are part of some optimal packing.

    For a length ``a`` with ``room`` left beside it, a set dominates when every
    other filling around ``a`` could be exchanged for it without needing a
    sequence more:

    - ``a`` alone, when nothing fits beside it;
    - ``a`` and the largest ``b`` that fits, when ``b`` fills the room or no two lengths fit;
    - ``a``, ``b`` and the largest ``c`` that still fits, when no three lengths
      fit and ``c`` is no smaller than the smaller one of any two that fit.
    """
    fixed: list[Filling] = []
    order = sorted(x for x, n in counts.items() if n)

    def largest(most: int, taken: tuple[int, ...]) -> int | None:
        i = bisect.bisect_right(order, most) - 1
        while i >= 0 and counts[order[i]] <= taken.count(order[i]):
            i -= 1
        return order[i] if i >= 0 else None

    def smallest(n: int, taken: int) -> list[int]:
        out: list[int] = []
        for x in order:
            out += [x] * min(n - len(out), counts[x] - (x == taken))
            if len(out) == n:
                break
        return out

    changed = True
    while changed:
        changed = False
        for a in reversed(order):
            while counts[a]:
                room = capacity - a
                b = largest(room, (a,))
                least = smallest(3, a)
                if b is None:
                    group = (a,)
                elif b == room or sum(least[:2]) > room or len(least) < 2:
                    group = (a, b)
                elif len(least) < 3 or sum(least) > room:
                    c = largest(room - b, (a, b))
                    half = largest(room // 2, (a,))
                    if c is None or (half or 0) > c:
                        break
                    group = (a, b, c)
                else:
                    break
                number = {x: group.count(x) for x in group}
                times = min(counts[x] // k for x, k in number.items())
                if not times:
                    break
                # Only an exact filling stays dominant while the smallest lengths run out.
                times = times if sum(group) == capacity or len(group) == 1 else 1 if len(group) == 3 else times
                for x, k in number.items():
                    counts[x] -= k * times
                fixed.append((times, number))
                changed = True
        order = [x for x in order if counts[x]]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing for all pieces of one length at a time."""
    open_: dict[int, list[Filling]] = {}
    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            each = room // length
            groups, open_[room] = open_[room], []
            for times, lengths in groups:
                full = min(times, left // each)
                some = left - full * each if full < times and left - full * each < each else 0
                left -= full * each + some
                for n, k in ((full, each), (int(some > 0), some), (times - full - int(some > 0), 0)):
                    if n:
                        open_.setdefault(room - k * length, []).append((n, lengths | ({length: k} if k else {})))
            if not left:
                break
        each = capacity // length
        for n, k in ((left // each, each), (int(left % each > 0), left % each)):
            if n:
                open_.setdefault(capacity - k * length, []).append((n, {length: k}))
    return [filling for group in open_.values() for filling in group]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first number, first sequence, pieces a sequence, offset."""
    counts = dict(counts)
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, lengths in fix_dominant(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, k in lengths.items():
            runs.append((length, used[length], sequence, k, offset))
            used[length] += times * k
            offset += length * k
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` whose lengths are 1 to ``capacity``.

    ``pieces`` is read twice, so pass a saved table. Pieces of one length,
    repeated rows included, take the places of that length in the order of a
    hash of their columns. An empty table gives an empty result.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most ``capacity`` rows
    runs = plan(counts, capacity)
    columns = pieces.columns
    ranked = numbered(pieces, [length_col], F.xxhash64(*columns), "_number", columns)
    starts = runs[:, 0] << 48 | runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy().astype(np.int64) for c in (length_col, "_number"))
            run = runs[np.searchsorted(starts, length << 48 | number, side="right") - 1]
            ahead, each = number - run[:, 1], run[:, 3]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(run[:, 2] + ahead // each),
                 pa.array(run[:, 4] + ahead % each * length)], [*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema) if len(runs) else ranked.select(
        *columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def token_pieces(
    docs: DataFrame,
    vocabulary_json: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """The tokens of every text and a closing token, cut after each ``capacity`` tokens.

    Gives ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    ``ids`` themselves. Null and empty texts have the closing token alone.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_json).encode
        for batch in batches:
            for start, stop in slices(batch.column("text"), ENCODED_BYTES):
                ids, begins = encode(batch.column("text").slice(start, stop - start))
                n = np.diff(begins) + 1
                ids = np.insert(ids, begins[1:], END_OF_TEXT).astype("<u4")
                ends = np.cumsum(n)
                count = -(-n // capacity)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(capacity, np.repeat(n, count) - piece * capacity)
                at = np.repeat(ends - n, count) + piece * capacity
                crc = [zlib.crc32(ids[i:j]) for i, j in zip(at, at + length)]
                doc = batch.column("doc_id").slice(start, stop - start).take(pa.array(np.repeat(np.arange(stop - start), count)))
                columns = [doc, pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, kinds)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack(saved(token_pieces(docs, vocabulary(tokenizer_dir), capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as best fit finds."""
    return pack_documents(read_table(spark, base_dir, "documents"))
