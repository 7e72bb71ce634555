"""Passages that occur more than once, by longest previous factors.

Strings of 200 bytes are looked for. Every such window has an anchor, the
32 bytes in it with the smallest hash; equal windows have equal anchors in the
same place. So only windows around anchors that occur twice can be repeated,
and windows that could be equal are brought together by their anchor.

There the suffixes of the distinct pieces are put in order by doubling ranks up
to 200 bytes. Among neighbours in that order that share 200 bytes, the previous
and the next position tell for each window whether it occurred earlier and
whether it occurs again. Anchors with very many different pieces are left out of
this: their windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import parted, picked, saved, with_row_id, with_saved_id
from shoal.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
PIECES = 2000
# So many bytes are hashed at once: enough to be quick, and little memory however long a text is.
STRETCH = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)


class Hashes:
    """64-bit hashes of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, out=out)

        self.back = powers(pow(_BASE, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers(_BASE)[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h ^= h >> np.uint64(31)
        return h * np.uint64(0xBF58476D1CE4E5B9)


def anchored(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window in it, number of windows, anchor's hash, piece's hash."""
    n, width = len(data), LENGTH - ANCHOR + 1
    none = (np.zeros(0, np.int64),) * 5
    if n < LENGTH:
        return none
    hashes = Hashes(data)
    anchor = hashes.of(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    key = (anchor >> np.uint64(34) << np.uint64(34)) | np.arange(len(anchor), dtype=np.uint64)  # ties: the first one
    blocks = np.full(-(-len(key) // width) * width, ~np.uint64(0))
    blocks[: len(key)] = key
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[: n - LENGTH + 1], ahead[width - 1 : n - LENGTH + width]) & np.uint64((1 << 34) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(at)]
    window = np.flatnonzero(np.arange(len(at)) + LENGTH <= starts[1:][text])
    if not len(window):
        return none
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at[window]) != 0) | (np.diff(text[window]) != 0)]))
    first, count = window[new], np.diff(np.append(new, len(window)))
    piece = hashes.of(first, first + count - 1 + LENGTH) ^ (at[first] - first).astype(np.uint64)
    return text[first], first - starts[:-1][text[first]], count, anchor[at[first]].astype(np.int64), piece.astype(np.int64)


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts in stretches of about ``STRETCH`` bytes: the bytes, where each part begins, its text and its place there.

    Each window of a text is in one part only, so parts of one text overlap by a byte less than a window.
    """
    parts, rows, places, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else b""
        for place in range(0, max(1, len(data) - LENGTH + 1), STRETCH):
            part = np.frombuffer(data, np.uint8)[place : place + STRETCH + LENGTH - 1] if len(data) else np.zeros(0, np.uint8)
            if size and size + len(part) > STRETCH + LENGTH:
                yield np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array(rows), np.array(places)
                parts, rows, places, size = [], [], [], 0
            parts.append(part)
            rows.append(row)
            places.append(place)
            size += len(part)
    if parts:
        yield np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array(rows), np.array(places)


def factors(data: np.ndarray, windows: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window occurs at a smaller and at a larger position.

    ``windows`` are starts in ``data``, ``position`` orders them as the corpus
    does. Ranks of 8 bytes are doubled to 128; two of those, 72 apart, order
    the suffixes by 200 bytes.
    """
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    rank = np.zeros(len(data), np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k : k + len(data)]
    rank = np.unique(rank, return_inverse=True)[1]
    width = 8
    while width < 128:
        later = np.concatenate([rank[width:], np.zeros(width, np.int64)])[: len(rank)]
        rank = np.unique(rank << 32 | later, return_inverse=True)[1]
        width *= 2
    rank = rank[windows] << 32 | rank[np.minimum(windows + LENGTH - width, len(rank) - 1)]
    order = np.lexsort((position, rank))
    same = np.diff(rank[order]) == 0
    earlier, later = np.zeros(len(windows), bool), np.zeros(len(windows), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.as_py() or b"" for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the pieces by itself; 128 bits stand for its bytes."""
    for batch in batches:
        for row, data, some in zip(batch["row_id"], batch["data"], batch["pieces"]):
            yield pd.DataFrame(
                [(blake2b(data[at : at + LENGTH], digest_size=16).digest(), row, at, p["h"], p["g"], at - p["first"])
                 for p in some for at in range(p["first"], p["first"] + p["n"])],
                columns=["digest", "row_id", "place", "h", "g", "skip"])


def repeated_windows(windows: DataFrame, keep_first: bool) -> DataFrame:
    """The ``windows`` that others equal, as ``h, g, skip, k``; with ``keep_first`` without the first of each.

    Equal windows are counted before they move, so no task holds all of them.
    """
    place = F.struct("row_id", "place")
    equal = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("c"), F.min(place).alias("earliest")).where("c > 1")
    found = windows.join(equal, "digest")
    return (found.where(place != F.col("earliest")) if keep_first else found).select("h", "g", "skip", F.lit(1).cast("long").alias("k"))


def find_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """The parts of each text, as bytes, that strings of 200 bytes repeat: ``row_id, runs`` of first windows and their number.

    ``docs`` has ``row_id`` and ``data`` (binary). With ``keep_first`` the first
    occurrence of each string, in the order of rows and bytes, does not count;
    otherwise every occurrence of a string that occurs twice does.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, rows, places in stretches(batch.column("data")):
                part, first, count, h, g = anchored(data, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_id").take(pa.array(rows[part])), *map(pa.array, (first + places[part], count, h, g))],
                    ["row_id", "first", "n", "h", "g"])

    found = saved(docs.select("row_id", "data").mapInArrow(anchors, "row_id long, first long, n long, h long, g long"), "anchors")
    twice = found.groupBy("h").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("h")
    places = saved(found.join(twice, "h"), "places")
    # Equal pieces are looked at once, at their first place.
    pieces = saved(places.groupBy("h", "g", "n").agg(F.min(F.struct("row_id", "first")).alias("at"), F.count(F.lit(1)).alias("copies")), "pieces")
    crowded = saved(pieces.groupBy("h").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > PIECES).select("h"), "crowded")
    groups = max(1, pieces.count() // max(1, PIECES))

    def with_data(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("at.row_id").agg(F.collect_list(F.struct("at.first", "n", "h", "g")).alias("pieces"))
        concerned = picked(docs.select("row_id", "data"), some.select(F.col("at.row_id").alias("row_id")), "row_id")
        return concerned.join(wanted, "row_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(p["h"] % groups, row, p["first"], p["n"], p["h"], p["g"], data[p["first"] : p["first"] + p["n"] - 1 + LENGTH])
                 for row, data, some in zip(batch["row_id"], batch["data"], batch["pieces"]) for p in some],
                columns=["part", "row_id", "first", "n", "h", "g", "data"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        data, starts = _bytes(pa.array(rows["data"], pa.binary()))
        n = rows["n"].to_numpy()
        which = np.repeat(np.arange(len(rows)), n)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        position = np.lexsort((rows["first"].to_numpy()[which] + inside, rows["row_id"].to_numpy()[which]))
        rank = np.empty(len(position), np.int64)
        rank[position] = np.arange(len(position))
        earlier, later = factors(data, starts[:-1][which] + inside, rank)
        flags = earlier if keep_first else earlier | later
        ends = np.cumsum(n)
        return pd.DataFrame([(h, g, at, k) for h, g, a, z in zip(rows["h"], rows["g"], ends - n, ends) if flags[a:z].any()
                             for at, k in _runs(flags[a:z])], columns=["h", "g", "skip", "k"])

    cuts = with_data(pieces.join(crowded, "h", "left_anti")).mapInPandas(
        cut, "part long, row_id long, first long, n long, h long, g long, data binary")
    partly = saved(cuts.groupBy("part").applyInPandas(compare, "h long, g long, skip long, k long"), "factors")
    if not crowded.isEmpty():
        windows = with_data(pieces.join(crowded, "h", "left_semi")).mapInPandas(
            _windows, "digest binary, row_id long, place long, h long, g long, skip long")
        partly = partly.union(saved(repeated_windows(saved(windows, "windows"), keep_first), "factors"))

    keyed = places.join(pieces.select("h", "g", "n", "at", "copies"), ["h", "g", "n"])
    is_first = (F.col("row_id") == F.col("at.row_id")) & (F.col("first") == F.col("at.first"))
    whole = ~is_first if keep_first else F.col("copies") > 1
    runs = keyed.where(whole).select("row_id", "first", "n").union(
        keyed.where(~whole).join(partly, ["h", "g"]).select("row_id", F.col("first") + F.col("skip"), "k"))
    return runs.groupBy("row_id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = True) -> DataFrame:
    """Each text without repeated passages: ``doc_id, n_bytes, spans, kept``.

    Every byte that a repeated string of 200 bytes covers is removed.
    ``spans`` are the removed parts by first byte and the one after the last;
    ``kept`` is the rest as bytes, since a cut may fall within a character.
    Null and empty texts have no bytes; matches never cross two texts.
    """
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("data")]
    rows = with_row_id(with_saved_id(docs.select(*columns)), "row_id")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for data, runs in zip(batch["data"], batch["runs"]):
                found: list[list[int]] = []
                for start, end in sorted((r["first"], r["first"] + r["n"] - 1 + LENGTH) for r in (runs if runs is not None else ())):
                    if found and start <= found[-1][1]:
                        found[-1][1] = max(end, found[-1][1])
                    else:
                        found.append([start, end])
                edges = [0, *(x for span in found for x in span), len(data)]
                spans.append(found)
                kept.append(b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["data"].map(len), "spans": spans, "kept": kept})

    repeats = saved(find_repeats(rows, keep_first), "repeats")
    concerned, others = parted(rows, repeats.select("row_id"), "row_id")  # only texts with repeats move
    joined = concerned.join(repeats, "row_id").unionByName(others, allowMissingColumns=True)
    return joined.mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document strings repeat that occur anywhere else, and what is left of it."""
    found = drop_repeats(read_table(spark, base_dir, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
