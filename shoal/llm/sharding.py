"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked by the hubs they share, such as one text. In every round
each hub counts its documents by shard, and a document asks to go where most of
its neighbours are. Requests are granted within quotas: what a shard has room
for and what it gives away itself. Documents without links then fill the shards
up, which makes them even to one row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import numbered, saved, with_row_id
from shoal.sources.tables import read_table

SHARDS = 16
ROUNDS = 6


def _at(values: list[int | float], index: Column) -> Column:
    """The entry of a short list that a column names, from 0."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _loads(nodes: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["count"] for r in nodes.groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _requests(nodes: DataFrame, links: DataFrame, loads: list[int], room: float) -> DataFrame:
    """Documents that have more neighbours in another shard than in their own: ``node, shard, wish``."""
    shards = range(len(loads))
    if min(loads) >= room:
        return nodes.where("false").select("node", "shard", F.col("shard").alias("wish"))
    placed = links.join(nodes.select("node", "shard"), "node")
    hubs = placed.groupBy(F.col("hub").alias("_hub")).agg(*[F.count(F.when(F.col("shard") == s, 1)).alias(f"n{s}") for s in shards])
    met = placed.join(hubs, F.col("hub") == F.col("_hub"))
    mine = met.groupBy("node", "shard").agg(
        *[F.sum(f"n{s}").alias(f"v{s}") for s in shards], F.min(F.xxhash64("hub")).alias("tie"))
    # Members of one hub break ties alike, so that they meet. A full shard is no goal.
    choices = F.array(*[F.struct(F.col(f"v{s}").alias("votes"), F.xxhash64("tie", F.lit(s)).alias("tie"), F.lit(s).alias("shard"))
                        for s in shards if loads[s] < room])
    best = F.array_max(choices)
    own = F.struct(F.array(*[f"v{s}" for s in shards])[F.col("shard")].alias("votes"),
                   F.xxhash64("tie", F.col("shard")).alias("tie"), F.col("shard").alias("shard"))
    return mine.withColumn("best", best).where(F.col("best") > own).select("node", "shard", F.col("best.shard").alias("wish"))


def _granted(requests: DataFrame, loads: list[int], room: float, salt: int) -> DataFrame:
    """The requests that quotas allow: exchanges between two shards, and a share of the room that is left."""
    shards = range(len(loads))
    asked = {(r["shard"], r["wish"]): r["count"] for r in requests.groupBy("shard", "wish").count().collect()}
    into = [sum(asked.get((i, j), 0) for i in shards) for j in shards]
    share = []
    for i in shards:
        for j in shards:
            n, back = asked.get((i, j), 0), asked.get((j, i), 0)
            free = max(0.0, room - loads[j]) * n / into[j] if n else 0.0
            share.append(min(1.0, (min(n, back) + free) / n) if n else 0.0)
    drawn = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(1 << 20)) / float(1 << 20)
    return requests.where(drawn < _at(share, F.col("shard") * len(loads) + F.col("wish"))).select("node", "wish")


def shard(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``nodes``.

    ``nodes`` has one row for each unique long ``node``; ``links`` has rows of
    ``node, hub``. The shards' numbers of rows differ by one at most. Only
    linked nodes move in rounds; the others fill the shards up at the end. An
    empty table gives an empty result.
    """
    state = saved(links.select("node").distinct().withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "shards")
    loads, total = _loads(state, shards), nodes.count()
    room = total / shards
    for k in range(rounds):
        requests = saved(_requests(state, links, loads, room), "requests")
        if requests.isEmpty():
            break
        moves = _granted(requests, loads, room, k)
        state = saved(state.join(moves, "node", "left").select("node", F.coalesce("wish", "shard").cast("int").alias("shard")), "shards")
        loads = _loads(state, shards)

    # Unlinked nodes wait in one place more. It gives all its rows, a shard gives what it has too many.
    everywhere = saved(nodes.select("node").join(state, "node", "left").fillna(shards, "shard"), "linked")
    size, more = divmod(total, shards)
    largest = sorted(range(shards), key=lambda s: -loads[s])[:more]
    goal = [size + (s in largest) for s in range(shards)]
    surplus = [max(0, n - g) for n, g in zip(loads, goal)] + [total - sum(loads)]
    given = [0, *accumulate(surplus)]
    taken = [0, *accumulate(max(0, g - n) for n, g in zip(loads, goal))]
    number, shard = F.col("number"), F.col("shard")
    turn = F.when(number < _at(surplus, shard), number + _at(given, shard))
    goes = sum(((F.col("turn") >= t).cast("int") for t in taken[1:-1]), F.lit(0))
    final = numbered(everywhere, ["shard"], F.xxhash64("node", F.lit(-1)), "number", ["node"]).withColumn("turn", turn).withColumn(
        "goes", F.when(F.col("turn").isNotNull(), goes)).select(
        F.col("node"), F.coalesce("goes", shard).cast("int").alias("shard"),
        F.when(F.col("goes").isNull(), number - _at(surplus, shard))
        .otherwise(F.col("turn") - _at(taken, F.col("goes")) + _at([min(n, g) for n, g in zip(loads, goal)], F.col("goes")))
        .cast("long").alias("slot"))
    return nodes.join(final, "node")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document; equal texts are linked.

    Gives ``node`` (the row id), ``doc_id``, ``size`` (bytes of the text and
    one more), ``text_crc32``, ``shard`` and ``slot``. Null texts count as
    empty ones. A group of copies larger than a shard fills several.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = with_row_id(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")), "node")
    nodes = saved(read.select("node", "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
                              F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("h")), "nodes")
    hub = F.xxhash64("h", "text_crc32", "size")
    groups = nodes.groupBy(hub.alias("hub")).count().where("count > 1").select("hub")
    links = saved(nodes.select("node", hub.alias("hub")).join(groups, "hub").select("node", "hub"), "links")
    return shard(nodes.drop("h"), links, shards)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equally many rows, copies together."""
    placed = shard_documents(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
