"""Repair of conversations whose turns are missing, blank, repeated or cut off.

A repaired conversation is empty, or has the roles user and assistant in turn,
after a system turn at most. Turns can be kept, given another role, deleted or
inserted, each at a cost; the cheapest edits are chosen, and of equally cheap
ones those whose letters come first in the alphabet.

One integer says both: its high digits are the cost, its low digits the letters
of the edits, three bits each, the first letter highest and zeros after the
last. The smallest integer over all ways through the conversation is the
answer, and its digits are the edits.

Only one letter or two for each turn come together in one task; texts stay
spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.llm.exact_copies import WHITE_SPACE
from shoal.llm.frames import saved

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
EDITS = "DIKR"
BITS = 3
# What has come so far: nothing, a system turn, a user turn or an assistant turn; and what may come then.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
WANTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the letters of the best edits of a conversation.

    ``roles`` has the initial of each turn's role. ``faults`` has ``x`` for
    turns that must go, ``t`` for those that are cut off and ``-`` for others.
    """
    width = BITS * (3 * len(roles) + 2)  # no more than two turns are ever inserted at one place
    letters = (1 << width) - 1
    edit = {letter: (i + 1) << (width - BITS) for i, letter in enumerate(EDITS)}

    def before(letter: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        text = rest & letters
        return (rest - text) + (cost << width) + edit[letter] + (text >> BITS)

    def least(*ways: int | None) -> int | None:
        return min((w for w in ways if w is not None), default=None)

    def with_inserted(best: list[int | None]) -> list[int | None]:
        for _ in range(2):
            best = [least(best[q], before("I", INSERT, best[NEXT[q][WANTED[q]]])) for q in range(4)]
        return best

    best = with_inserted([0 if q in ENDS else None for q in range(4)])
    for role, fault in zip(reversed(roles), reversed(faults)):
        here = []
        for q in range(4):
            ways = [before("D", DELETE, best[q])]
            if fault != "x":
                more = CUT_OFF * (fault == "t")
                ways.append(before("R", RETYPE + more, best[NEXT[q][WANTED[q]]]))
                if role in NEXT[q]:
                    ways.append(before("K", more, best[NEXT[q][role]]))
            here.append(least(*ways))
        best = with_inserted(here)
    digits = f"{best[0] & letters:0{width}b}"
    audit = "".join(EDITS[d - 1] for i in range(0, width, BITS) if (d := int(digits[i : i + BITS], 2)))
    return best[0] >> width, audit


def edited_turns(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """What the edits leave: the place of each turn from 1, none for inserted ones, and its new role if it has one."""
    out, place, q = [], 0, 0
    for letter in audit:
        place += letter != "I"
        if letter != "D":
            role = roles[place - 1] if letter == "K" else WANTED[q]
            out.append((None if letter == "I" else place, None if letter == "K" else ROLES[role]))
            q = NEXT[q][role]
    return out


def inspect_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of each turn with its ``place`` from 1 and its ``fault``.

    Turns are in order of ``turn``, null ones first, then of role and text. A
    null role or text counts as one space. The first fault that applies counts:
    ``blank`` has no text, ``duplicate`` repeats role and text of an earlier
    turn, ``truncated`` does not end in a full stop, question or exclamation
    mark. Other columns are left out.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.withColumn("place", F.row_number().over(order)).withColumn("fault", fault)


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it and how it is mended.

    ``gaps`` is the number of turns missing between the first and the last one,
    ``blank, duplicate, truncated`` count faults and ``illegal`` neighbours whose
    roles must not follow each other. ``cost`` and ``audit`` are those of the
    best edits, ``turns`` what they leave: ``place`` and new ``role``.
    """
    known = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    fault = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-")
    letters = F.array_sort(F.collect_list(F.struct("place", known.alias("role"), fault.alias("fault"))))
    rows = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        letters.alias("letters"),
    ).select("*", F.array_join("letters.role", "").alias("roles"), F.array_join("letters.fault", "").alias("faults")).drop("letters")

    kept = [f for f in rows.schema if f.name not in ("roles", "faults")]
    new = StructType.fromDDL("illegal long, cost long, audit string, turns array<struct<place:int,role:string>>")
    turns = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, faults = (batch.column(c).to_pylist() for c in ("roles", "faults"))
            illegal = [sum(r[i : i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)) for r in roles]
            found = [cheapest_edits(r, f) for r, f in zip(roles, faults)]
            left = [[{"place": p, "role": new} for p, new in edited_turns(r, audit)] for r, (_, audit) in zip(roles, found)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(illegal, pa.int64()), pa.array([c for c, _ in found], pa.int64()),
                 pa.array([a for _, a in found], pa.string()), pa.array(left, turns)], [f.name for f in kept] + new.names)

    return rows.mapInArrow(mend, StructType([*kept, *new]))


def repaired_turns(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, step, role, text``; inserted turns have an empty text."""
    steps = plans.select(F.col("conv_id").alias("_conv"), F.posexplode("turns").alias("step", "t"))
    steps = steps.select("_conv", "step", F.col("t.place").alias("_place"), F.col("t.role").alias("_role"))
    same = F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_place") == F.col("place"))
    return steps.join(inspected.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("_conv").alias("conv_id"), "step", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def fingerprints(turns: DataFrame) -> DataFrame:
    """The SHA-256 of the lines ``role:text`` of each conversation: ``conv_id, sha256``.

    A conversation is read turn by turn, so its length does not matter.
    """
    kind = turns.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(found, pa.string())],
                                              ["conv_id", "sha256"])

        digest, last = None, None
        for batch in batches:
            ids, found = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != last:
                    if digest is not None:
                        ids.append(last)
                        found.append(digest.hexdigest())
                    digest, last = hashlib.sha256(line.encode()), conv
                else:
                    digest.update(b"\n" + line.encode())
            yield done()
        if digest is not None:
            ids, found = [last], [digest.hexdigest()]
            yield done()

    lines = turns.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        run, StructType([kind]).add("sha256", "string"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan for each conversation of ``turns`` and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``, all of which may be null; rows
    with a null ``conv_id`` are one conversation. Repeated rows are repeated
    turns. An empty table gives two empty ones.
    """
    inspected = saved(inspect_turns(turns), "turns")
    plans = saved(plan_repairs(inspected), "repairs")
    return plans, repaired_turns(inspected, plans)
