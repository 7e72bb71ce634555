"""Conversation repair against a search through all edits of short conversations."""

import hashlib
import itertools
import random
import re

from shoal.llm import conversations as conv


def all_edits(roles, faults):
    """The cheapest edits, found by trying every one."""
    best = None

    def go(i, out, cost, audit):
        nonlocal best
        if best and cost > best[0] or len(audit) > len(roles) + 4:
            return
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            best = min(best or (cost, audit), (cost, audit))
        for r in "ua":
            go(i, out + r, cost + 5, audit + "I")
        if i < len(roles):
            go(i + 1, out, cost + 2, audit + "D")
            if faults[i] != "x":
                more = 5 * (faults[i] == "t")
                go(i + 1, out + roles[i], cost + more, audit + "K")
                for r in "ua":
                    go(i + 1, out + r, cost + 1 + more, audit + "R")

    go(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_of_all():
    for n in range(3):
        for roles, faults in itertools.product(itertools.product("sua-", repeat=n), itertools.product("xt-", repeat=n)):
            assert conv.cheapest_edits("".join(roles), "".join(faults)) == all_edits("".join(roles), "".join(faults))
    rng = random.Random(2)
    for n in (3, 4, 4):
        for _ in range(40):
            roles, faults = "".join(rng.choices("suuaa-", k=n)), "".join(rng.choices("xt---", k=n))
            assert conv.cheapest_edits(roles, faults) == all_edits(roles, faults), (roles, faults)


def test_very_long_conversation():
    assert conv.cheapest_edits("s" + "ua" * 2000 + "u", "-" * 4002) == (2, "K" * 4001 + "D")


# The turns below are made up for the tests.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So. \n"),
    (2, 1, "user", "Hello."), (2, 1, "user", "Hello."), (2, 4, "user", "cut off"), (2, 5, "assistant", " \t"), (2, None, None, "x."),
    (3, 0, "assistant", None),
    (None, 7, "user", "One?"), (None, 8, "user", "Two."),
]


def test_faults_plans_and_texts(spark):
    rows = spark.createDataFrame([(*r, "other") for r in ROWS], "conv_id long, turn long, role string, text string, place string")
    plans, turns = conv.repair_conversations(rows)
    found = {r["conv_id"]: r for r in plans.collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[c] for c in columns) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # The turn without a number comes first and has no role.
        2: (2, 1, 1, 1, 3, 8, "RRDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: r["step"]):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[1] == ["system:Be kind.", "user:Why?", "assistant:So. \n"]
    assert texts[2] == ["user:x.", "assistant:Hello."] and texts[None] == ["user:One?", "assistant:Two."]
    hashes = {r["conv_id"]: r["sha256"] for r in conv.fingerprints(turns).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    plans, turns = conv.repair_conversations(rows.limit(0))
    assert plans.count() == 0 and conv.fingerprints(turns).count() == 0
