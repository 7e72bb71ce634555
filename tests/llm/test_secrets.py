"""Secrets: patterns against Python's regular expressions, character models on held-out strings."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shoal.llm import secrets
from shoal.sources.tables import read_table

# All credentials in this file are made up for the tests.
HEX = "9f14a7029c8514dfe98aba92898d323168e199da"
TEXTS = [
    None,
    "",
    "nothing here",
    f'token = "{HEX}" and more',
    f"é😀 PassWord='{HEX[:12]}' Api_Key:short token=password:abcdefghijkl",
    f"AKIA{'B2' * 7} AKIAAKIA{'C3' * 6} AKIA1234 {HEX}{HEX} x{HEX}x",
    f"{HEX}" * 3 + "\nsecret : " + "A.b-" * 5 + " " + HEX.upper(),
    "a" * 20_000 + " passwd==" + "Zz9_" * 4,
    "password=Kabcdefghijklmnop toKen=abcdefghijklmnop",
]


def patterns(text):
    """The spans of the three patterns as text, by a plain scan."""
    text, found = text or "", []
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, flags, group, least) in enumerate([
        ("assign", assigned, re.IGNORECASE | re.ASCII, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 0, 18), ("hex", "[0-9a-f]+", 0, 0, 16)]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def strings(rng, kind, n=60):
    if kind == "random":
        return ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(n)]
    words = "water level sensor value fish tank pump update read write config user table index count total file name time".split()
    return ["_".join(rng.choices(words, k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(s, True) for s in strings(rng, "random")] + [(s, False) for s in strings(rng, "words", 300)] + [(None, True), ("", False)]
    return secrets.train(spark.createDataFrame(rows, "value string, secret boolean"))


def test_patterns_equal_a_plain_scan(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets string")
    found = secrets.find_secrets(docs, model).withColumn("base", F.filter("secrets", lambda s: s["kind"] < 3))
    rows = {r["doc_id"]: r for r in found.select("doc_id", secrets.listed(F.col("base")).alias("base"), "secrets").collect()}
    assert {i: r["base"] for i, r in rows.items()} == {i: ",".join(patterns(t)) for i, t in enumerate(TEXTS)}
    for i, text in enumerate(TEXTS):
        assert all(text[s["start"] : s["end"]] == s["value"] for s in rows[i]["secrets"])
    assert secrets.find_secrets(docs.limit(0), model).count() == 0


def test_models_tell_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(4)
    rows = [(i, f"see {s} here", kind) for kind in ("random", "words") for i, s in enumerate(strings(rng, kind))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = secrets.find_secrets(docs.withColumn("doc_id", F.struct("kind", "doc_id")), model)
    share = {r[0]: r[1] for r in found.groupBy("doc_id.kind").agg(F.avg((F.size("secrets") > 0).cast("int"))).collect()}
    assert share["random"] > 0.95 and share["words"] < 0.05


def test_documents_keep_all_patterns_and_gain_random_strings(spark, data_root):
    base = f"{data_root}/sf0.01"
    texts = {r[0]: r[1] for r in read_table(spark, base, "documents").select("doc_id", "text").collect()}
    for r in secrets.document_secrets(spark, base).collect():
        expected = patterns(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(
            sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex"))
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == expected
