"""The corpus operators on small tables with odd rows, against plain computations."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoal.llm import repeats
from shoal.llm.exact_copies import drop_copies, find_copies
from shoal.llm.languages import fit_languages, identify_languages
from shoal.llm.mixing import mix, take_mix
from shoal.llm.neighbours import nearest_neighbours
from shoal.llm.pages import main_text
from shoal.llm.repeats import drop_repeats
from shoal.llm.sharding import shard_documents
from shoal.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row_id long, h string"
RNG = random.Random(2)
PROSE = [" ".join(RNG.choice("pump tank water oxygen feed salmon net sensor north pier".split()) + str(RNG.randrange(90)) for _ in range(60))
         for _ in range(12)]


def near(text: str) -> str:
    words = text.split()
    words[30] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Made up for the test: copies, near copies, repeated rows, nulls and columns with names that operators use."""
    texts = [*PROSE, PROSE[0], PROSE[0].replace(" ", "\n\n"), near(PROSE[1]), "", None, " \t", "one two", "one two", "é" * 5000]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, -1, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[2], (None, "no id", None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_copies(docs, empty):
    rows = docs.collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    groups = {}
    for r in rows:
        groups.setdefault(norm(r.text), []).append(r)
    found = find_copies(docs, digests={"digest": lambda t: F.sha2(t, 256)}).collect()
    assert len(found) == len(rows)
    for f in found:
        group = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == f.digest)
        best = min(group, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        assert (f.keep_id, f.group_size) == (best.doc_id, len(group))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert drop_copies(empty).count() == 0


@pytest.mark.parametrize("drop", [drop_copies, take_mix])
def test_rows_stay_the_same_when_scans_are_split_anew(spark, tmp_path, drop):
    """Files are read in other groups once the result is asked for, as after a change of cores."""
    for i in range(6):
        rows = [(j, f"text {j % 5 if i else j}", "s") for j in range(i * 10, i * 10 + 3 + i)]
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    asked = drop(table)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    expected = sorted(r.doc_id for r in asked.collect())
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    try:
        again = sorted(r.doc_id for r in asked.select("*").collect())
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert again == expected


@pytest.mark.parametrize("pieces, stretch", [(repeats.PIECES, repeats.STRETCH), (0, repeats.STRETCH), (repeats.PIECES, 7)])
def test_repeats(spark, empty, monkeypatch, pieces, stretch):
    monkeypatch.setattr(repeats, "PIECES", pieces)
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    # Made up for the test: one passage in three places, twice in one text.
    passage = "".join(RNG.choice("abcdefgh ") for _ in range(300))
    texts = [f"start {passage} end", f"other {passage} and {passage}", "é" * 150, None, "short", "x" * 199]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for first in (True, False):
        seen, count = set(), {}
        for t in texts:
            b = (t or "").encode()
            for k in range(len(b) - 199):
                count[b[k : k + 200]] = count.get(b[k : k + 200], 0) + 1
        found = {r.doc_id: bytes(r.kept) for r in drop_repeats(table, keep_first=first).collect()}
        for i, t in enumerate(texts):
            b = (t or "").encode()
            cut = bytearray(len(b))
            for k in range(len(b) - 199):
                w = b[k : k + 200]
                if (w in seen) if first else count[w] > 1:
                    cut[k : k + 200] = b"\1" * 200
                seen.add(w)
            assert found[i] == bytes(x for x, c in zip(b, cut) if not c)
    assert drop_repeats(empty).count() == 0


def test_equal_windows_are_counted_before_they_move(spark):
    """One window in very many places reaches the next step as one row of each task."""
    windows = spark.range(0, 200_000, 1, 4).selectExpr("cast('w' as binary) digest", "id row_id", "0L place", "id h", "id g", "0L skip")
    assert repeats.repeated_windows(windows, keep_first=True).count() == 199_999
    found = repeats.repeated_windows(windows, keep_first=False)
    assert found.count() == 200_000
    assert "partial_count" in found._jdf.queryExecution().toString()


def test_shards_are_even_and_keep_copies_together(docs, empty):
    rows = shard_documents(docs, shards=4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    at = {r.doc_id: r for r in rows}
    assert at[0].shard == at[12].shard and at[0].text_crc32 == zlib.crc32(PROSE[0].encode())
    assert shard_documents(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mix(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    by = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        by.setdefault(source[r.doc_id], []).append(r)
    for group in by.values():
        taken = sum(r["size"] * r.copies for r in group)
        assert abs(taken - group[0].target) <= 60
    assert {(r.row_id, r.copies) for r in rows} == {(r.row_id, r.copies) for r in mix(docs).collect()}
    assert take_mix(docs).columns == docs.columns
    assert take_mix(empty).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").coalesce(1)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 300, 20))
    hits = 0
    for q, near_ones in found.items():
        scores = vectors.astype(float) @ vectors[q].astype(float)
        best = [i for i in np.argsort(-scores, kind="stable") if i != q][:5]
        hits += len(set(best) & {i for i, _ in near_ones.values()})
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near_ones.values())
    assert hits >= 0.9 * 5 * len(found)
    assert nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_neighbours_beside_a_very_long_vector(spark):
    """Every query finds its ordinary neighbours, and all rows of a table with fewer than it asks for."""
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(20, 64)), 20, axis=0) + 0.6 * rng.normal(size=(400, 64))
    vectors[399] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").coalesce(1)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    top = {q: set([i for i in np.argsort(-(vectors @ vectors[q]), kind="stable") if i != q][:5]) for q in found}
    assert len(found) == 20 and all(len(f) == 5 for f in found.values())
    assert sum(len(found[q] & top[q]) for q in found) >= 0.9 * 5 * len(found)
    assert nearest_neighbours(table.where("vec_id < 8"), F.lit(True), k=20).count() == 8 * 7


def test_pages(spark):
    # Made up for the test: one host whose unmarked frame only repetition gives away.
    frame = "<div class=top>Fish farm portal of the north</div>"
    page = "<html><head><title>t</title></head><body>{f}<nav><a>Menu</a></nav><article><h1>Head {i}</h1><p>Text &amp;\n more {i}<br><p>b {i}" \
           "</article><div class='x comments'>Nice</div><script>var a='</p>'</script></body></html>"
    rows = [(i, "https://a.example/x", page.format(f=frame, i=i)) for i in range(6)] + [(6, None, None), (7, "https://b.example", "<p>a < b")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Head {i}\nText & more {i}\nb {i}" for i in range(6)}, 6: "", 7: "a < b"}


def test_languages_and_toxicity(spark, docs, empty):
    # Made up for the test: two languages of invented words, and a word that marks toxic texts.
    def text(stems: str, n: int = 40) -> str:
        return " ".join(RNG.choice(stems.split()) + RNG.choice("aeiou") for _ in range(n))

    rows = [(i, text("kal mor tun") if i % 2 else text("xyp qef zuj"), "k" if i % 2 else "x") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chain = fit_languages(table)
    asked = spark.createDataFrame([(1, text("kal mor tun")), (2, text("xyp qef zuj")), (3, None), (4, "12 .")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(asked, chain).orderBy("doc_id").collect()] == ["k", "x", "und", "und"]
    assert identify_languages(docs, fit_languages(empty)).count() == docs.count()

    marked = table.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" vilgrat, "), "text")).otherwise(F.col("text")))
    labels = marked.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(marked, labels)
    asked = spark.createDataFrame([(1, "kala vilgrat mora"), (2, text("kal mor tun")), (3, None)], "doc_id long, text string")
    found = score_toxicity(asked, model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.7 for r in found] == [True, False, False]
    assert found[0].toxic_spans == [[5, 12]]
    assert drop_toxic(docs, model).count() == docs.count()
    assert drop_toxic(docs, fit_toxicity(empty, labels.where("false"))).columns == docs.columns
