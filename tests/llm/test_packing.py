"""Token pieces against the plain tokenizer, and packings against exhaustive search."""

import os
import random
import struct
import zlib

import pyarrow as pa
from tokenizers import Tokenizer

from shoal.llm.packing import best_fit, fix_dominant, pack, pack_documents, token_pieces
from shoal.llm.tokens import Encoder, vocabulary

# Made up for the test: odd characters, contractions, combining marks and special tokens.
ODD = ["", None, " \n\t ", "It's we'll 'tis ... tank,tank. Tank", "é École.  x y ΣΑΣ.", "<|endoftext|>. a<|endoftext|>,",
       "水槽 12,5 mg/l。 İstanbul!", "word " * 5000, "x" * 9000, "́a .́ b.́"]


def fewest(items: list[int], capacity: int) -> int:
    best = len(items)

    def go(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            go(i + 1, rooms[:k] + [rooms[k] - items[i]] + rooms[k + 1 :])
        go(i + 1, [*rooms, capacity - items[i]])

    items = sorted(items, reverse=True)
    go(0, [])
    return best


def test_dominant_sets_are_part_of_an_optimal_packing():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([10, 13, 20])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        left = {x: items.count(x) for x in items}
        fixed = fix_dominant(left, capacity)
        rest = [x for x, n in left.items() for _ in range(n)]
        assert all(sum(x * k for x, k in f.items()) <= capacity for _, f in fixed)
        assert sum(n for n, _ in fixed) + fewest(rest, capacity) == fewest(items, capacity)


def test_best_fit_places_everything_within_capacity():
    counts = {3: 1000, 5: 77, 7: 1, 10: 12}
    packed = best_fit(dict(counts), 10)
    assert all(sum(x * k for x, k in f.items()) <= 10 for _, f in packed)
    assert {x: sum(n * f.get(x, 0) for n, f in packed) for x in counts} == counts


def test_pieces_equal_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)) + [(3, ODD[3])], "doc_id long, text string")
    found = token_pieces(docs, vocabulary(), with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in [*enumerate(ODD), (3, ODD[3])]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            expected.append((i, at // 2048, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), part))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_words_of_letters_are_encoded_together():
    """The tokenizer is asked for a few long texts instead of for every word."""
    plain, asked = Tokenizer.from_str(vocabulary()), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder, rng = Encoder(vocabulary()), random.Random(5)
    encoder.tokenizer = Counting()
    # Made up for the test; the letters of the last text are split by the vocabulary's rules.
    texts = [" ".join("".join(rng.choices("aeinorst\u00e9", k=rng.randint(1, 9))) + rng.choice(["", ",", "."]) for _ in range(1000)),
             "\u0130stanbul \u0915\u093c\u0958 tank"]
    for text in texts:
        asked.clear()
        ids, starts = encoder.encode(pa.array([text, None, text]))
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected * 2 and starts.tolist() == [0, len(expected), len(expected), 2 * len(expected)]
        assert len(asked) <= 10


def test_sequences_have_no_gaps_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(i % 5, ODD[i % len(ODD)]) for i in range(40)], "doc_id long, text string")
    rows = pack_documents(docs).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(rows) == token_pieces(docs, vocabulary()).count()


def test_nothing_to_pack(spark):
    empty = spark.createDataFrame([], "doc_id long, length long")
    assert pack(empty).columns == ["doc_id", "length", "sequence_id", "offset"]
    assert pack(empty).count() == 0
