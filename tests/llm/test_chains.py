"""Tokens of long and unspaced words, and forward-backward against enumeration. All texts are made up for the tests."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shoal.llm.chains import Chain, pieces, tokens_of
from shoal.llm.tokens import words_of
from shoal.llm.toxicity import fit_toxicity, score_toxicity


@pytest.mark.parametrize("word", ["a", "x" * 24, "x" * 25, "ab" * 500, "魚" * 50, "net魚の網net", "pump tank", " ", "ปลา" * 9])
def test_every_letter_is_in_a_piece(word):
    found = pieces(word)
    covered = {i for a, b in found for i in range(a, b)}
    assert {i for i, c in enumerate(word) if not c.isspace()} <= covered
    assert all(b - a <= 24 for a, b in found)


def test_tokens_follow_the_words():
    texts = ["pump " + "ab" * 40 + " tank", None, "", "pump tank tank", "魚" * 10]
    tokens, codes, starts = tokens_of(pa.array(texts))
    for i, text in enumerate(texts):
        expected = [w[a:b] for w in (text or "").split(" ") if w for a, b in pieces(w)]
        assert [tokens[c] for c in codes[starts[i] : starts[i + 1]]] == expected
    assert len(set(tokens)) == len(tokens) >= len(words_of(pa.array(texts))[0])


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    chain = Chain(["a", "b", "c"], moves=rng.normal(size=(3, 3)))
    scores = rng.normal(size=(5, 3)).astype(np.float32)
    expected = np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        weight = np.exp(sum(scores[i, x] for i, x in enumerate(path)) + sum(chain.moves[x, y] for x, y in zip(path, path[1:])))
        expected[range(5), path] += weight
    assert np.allclose(chain.marginals(scores, np.array([0, 5])), expected / expected.sum(1, keepdims=True), atol=1e-5)


@pytest.mark.parametrize("letters, term", [("abcdefgh", "vilgrat"), ("".join(map(chr, range(0x5000, 0x5080))), "毒殺呪")])
def test_a_toxic_term_deep_in_unspaced_text_is_found(spark, letters, term):
    rng = random.Random(6)

    def filler(n: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randrange(5 * n, 8 * n)))

    rows = [(i, filler(15) + (term if i % 3 == 0 else "") + filler(15), int(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table)
    around = filler(20)
    asked = spark.createDataFrame([(0, around + term + around), (1, around + around)], "doc_id long, text string")
    toxic, clean = score_toxicity(asked, model).orderBy("doc_id").collect()
    assert toxic.toxicity >= 0.7 > clean.toxicity
    assert any(a < len(around) + len(term) and b > len(around) for a, b in toxic.toxic_spans)
