"""What the Python side of a task holds while it works on many words."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shoal.llm.chains import Chain, feature_table
from shoal.llm.tokens import Encoder, vocabulary


def test_known_words_take_little_memory():
    encoder, count = Encoder(vocabulary()), 40_000
    texts = pa.array([" ".join(f"w{i:x}" for i in range(count))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held / count < 60


def test_windows_of_long_texts_are_worked_on_in_parts():
    words = 1_000_000
    tracemalloc.start()
    p = Chain(["a", "b"]).marginals(np.zeros((words, 2), np.float32), np.array([0, words]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and np.allclose(p, 0.5)


def test_features_are_not_listed_for_all_words_at_once():
    words = [f"somewhat{i}" for i in range(30_000)]
    tracemalloc.start()
    flat, starts = feature_table(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * flat.nbytes and len(starts) == len(words)
    assert flat[starts[20_000] : starts[20_001]].tolist() == feature_table(words[20_000:20_001])[0].tolist()
