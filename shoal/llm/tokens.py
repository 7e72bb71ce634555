"""Token ids of whole texts, a batch of texts at a time.

The vocabulary never joins text across white space, so each distinct word of a
batch is encoded once and the ids of the texts are gathered from there.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE_BYTES = 2 << 20
CACHED_WORDS = 800_000
ENCODED_AT_ONCE = 2000
MARKS = ".,;:!?"
# Ends the entries of the vocabulary that close a word.
WORD_END = "</w>"


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``most`` bytes of text, or of one longer text.

    After each, Arrow gives the memory back that it holds for later, since a
    worker lives on and shares its machine with other tasks.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        pa.default_memory_pool().release_unused()
        start = stop


def strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, each text's words as places among those, and where each text's words begin."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = parts.flatten().dictionary_encode()
    starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(words, "").as_py()
    if empty >= 0:  # what stands before leading and after trailing white space
        real = codes != empty
        codes, starts = codes[real], np.concatenate([[0], np.cumsum(real)])[starts]
    return words, codes, starts


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``coded_words``, with the distinct words as a list."""
    words, codes, starts = coded_words(texts)
    return strings(words), codes, starts


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[c] : starts[c] + lengths[c]]`` of all ``codes``, one after another."""
    n = lengths[codes]
    ends = np.cumsum(n)
    return values[np.repeat(starts[codes] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]


def parts_of(word: str) -> tuple[str, str]:
    """A word as two strings whose ids, one after the other, are those of the word.

    The vocabulary folds case and never joins letters with the punctuation
    after them, so "Tank," needs no entry beside "tank" and ",".
    """
    if "A" <= word[:1] <= "Z":
        word = word[0].lower() + word[1:]
    stem = word.rstrip(MARKS)
    if stem and stem[-1].isalpha() and "<|" not in word:
        return stem, word[len(stem) :]
    return word, ""


def all_parts(words: pa.Array) -> tuple[list[str], dict[int, str]]:
    """The first part of every word, and the second ones that are not empty by the word's place."""
    stems = pc.utf8_rtrim(pc.ascii_lower(words), characters=MARKS)
    letters = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)
    marked = pc.not_equal(pc.binary_length(words), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
    whole, first, second = strings(words), strings(stems), {}
    for i in np.flatnonzero(letters & marked).tolist():
        second[i] = whole[i][len(first[i]) :]
    for i in np.flatnonzero(~letters).tolist():
        first[i], tail = parts_of(whole[i])
        if tail:
            second[i] = tail
    return first, second


class Encoder:
    """Encodes texts with one vocabulary and remembers the parts of words it has seen lately."""

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task for every core
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        entries = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(entries.values()) + 1, bool)
        self.closing[[i for entry, i in entries.items() if entry.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        """Know only the empty part. The parts and their ids lie in arrays, a fraction of the size of a dictionary."""
        self.known, self.ids, self.lengths = pa.array([""], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, parts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encoded_letters(self, parts: list[str]) -> list[bytes]:
        """Encode parts that are letters only as one text, which takes half the time.

        Each of them ends in at least one closing id. If there are as many of
        those as parts, they tell where each part ends.
        """
        ids = array("I", self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids)
        ends = (np.flatnonzero(self.closing[np.frombuffer(ids, np.uint32)]) + 1) * 4
        if len(ends) != len(parts):
            return self._encoded(parts)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[a:z] for a, z in zip([0, *ends], ends)]

    def _learn(self, parts: list[str]) -> None:
        letters, others = [p for p in parts if p.isalpha()], [p for p in parts if not p.isalpha()]
        found: list[bytes] = []
        for encoded, some in ((self._encoded_letters, letters), (self._encoded, others)):
            for i in range(0, len(some), ENCODED_AT_ONCE):
                found += encoded(some[i : i + ENCODED_AT_ONCE])
        self.known = pa.concat_arrays([self.known, pa.array(letters + others, pa.large_string())])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, found), np.int64, len(found)) // 4])

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where each of the parts is among the known ones, after learning those that are not."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        places, before = pc.index_in(parts, value_set=self.known), len(self.known)
        if places.null_count:
            self._learn(strings(parts.filter(places.is_null()).unique()))
            places = pc.coalesce(places, pc.add(pc.index_in(parts, value_set=self.known.slice(before)), pa.scalar(before, pa.int32())))
        return places.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids begin (and the last one's end)."""
        words, codes, starts = coded_words(texts)
        first, second = all_parts(words)
        places = self._places(pa.array([*first, *second.values()], pa.large_string()))
        parts = np.zeros((len(first), 2), np.int64)  # of each word; place 0 is the empty part
        parts[:, 0] = places[: len(first)]
        parts[list(second), 1] = places[len(first) :]
        ids = gather(self.ids, np.cumsum(self.lengths) - self.lengths, self.lengths, parts.ravel())
        lengths = self.lengths[parts].sum(1)
        out = gather(ids, np.cumsum(lengths) - lengths, lengths, codes)
        return out, np.concatenate([[0], np.cumsum(lengths[codes])])[starts]


@lru_cache(maxsize=1)
def encoder(vocabulary_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(vocabulary_json)
