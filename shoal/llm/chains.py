"""A linear-chain conditional random field over the words of texts.

A word's own evidence is the sum of weights of its features: the word itself,
its beginnings, endings and letter triples. Learned transitions join it with
the labels of its neighbours, and the forward-backward algorithm gives the
probability of every label of every word. Long words and text without spaces
are read in overlapping pieces, each of which counts as a word. Texts are worked on in windows that
overlap by so many words that what lies beyond has no weight any more.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa

from shoal.llm.tokens import gather, words_of

FEATURE_BITS = 18
WINDOW = 256
OVERLAP = 24
# Each of these windows takes some 30 KB while it is worked on.
WINDOWS_AT_ONCE = 512
CACHED_WORDS = 400_000
LISTED_WORDS = 4096
# A word of more letters is read in pieces of ``PIECE`` letters, each beginning ``STEP`` after the last.
LONGEST_WORD = 24
PIECE, STEP = 12, 4
# Scripts that put no spaces between words (Thai to Khmer, kana and Han) are read in shorter pieces.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
UNSPACED_PIECE, UNSPACED_STEP = 6, 3
UNSPACED_START = re.compile(f"[{UNSPACED}]")
RUN = re.compile(rf"[{UNSPACED}]+|[^\s{UNSPACED}]+")


def pieces(word: str) -> list[tuple[int, int]]:
    """Where the tokens of a word lie: the word itself or, in a long one or one of several parts, overlapping pieces.

    Parts end at any Unicode white space and where a script without spaces
    begins or ends. Every letter is in a piece.
    """
    if len(word) <= LONGEST_WORD and word.isascii():
        return [(0, len(word))]
    found = []
    for run in RUN.finditer(word):
        start, end = run.span()
        if UNSPACED_START.match(run[0]):
            size, step = UNSPACED_PIECE, UNSPACED_STEP
        else:
            size, step = (PIECE, STEP) if end - start > LONGEST_WORD else (LONGEST_WORD, LONGEST_WORD)
        found += [(at, min(at + size, end)) for at in range(start, max(end - size + step, start + 1), step)]
    return found or [(0, len(word))]


def tokens_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct tokens of the texts, each text's tokens as places in that list, and where each text's begin."""
    words, codes, starts = words_of(texts)
    cuts = {i: pieces(w) for i, w in enumerate(words) if len(w) > LONGEST_WORD or not w.isascii()}
    cuts = {i: cut for i, cut in cuts.items() if cut != [(0, len(words[i]))]}
    if not cuts:
        return words, codes, starts
    place = {w: i for i, w in enumerate(words)}
    parts = [[place.setdefault(words[i][a:b], len(place)) for a, b in cuts[i]] if i in cuts else [i] for i in range(len(words))]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter((t for part in parts for t in part), np.int64, int(lengths.sum()))
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    return list(place), gather(flat, np.cumsum(lengths) - lengths, lengths, codes), ends[starts]


def features(word: str) -> list[int]:
    """Numbers of a token's features, the first of which all tokens have; case and punctuation at its ends do not count."""
    w = (word.strip(".,;:!?\"'()[]|") or word).lower().encode()
    n = len(w)
    marked = b"<" + w + b">"
    found = [0, crc32(marked)]
    found += [crc32(w[:k], 1) for k in range(2, min(n, 10) + 1)]
    found += [crc32(w[-k:], 2) for k in range(2, min(n, 6) + 1)]
    found += [crc32(marked[i : i + 4], 3) for i in range(n - 1)]
    return [f >> (32 - FEATURE_BITS) for f in found]


def feature_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' features, one after another, and where each word's begin."""
    flat, n = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), LISTED_WORDS):  # a list of numbers takes ten times the memory of an array
        found = [features(w) for w in words[at : at + LISTED_WORDS]]
        n.append(np.fromiter(map(len, found), np.int64, len(found)))
        flat.append(np.fromiter((f for x in found for f in x), np.int32, int(n[-1].sum())))
    lengths = np.concatenate(n)
    return np.concatenate(flat), np.cumsum(lengths) - lengths


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and number of words before the part that counts, of each window of the texts."""
    n = np.diff(starts)
    count = -(-n // WINDOW)
    text = np.repeat(np.arange(len(n)), count)
    k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    own = starts[:-1][text] + k * WINDOW
    first = np.maximum(own - OVERLAP, starts[:-1][text])
    return first, np.minimum(own + WINDOW + OVERLAP, starts[1:][text]), own - first


@dataclass
class Chain:
    """Weights by feature and label, and by label and next label."""

    labels: list[str]
    weights: np.ndarray = field(default=None)
    moves: np.ndarray = field(default=None)

    def __post_init__(self):
        k = len(self.labels)
        self.weights = np.zeros((1 << FEATURE_BITS, k), np.float32) if self.weights is None else self.weights
        self.moves = np.zeros((k, k)) if self.moves is None else self.moves
        self._rows: dict[str, int] = {}
        self._known = np.zeros((0, k), np.float32)

    def __getstate__(self):
        return {"labels": self.labels, "weights": self.weights, "moves": self.moves}

    def __setstate__(self, state):
        self.__init__(**state)

    def evidence(self, words: list[str]) -> np.ndarray:
        """Each word's own score of each label."""
        if len(self._rows) > CACHED_WORDS:
            self._rows, self._known = {}, self._known[:0]
        new = [w for w in words if w not in self._rows]
        if new:
            flat, starts = feature_table(new)
            self._known = np.concatenate([self._known, np.add.reduceat(self.weights[flat], starts)])
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
        return self._known[np.fromiter((self._rows[w] for w in words), np.int64, len(words))]

    def marginals(self, scores: np.ndarray, starts: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """The probability of each label of each word; adds expected moves to ``pairs`` if given."""
        out = np.zeros_like(scores, dtype=np.float32)
        first, end, before = windows(starts)
        order = np.argsort(first - end, kind="stable")
        move = np.exp(self.moves)
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            some = order[at : at + WINDOWS_AT_ONCE]
            f, n = first[some], (end - first)[some]
            grid = np.minimum(f[:, None] + np.arange(n[0]), len(scores) - 1)
            inside = np.arange(n[0]) < n[:, None]
            own = scores[grid].astype(np.float64)
            own = np.exp(own - own.max(2, keepdims=True))
            live = inside.sum(0)  # the windows are in order of length
            ahead = np.ones_like(own)
            ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
            for t in range(1, n[0]):
                a = ahead[: live[t], t - 1] @ move * own[: live[t], t]
                ahead[: live[t], t] = a / a.sum(1, keepdims=True)
            back = np.ones_like(own)
            for t in range(n[0] - 2, -1, -1):
                b = own[: live[t + 1], t + 1] * back[: live[t + 1], t + 1] @ move.T
                back[: live[t + 1], t] = b / b.sum(1, keepdims=True)
            both = ahead * back
            both /= both.sum(2, keepdims=True)
            mine = inside & (np.arange(n[0]) >= before[some][:, None]) & (np.arange(n[0]) < before[some][:, None] + WINDOW)
            out[grid[mine]] = both[mine]
            if pairs is not None:
                for t in range(1, n[0]):
                    b = own[: live[t], t] * back[: live[t], t]
                    a = ahead[: live[t], t - 1]
                    total = np.einsum("ni,ij,nj->n", a, move, b)
                    pairs += (a / total[:, None]).T @ b * move
        return out

    def fit(self, words: list[str], codes: np.ndarray, starts: np.ndarray, truth: np.ndarray,
            rounds: int = 6, batches: int = 8, rate: float = 0.3, decay: float = 1e-5, seed: int = 5) -> Chain:
        """Raise the likelihood of the labels ``truth`` of the words ``codes`` by adaptive gradient steps."""
        k, texts = len(self.labels), len(starts) - 1
        flat, at = feature_table(words)
        spread = np.repeat(np.arange(len(words)), np.diff(np.append(at, len(flat))))
        seen, moved = np.full(self.weights.shape, 1e-3, np.float32), np.full((k, k), 1.0)
        rng = np.random.default_rng(seed)
        for _ in range(rounds):
            for part in np.array_split(rng.permutation(texts), min(batches, texts)):
                n = np.diff(starts)[part]
                begin = np.concatenate([[0], np.cumsum(n)])
                here = np.repeat(starts[part] - begin[:-1], n) + np.arange(begin[-1])
                if not len(here):
                    continue
                own = np.add.reduceat(self.weights[flat], at)
                expected = np.zeros((k, k))
                p = self.marginals(own[codes[here]], begin, expected)
                y = truth[here]
                gap = -p
                gap[np.arange(len(y)), y] += 1
                scale = 1 / len(here)
                g = np.stack([
                    np.bincount(flat, np.bincount(codes[here], gap[:, j], len(words))[spread], len(self.weights)) for j in range(k)
                ], 1).astype(np.float32) * scale * 1e3 - decay * self.weights
                seen += g * g
                self.weights += rate * g / np.sqrt(seen)
                inner = np.ones(len(y), bool)
                inner[begin[:-1][n > 0]] = False
                next_ = np.flatnonzero(inner)
                real = np.bincount(y[next_ - 1] * k + y[next_], minlength=k * k).reshape(k, k)
                d = (real / max(1, real.sum()) - expected / max(1e-9, expected.sum())) * 10
                moved += d * d
                self.moves += rate * d / np.sqrt(moved)
        return self

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each label of each token of the texts, and where each text's tokens begin."""
        words, codes, starts = tokens_of(texts)
        if not len(codes):
            return np.zeros((0, len(self.labels)), np.float32), starts
        return self.marginals(self.evidence(words)[codes], starts), starts


def by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the words' values by text, in double precision."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
