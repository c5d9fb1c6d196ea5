"""Word shingles of a text as sets of 64-bit hashes, computed with numpy inside a task."""

from __future__ import annotations

import numpy as np

#: Words hashed at once; bounds the working memory of a very long text.
WORDS_AT_ONCE = 200_000

_SPACES = (0x20, *range(0x09, 0x0E))
_rng = np.random.default_rng(20_24)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # A-Z count as a-z
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def count_words(data: bytes) -> int:
    """Number of runs of bytes other than a space or \\t\\n\\v\\f\\r."""
    word = _IS_WORD[np.frombuffer(data, dtype=np.uint8)]
    return int(np.count_nonzero(word[1:] & ~word[:-1])) + bool(len(word) and word[0])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per run of bytes other than a space or \\t\\n\\v\\f\\r, with A-Z read as a-z."""
    raw = np.frombuffer(data, dtype=np.uint8)
    word = np.zeros(len(raw) + 2, dtype=bool)
    word[1:-1] = _IS_WORD[raw]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), dtype=np.uint64)
    for lo in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[lo : lo + WORDS_AT_ONCE], ends[lo : lo + WORDS_AT_ONCE]
        part = raw[s[0] : e[-1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * _powers(_BASE, len(part)), out=sums[1:])
        back = _powers(_INVERSE, len(part))
        out[lo : lo + len(s)] = mix((sums[e - s[0]] - sums[s - s[0]]) * back[s - s[0]])
    return out


def shingle_set(data: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; a shorter text is one shingle, an empty one none."""
    if not data:
        return np.empty(0, dtype=np.uint64)
    hashes = word_hashes(data)
    n = min(words, len(hashes))
    if n == 0:
        return hashes
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + len(total)]
    return np.unique(mix(total + np.uint64(n)))
