"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are runs of anything but ASCII white space, with A to Z in lower case.
With 64 bits, two different shingles of a pair of texts practically never meet.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 2**64, 256, dtype="u8") | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_POWERS = [np.ones(1, "u8"), np.ones(1, "u8")]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, factor in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), factor, "u8")
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_sums(content: np.ndarray) -> np.ndarray:
    """Sums over the first bytes of a text, from which ``span_hashes`` hashes any part of it."""
    return np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTE[content] * _powers(len(content))[0])])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to before each end; equal bytes have equal hashes in any text."""
    return mixed((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the text, in order."""
    content = np.frombuffer((text or "").encode().lower(), "u1")
    if not len(content):
        return np.empty(0, "u8")
    space = np.concatenate([[True], _IS_SPACE[content], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(rolling_sums(content), starts, ends)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, "u8")
    for k in range(size):
        runs = runs * _BASE + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mixed(runs))
