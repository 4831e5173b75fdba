"""Vectorised word hashing: whole texts become arrays of 64-bit word hashes."""
from __future__ import annotations

import numpy as np

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes inside words: everything but ASCII white space, or letters, digits and all of non-ASCII.
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None, inside: np.ndarray) -> np.ndarray:
    """One hash per word, in text order; ASCII letters count as lower case.

    ``inside`` says which bytes belong to words. Long texts are hashed in
    slices cut between words, so memory stays near the text's own size.
    """
    if not text:
        return np.empty(0, np.uint64)
    raw = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    word = inside[raw]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    return span_hashes(raw, edges[::2], edges[1::2])


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span; spans ascend and do not overlap."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        a, b = starts[first], ends[last - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUES[raw[a:b]] * _power(_BASE, b - a), out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        out[first:last] = (sums[e] - sums[s]) * _power(_INVERSE, b - a)[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + words[i : i + count]
    return mix(h)
