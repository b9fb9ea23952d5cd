"""Vectorised words and shingles of whole texts, for use inside Arrow batches.

A word is a run of bytes other than the space and the ASCII controls 9 to 13, with A-Z
lower-cased. Words become 64-bit values of a polynomial over their bytes, so a batch of
texts is hashed with a few array operations instead of a loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; a text is cut between words, never shortened.
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, WINDOW + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


def _windows(data: np.ndarray, gap: np.ndarray) -> Iterator[tuple[int, int]]:
    at, n = 0, len(data)
    while at < n:
        end = min(at + WINDOW, n)
        if end < n:
            inside = np.flatnonzero(gap[at:end])
            if len(inside):
                end = at + int(inside[-1]) + 1
            else:  # one word longer than the window
                later = np.flatnonzero(gap[end:])
                end = end + int(later[0]) + 1 if len(later) else n
        yield at, end
        at = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every word of every text: the text's index and the word's 64-bit hash, in order."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    hashes, starts = [], []
    for lo, hi in _windows(data, gap):
        part, edge = data[lo:hi], gap[lo:hi]
        first = np.flatnonzero(~edge & np.r_[True, edge[:-1]])
        last = np.flatnonzero(~edge & np.r_[edge[1:], True]) + 1
        up, down = _base_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], dtype=np.uint64, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + lo)
    if not hashes:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.searchsorted(ends, np.concatenate(starts), side="right"), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; a text without
    words has none.
    """
    owner, words = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(width)]
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i, f in enumerate(factors):
        joined += words[i : i + n] * f
    joined = mix(joined)
    sets = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            sets.append(np.unique(joined[lo : hi - width + 1]))
        elif hi > lo:
            short = sum(int(w) * int(f) for w, f in zip(words[lo:hi], factors)) + int(hi - lo)
            sets.append(mix(np.array([short % (1 << 64)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
