"""Words of UTF-8 text as 64-bit hashes, computed for a whole slice of documents at once.

A word is a run of bytes other than the ASCII white space characters; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=2)
def powers(n: int, inverse: bool) -> np.ndarray:
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes at which each word begins and ends."""
    white = WHITE[data]
    starts = ~white
    starts[1:] &= white[:-1]
    first_bytes = ends[:-1][ends[:-1] < ends[1:]]
    starts[first_bytes] = ~white[first_bytes]
    begin = np.flatnonzero(starts)
    stops = ~white
    stops[:-1] &= white[1:]
    last_bytes = ends[1:][ends[:-1] < ends[1:]] - 1
    stops[last_bytes] = ~white[last_bytes]
    return begin, np.flatnonzero(stops) + 1


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its length in bytes, first word of each text and the count of all).

    A word's hash is a polynomial in its bytes, taken from running sums; dividing by the power at
    its start (a multiplication, as the base is odd) makes it independent of the position.
    """
    begin, end = spans(data, ends)
    size = 1 << max(18, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((LOWER[data] + U64(1)) * powers(size, False)[:len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * powers(size, True)[begin])
    return hashes, end - begin, np.searchsorted(begin, ends)


SHINGLE_WORDS = 5


def shingles(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words has its whole sequence."""
    out = []
    weights = [U64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) | 1) for k in range(SHINGLE_WORDS)]
    for a, b in zip(first[:-1], first[1:]):
        own = hashes[a:b]
        n = max(1, len(own) - SHINGLE_WORDS + 1) if len(own) else 0
        total = np.zeros(n, U64)
        for k, w in enumerate(weights[:len(own)]):
            total += own[k:k + n] * w
        out.append(np.unique(mixed(total + U64(min(len(own), SHINGLE_WORDS)))))
    return out
