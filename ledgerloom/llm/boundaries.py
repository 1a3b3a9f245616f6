"""A compressed set of increasing positions that answers "where is the k-th one?".

Positions are grouped by all but their last 16 bits, and each group is kept in the smallest of three
containers: a sorted array for few positions, runs for neighbouring ones, a bitmap for many.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8
ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)


class ArrayContainer:
    """Sorted 16-bit positions; two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.low[rank].astype(np.int64)


class RunContainer:
    """First position of each run of neighbours, and how many positions stand before it."""

    def __init__(self, low: np.ndarray, heads: np.ndarray):
        self.first, self.before = low[heads].astype(np.uint16), heads.astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, side="right") - 1
        return self.first[run].astype(np.int64) + rank - self.before[run]


class BitmapContainer:
    """A bit per position, and the number of positions up to each byte."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.upto = np.cumsum(ONES[self.bytes])

    def select(self, rank: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.upto, rank, side="right")
        within = rank - np.where(byte > 0, self.upto[byte - 1], 0)
        bits = np.unpackbits(self.bytes[byte][:, None], axis=1, bitorder="little")
        return byte * 8 + np.argmax(np.cumsum(bits, axis=1, dtype=np.int64) > within[:, None], axis=1)


def container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for the sorted distinct positions of one group."""
    heads = np.flatnonzero(np.append(True, low[1:] != low[:-1] + 1))
    if 4 * len(heads) < min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low, heads)
    return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """An increasing sequence of distinct positions, from 0 on."""

    def __init__(self, positions: np.ndarray):
        group = positions >> 16
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(positions) else positions
        stops = np.append(starts[1:], len(positions))
        self.groups = group[starts]
        self.upto = stops
        self.containers = [container(positions[a:b] & (SPAN - 1)) for a, b in zip(starts, stops)]

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The positions with these ranks, counted from 0: find the container, then look inside it."""
        at = np.searchsorted(self.upto, rank, side="right")
        out = np.zeros(len(rank), np.int64)
        for k in np.unique(at):
            own = at == k
            before = self.upto[k - 1] if k else 0
            out[own] = self.groups[k] * SPAN + self.containers[k].select(rank[own] - before)
        return out
