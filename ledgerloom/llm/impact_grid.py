"""A grid of terms by documents that finds the best documents for a set of terms.

The grid is quartered again and again.  Every cell that holds anything keeps the greatest impact in it,
so the sum of these maxima over the cells on the way to some terms' rows bounds the score of all
documents in a range, and ranges that can't reach the best scores found so far are never entered.
"""

from __future__ import annotations

import numpy as np

WIDTH = 512


def interleaved(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Codes whose pairs of bits, from the top, name the quarter to enter at each level."""
    code = np.zeros(len(rows), np.int64)
    for k in range(height):
        code |= ((columns >> k) & 1) << (2 * k) | ((rows >> k) & 1) << (2 * k + 1)
    return code


class ImpactGrid:
    """Cells of all levels in one list: the root first, empty cells left out but for one at the end."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        """Each (row, column) is given once at most, with an impact above 0."""
        self.height = max(1, int(max(n_rows, n_columns) - 1).bit_length())
        self.n_columns = n_columns
        codes = interleaved(rows, columns, self.height)
        order = np.argsort(codes)
        codes, most = codes[order], impacts[order]
        levels = [(codes, most)]
        for _ in range(self.height):
            heads = np.flatnonzero(np.append(True, codes[1:] >> 2 != codes[:-1] >> 2)[:len(codes)])
            most = np.maximum.reduceat(most, heads) if len(heads) else most
            codes = codes[heads] >> 2
            levels.append((codes, most))
        levels.reverse()
        offsets = np.cumsum([0, *(len(c) for c, _ in levels)])
        self.empty = int(offsets[-1])
        self.most = np.concatenate([*(m for _, m in levels), [0]])
        self.quarters = np.full((self.empty + 1, 4), self.empty, np.int32)
        for level, (codes, _) in enumerate(levels[1:]):
            parents = np.searchsorted(levels[level][0], codes >> 2)
            self.quarters[offsets[level] + parents, codes & 3] = offsets[level + 1] + np.arange(len(codes))

    def best(self, rows: np.ndarray, ranks: np.ndarray, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of the ``most`` highest sums of the rows' impacts, those below ``least`` left out.

        Of equal scores, columns with the smaller number in ``ranks`` come first.  The paths to all rows
        go down together; at each step the ranges of columns with the highest bounds are halved.
        """
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # per open range: its first column, the level of its cells, and its cell on each row's path
        start, level = np.zeros(1, np.int64), np.full(1, self.height)
        cells = np.zeros((1, len(rows)), np.int32)
        bound = self.most[cells].sum(axis=1)
        while len(start):
            if len(start) > WIDTH:
                order = np.argpartition(-bound, WIDTH)
                chosen, rest = order[:WIDTH], order[WIDTH:]
            else:
                chosen, rest = np.arange(len(start)), np.zeros(0, np.int64)
            down = level[chosen] - 1
            row_half = (rows[None, :] >> down[:, None] & 1) * 2
            halves = [self.quarters[cells[chosen], row_half + side] for side in (0, 1)]
            new_cells = np.concatenate(halves)
            new_start = np.concatenate([start[chosen], start[chosen] + (1 << down)])
            new_level = np.concatenate([down, down])
            new_bound = self.most[new_cells].sum(axis=1)
            single = (new_level == 0) & (new_bound >= least)
            if single.any():
                columns = np.concatenate([columns, new_start[single]])
                scores = np.concatenate([scores, new_bound[single]])
                if len(columns) > most:
                    kept = np.lexsort((ranks[columns], -scores))[:most]
                    columns, scores = columns[kept], scores[kept]
                    least = max(least, int(scores[-1]))
            new = (new_level > 0) & (new_bound >= least)
            rest = rest[bound[rest] >= least]
            start = np.concatenate([start[rest], new_start[new]])
            level = np.concatenate([level[rest], new_level[new]])
            cells = np.concatenate([cells[rest], new_cells[new]])
            bound = np.concatenate([bound[rest], new_bound[new]])
        return columns, scores
