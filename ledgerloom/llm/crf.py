"""A linear-chain conditional random field over word shapes, trained and decoded with numpy."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

MARKED = re.compile(r"\[(\w+)\|([^\]]*)\]")
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'"
BRACKETS = EDGES + "()[]<>{}"


def shape(word: str) -> str:
    """Letters as a or A, runs of digits as their length, other characters as they are."""
    word = word[:60].strip(EDGES)
    if word.isalpha():
        return "A" if word.isupper() else "a"
    word = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word)
    return re.sub(r"\d+", lambda m: str(len(m[0])), word)[:24]


@lru_cache(20_000)
def outline(shape: str) -> str:
    """A shape without lengths, repeats reduced to one."""
    return re.sub(r"(.+?)\1+", r"\1", re.sub(r"\d+", "0", shape))


def look(word: str) -> tuple[str, str, int]:
    """A word's plain text, shape and number of digits: all that its features depend on."""
    if not word:  # beyond either end of a sequence
        return "", "", -1
    own = word.strip(BRACKETS)
    digits = 0 if own.isalpha() else min(20, sum(map(str.isdigit, word)))
    return own.lower()[:20], shape(word), digits


def traits(plain: str, shape: str, digits: int) -> list[list[str]]:
    """What a word tells of its own label, and of the words two after, one after and one before it."""
    if digits < 0:
        return [[], ["-2none"], ["-1none"], ["1none"]]
    line = outline(shape)
    return [["bias", "w:" + plain, "s:" + shape, "o:" + line, f"d:{digits}"],
            *([f"{by}w:{plain}", f"{by}o:{line}"] for by in (-2, -1, 1))]


def features(words: list[str]) -> list[list[str]]:
    """Per word: its text, shape and digits, and the texts and outlines of its neighbours."""
    known = [traits(*look(w)) for w in ("", "", *words, "")]
    return [known[k][0] + known[k - 2][1] + known[k - 1][2] + known[k + 1][3] for k in range(2, len(words) + 2)]


class Crf:
    """Labels are O and, for each kind, B- (first word) and I- (further words)."""

    def __init__(self, examples: list[str], steps: int = 250, penalty: float = 0.02):
        parsed = [self.parse(e) for e in examples]
        self.labels = ["O", *sorted({x for _, tags in parsed for x in tags} - {"O"})]
        sequences = [features(words) for words, _ in parsed]
        names = sorted({f for s in sequences for w in s for f in w})
        self.known = {f: k for k, f in enumerate(names)}
        self.plain = {"", *(f.partition("w:")[2] for f in names)}
        n, longest, size = len(parsed), max(len(s) for s in sequences), len(self.labels)
        seen = np.zeros((n, longest, len(names)))
        gold = np.zeros((n, longest, size))
        there = np.zeros((n, longest), bool)
        for i, (sequence, (_, tags)) in enumerate(zip(sequences, parsed)):
            there[i, :len(tags)] = True
            for t, (own, tag) in enumerate(zip(sequence, tags)):
                seen[i, t, [self.known[f] for f in own]] = 1
                gold[i, t, self.labels.index(tag)] = 1
        pairs = np.einsum("ita,itb->ab", gold[:, :-1], gold[:, 1:])
        self.weights, self.moves = np.zeros((len(names), size)), np.zeros((size, size))
        speeds = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(steps):
            chance, joint = self.marginals(seen @ self.weights, there)
            for value, slope, speed in (
                    (self.weights, np.einsum("itf,itl->fl", seen, gold - chance), speeds[0]),
                    (self.moves, pairs - joint, speeds[1])):
                slope = slope - penalty * value
                speed += slope ** 2
                value += 0.5 * slope / np.sqrt(speed)
        # a kind's further word never follows anything but that kind
        for a, before in enumerate(self.labels):
            for b, after in enumerate(self.labels):
                if after[0] == "I" and before[2:] != after[2:]:
                    self.moves[a, b] = -1e6

    @staticmethod
    def parse(example: str) -> tuple[list[str], list[str]]:
        words, tags, end = [], [], 0
        for m in [*MARKED.finditer(example), None]:
            between = example[end:m.start() if m else None].split()
            words += between
            tags += ["O"] * len(between)
            if m:
                own = m[2].split()
                words += own
                tags += [f"{'I' if k else 'B'}-{m[1]}" for k in range(len(own))]
                end = m.end()
        return words, tags

    def marginals(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each label's chance at each word, and the expected count of each pair of labels."""
        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

        n, longest, size = scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += total(ahead[:, t - 1, :, None] + self.moves, 1)
        for t in range(longest - 2, -1, -1):
            new = total(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(there[:, t + 1, None], new, 0)
        whole = total(ahead[:, 0] + back[:, 0], 1)
        chance = np.exp(ahead + back - whole[:, None, None]) * there[:, :, None]
        joint = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None, :]
                       - whole[:, None, None, None]) * there[:, 1:, None, None]
        return chance, joint.sum(axis=(0, 1))

    def decode(self, sequences: list[list[str]]) -> list[list[tuple[int, str]]]:
        """Per sequence, the place and label of each word whose likeliest label is not O.

        Every word counts.  Where no labelling of a stretch could beat O, the search for the best path
        (Viterbi) is left out; its result is the same.
        """
        words, starts = ["", ""], []
        for own in sequences:
            starts.append(len(words))
            words += own
            words += ("", "")
        ids: dict[str, int] = {}
        at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
        looks: dict[tuple[str, str, int], int] = {}
        alike = []
        for plain, *rest in map(look, ids):
            key = (plain if plain in self.plain else "?", *rest)
            alike.append(looks.setdefault(key, len(looks)))
        told = np.array([self.told(*x) for x in looks])
        inside, at = at > 0, np.array(alike)[at]
        scores = told[at, 0]
        scores[2:] += told[at[:-2], 1]
        scores[1:] += told[at[:-1], 2]
        scores[:-1] += told[at[1:], 3]
        maybe = self.contested(scores, inside)
        edges = np.flatnonzero(np.diff(maybe, prepend=False, append=False)).reshape(-1, 2)
        # the sure words around a stretch take part, as the way from and to O counts
        edges[:, 0] -= inside[edges[:, 0] - 1]
        edges[:, 1] += inside[edges[:, 1]]
        scores[inside & ~maybe, 1:] = -1e6
        out: list[list[tuple[int, str]]] = [[] for _ in sequences]
        owner = np.searchsorted(starts, edges[:, 0], side="right") - 1
        for i, (a, b), path in zip(owner.tolist(), edges.tolist(), self.paths([scores[a:b] for a, b in edges])):
            out[i] += [(a + k - starts[i], self.labels[x]) for k, x in enumerate(path) if x]
        return out

    def told(self, plain: str, shape: str, digits: int) -> np.ndarray:
        """What a word adds to the scores of the labels: its own, and those of three neighbours."""
        return np.array([self.weights[[self.known[f] for f in own if f in self.known]].sum(axis=0)
                         for own in traits(plain, shape, digits)])

    def contested(self, scores: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Which words may have another label than O on the best path.

        ``gain`` is the most that a word can add over O, with the best way to it.  A word is sure if no
        stretch around it has a positive sum.
        """
        ways = self.moves.max(axis=0) - self.moves[0, 0]
        first = np.array([x[0] == "B" for x in self.labels])
        ways[first] = np.maximum(ways[first], 0)  # a sequence may begin with it
        gain = np.where(inside, (scores + ways - scores[:, :1])[:, 1:].max(axis=1), -1e4)
        total = np.concatenate([[0], np.cumsum(gain)])
        before = np.minimum.accumulate(total)[:-1]
        after = np.maximum.accumulate(total[::-1])[::-1][1:]
        return inside & (after - before + max(0, (self.moves[1:, 0] - self.moves[0, 0]).max()) > -1e-6)

    def paths(self, scores: list[np.ndarray]) -> list[list[int]]:
        """The best path through each table of scores (Viterbi, all at once)."""
        order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
        lengths = np.array([len(scores[i]) for i in order])
        best, came = [np.array([scores[i][0] for i in order])], []
        for t in range(1, int(lengths[0]) if len(lengths) else 0):
            n = int((lengths > t).sum())
            step = best[-1][:n, :, None] + self.moves
            came.append(step.argmax(axis=1))
            best.append(step.max(axis=1) + np.array([scores[i][t] for i in order[:n]]))
        out: list[list[int]] = [[]] * len(scores)
        for k, i in enumerate(order):
            path = [int(best[lengths[k] - 1][k].argmax())]
            for t in range(lengths[k] - 2, -1, -1):
                path.append(int(came[t][k, path[-1]]))
            out[i] = path[::-1]
        return out
