"""Encoding documents with a word-level BPE vocabulary, and decoding the ids again.

The vocabulary is a JSON file of a BPE model whose tokens end words with a suffix: texts are put in
normal form C and lower case, white space is dropped, and words split into letters, single digits
and other runs.  A task merges all words that it has not seen before together: an index maps each
adjacent pair's rank to every position where the pair stands, the lowest active rank is applied at all
its positions, and the positions of the pairs that arise are added to the index.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .batches import keyed_texts, return_memory, slices, table

VOCABULARY = "word_bpe_49k.json"
KEPT = 150_000
SLICE = 1_000_000
# White space by Unicode; Python's own also holds the separators 1C to 1F.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES = regex.compile(f"[{WHITE}]+")
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary with the encodings of the words seen so far."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        ids = model["model"]["vocab"]
        suffix = model["model"]["end_of_word_suffix"]
        self.base = len(ids) + len(model["added_tokens"]) + 2
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in model["model"]["merges"]]
        pairs = np.array([a * self.base + b for a, b, _ in self.merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.inner = np.array([ids[c] for c in byte_characters()])
        self.final = np.array([ids[c + suffix] for c in byte_characters()])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # (number of tokens, ids, decoded text) of words, and of chunks between white space
        self.words: dict[str, tuple[int, str, str]] = {}
        self.chunks: dict[str, tuple[int, str, str]] = {}

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join([self.tokens[i] for i in ids])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, -1 for pairs that never do."""
        pairs = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word."""
        gap, dead = self.base - 1, self.base - 2
        data = np.frombuffer(b"".join([w + b"\n" for w in words]), np.uint8)
        stops = np.cumsum([len(w) + 1 for w in words]) - 1
        symbols = self.inner[data]
        symbols[stops - 1] = self.final[data[stops - 1]]
        symbols[stops] = gap
        following = np.arange(1, len(symbols) + 1)
        previous = np.arange(-1, len(symbols))
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(starts: np.ndarray) -> None:
            ranks = self.rank(symbols[starts], symbols[following[starts]])
            known = ranks >= 0
            ranks, starts = ranks[known], starts[known]
            order = np.argsort(ranks, kind="stable")
            ranks, starts = ranks[order], starts[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                if a < b:
                    new = int(ranks[a])
                    if new not in places:
                        places[new] = []
                        heapq.heappush(active, new)
                    places[new].append(starts[a:b])

        index(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, both = self.merges[rank]
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if left == right:  # of pairs that overlap, the first, third, ... merge
                run = np.cumsum(np.append(True, following[at[:-1]] != at[1:])[:len(at)])
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            if not len(at):
                continue
            other = following[at]
            after = following[other]
            symbols[at], symbols[other] = both, dead
            following[at], previous[after] = after, at
            before = previous[at]
            # a start of one new pair may be listed twice; np.unique above removes it
            index(np.concatenate([before[before >= 0], at]))
        alive = symbols[symbols != dead]
        bounds = np.flatnonzero(alive == gap).tolist()
        ids = alive.tolist()
        return [ids[a:b] for a, b in zip([0, *[b + 1 for b in bounds]], bounds)]

    def split(self, text: str) -> list[str]:
        """The words of a text, tokens of the vocabulary's own list among them."""
        out: list[str] = []
        for piece in self.special_pattern.split(text) if "<|" in text else (text,):
            if piece in self.special:
                out.append(piece)
            else:
                # each capital letter is lowered alone, so sigma has no final form
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += WORDS.findall(piece)
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks not seen before; their words are merged together."""
        split = [self.split(c) for c in chunks]
        unseen = [*set().union(*split).difference(self.words)]
        own = [[self.special[w]] if w in self.special else None for w in unseen]
        merged = iter(self.merged([w.encode() for w, o in zip(unseen, own) if not o]) if unseen else ())
        for word, ids in zip(unseen, own):
            ids = ids or next(merged)
            self.words[word] = len(ids), " ".join(map(str, ids)), self.decode(ids)
        for chunk, words in zip(chunks, split):
            self.chunks[chunk] = joined([self.words[w] for w in words])

    def forget(self) -> None:
        """Give up the encodings of the words seen so far."""
        self.words.clear()
        self.chunks.clear()

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text: the number of tokens, the decimal ids joined by spaces, the decoded text."""
        split = [t.split() if not any(c in t for c in SEPARATORS) else SPACES.sub(" ", t).split(" ")
                 for t in texts]
        for kept in (self.words, self.chunks):
            if len(kept) > KEPT:
                kept.clear()
        self.learn(set().union(*split).difference(self.chunks))
        for chunks in split:
            yield joined([*map(self.chunks.__getitem__, chunks)])


def joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if len(parts) == 1:
        return parts[0]
    counts, ids, decoded = zip(*[p for p in parts if p[0]]) if parts else ((), (), ())
    return sum(counts), " ".join(ids), " ".join(decoded)


@lru_cache(maxsize=2)
def model_of(spec: str) -> WordBpe:
    """The vocabulary, built once in each worker process."""
    return WordBpe(spec)


def encoded(docs: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens, ids (array) and decoded text.

    ``vocabulary`` is the path of the vocabulary file on the driver; its text goes to the executors.
    NULL and empty texts have no tokens; repeated rows are encoded each.  With ``digests``, the last
    two columns are the lower-case hex SHA-256 of the ids, joined by spaces, and of the decoded text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(spec.value)
        try:
            for part in slices(batches, limit=SLICE):
                counts, ids, decoded = zip(*model.encode(part.column("text").to_pylist()))
                if digests:
                    ids, decoded = ([hashlib.sha256(t.encode()).hexdigest() for t in x]
                                    for x in (ids, decoded))
                    ids, decoded = pa.array(ids), pa.array(decoded)
                else:
                    numbers = np.fromstring(" ".join(filter(None, ids)), np.int32, sep=" ")
                    ids = pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), numbers)
                    decoded = pa.array(decoded)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), ids, decoded], names=names)
        finally:
            # the worker process lives on and may serve other work next
            model.forget()
            return_memory()

    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ["long", "long", "string" if digests else "array<int>", "string"]
    return keyed_texts(docs).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests that prove its ids and their decoding."""
    return encoded(table(spark, root, "documents"), default_vocabulary(), digests=True)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
