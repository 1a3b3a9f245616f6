"""Counting the tokens of documents of any length exactly.

Short texts are encoded whole.  A huge one is encoded in overlapping chunks, so that memory follows the
chunk: where both chunks of an overlap have a token boundary that no piece of the split pattern can
cross, they agree from there on, and the counts are spliced at that place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .batches import keyed_texts, slices, table

VOCABULARY = "byte_bpe_50k.json"
MOST_TOKENS = 512
CHUNK, OVERLAP = 40_000, 200
SLICE = 250_000
# Of the characters behind a place, the split pattern looks at three at most.
LOOKAHEAD = 3
# Byte-level vocabularies split texts into contractions, runs of letters, of digits and of other
# characters, each after one space at most, and runs of white space.  None of these pieces goes on
# from a letter to anything else, from a digit to anything else, or from a visible character to a space.
CERTAIN = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\x1c-\x1f\x85])(?=[ \t-\r])")


@lru_cache(maxsize=2)
def tokenizer(spec: str):
    """The library's tokenizer, built once in each worker process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    built = Tokenizer.from_str(spec)
    built.no_truncation()
    built.no_padding()
    return built


class LongTexts:
    """Counts the tokens of a text chunk by chunk."""

    def __init__(self, model, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model, self.chunk, self.overlap = model, chunk, overlap
        self.special = max((len(t.content) for t in model.get_added_tokens_decoder().values()), default=0)

    def boundaries(self, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """(where each token of a stretch starts, where it ends), as offsets in the whole text."""
        offsets = self.model.encode(text[start:stop], add_special_tokens=False).offsets
        return (np.array(offsets, np.int64).reshape(-1, 2) + start).T

    def count(self, text: str) -> int:
        total, start = 0, 0
        stop = min(self.chunk, len(text))
        begins, ends = self.boundaries(text, start, stop)
        while stop < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, stop - overlap)
                further = min(begin + max(self.chunk, 2 * overlap), len(text))
                later, later_ends = self.boundaries(text, begin, further)
                # a boundary near the end could change with the characters that follow
                sure = stop - max(LOOKAHEAD, self.special)
                certain = [m.start() for m in CERTAIN.finditer(text, begin + 1, max(begin + 1, sure))]
                shared = np.intersect1d(np.intersect1d(ends, later), certain)
                if len(shared):
                    break
                if begin == start:  # nothing to splice at: the chunk itself has to grow
                    begins, ends = later, later_ends
                    shared = None
                    break
                overlap *= 2
            if shared is not None:
                place = shared[-1]
                total += int(np.searchsorted(begins, place))
                keep = np.searchsorted(later, place)
                begins, ends, start = later[keep:], later_ends[keep:], int(place)
            stop = further
        return total + len(begins)


def token_counts(docs: DataFrame, vocabulary: str, most_tokens: int = MOST_TOKENS,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``most_tokens``).

    ``vocabulary`` is the path of a byte-level tokenizer file on the driver; its text goes to the
    executors.  Texts longer than ``chunk`` characters are encoded in chunks that overlap by ``overlap``
    characters, more where the chunks don't agree.  NULL and empty texts have no tokens; repeated rows
    and NULL ids are counted each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(spec.value)
        long_texts = LongTexts(model, chunk, overlap)
        for part in slices(batches, limit=SLICE):
            texts = part.column("text").to_pylist()
            counts = np.zeros(len(texts), np.int64)
            short = [k for k, t in enumerate(texts) if len(t) <= chunk]
            whole = model.encode_batch_fast([texts[k] for k in short], add_special_tokens=False)
            counts[short] = [len(e) for e in whole]
            for k in set(range(len(texts))).difference(short):
                counts[k] = long_texts.count(texts[k])
            sizes = np.array([len(t.encode()) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(counts), pa.array(counts > most_tokens)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has, and which ones exceed a context of 512."""
    return token_counts(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
