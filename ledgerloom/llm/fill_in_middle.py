"""Rearranging documents so that a model learns to fill in their middle.

A document is cut at two line ends into prefix, middle and suffix, and the middle moves to the end
behind markers.  The cuts are drawn from a hash of the document's id, so a rerun gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import keyed_texts, slices, table, utf8
from .boundaries import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
CHANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
SLICE = 1_000_000


def draws(seed: int) -> Column:
    """Four numbers below 2**32 from the id: the first groups of its salted SHA-256."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def line_ends(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts end, and how many end before each text begins.

    A line ends behind its line feed; what follows the last line feed of a text is a line too.
    """
    breaks = np.flatnonzero(data == 10) + 1
    last = ends[1:][ends[1:] > ends[:-1]]
    stops = np.union1d(breaks, last)
    return stops, np.searchsorted(stops, ends, side="right")


def rearranged(docs: DataFrame, seed: int = SEED, changed: int = CHANGED_PERCENT,
               suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Per document: doc_id, n (its lines), form, prefix_chars, middle_chars (code points) and output.

    About ``changed`` percent of the texts are rearranged, of these ``suffix_first`` percent with the
    suffix before the prefix (form spm) and the others with the prefix first (psm).  The rest keep their
    text (plain, no lengths), as do NULL and empty texts and those that hold a marker.  Repeated rows are
    rearranged alike; a NULL id draws like an empty one.
    """
    markers = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            data, ends = utf8(part.column("text"))
            h = part.column("draws").flatten().to_numpy().reshape(-1, 4)
            stops, first = line_ends(data, ends)
            lines = BoundarySet(stops)
            n = np.diff(first)
            cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            # the k-th line of a text ends at its rank in the whole batch; no line, no step into the text
            at = np.where(cuts > 0, lines.select(np.maximum(cuts + first[:-1, None] - 1, 0).ravel())
                          .reshape(-1, 2) if len(stops) else 0, ends[:-1, None])
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            forms, outputs = [], []
            whole = data.tobytes()
            for a, b, (left, right), (_, _, h3, h4) in zip(ends[:-1].tolist(), ends[1:].tolist(),
                                                           at.tolist(), h.tolist()):
                text = whole[a:b]
                if a == b or h3 % 100 >= changed or any(m in text for m in markers):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, middle, suffix = whole[a:left], whole[left:right], whole[right:b]
                p, s, m = markers
                psm = h4 % 100 >= suffix_first
                forms.append("psm" if psm else "spm")
                outputs.append(b"".join((p, prefix, s, suffix, m, middle) if psm else
                                        (s, suffix, p, prefix, m, middle)))
            forms = pa.array(forms, pa.string())
            plain = np.array([f == "plain" for f in forms.to_pylist()], bool)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n.astype(np.int64)), forms,
                 pa.array(characters[at[:, 0]] - characters[ends[:-1]], pa.int64(), mask=plain),
                 pa.array(characters[at[:, 1]] - characters[at[:, 0]], pa.int64(), mask=plain),
                 pa.array(outputs, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return keyed_texts(docs).withColumn("draws", draws(seed)).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = (F.when(F.col(form) == "psm", F.get(parts, F.lit(a))).otherwise(F.get(parts, F.lit(b)))
                      for a, b in ((1, 2), (2, 1)))
    return (F.when(F.col(form) == "plain", F.col(output))
            .otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix)))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the new text and of the one restored from it."""
    digest = {f"{name}_sha256": F.sha2(text.cast("binary"), 256)
              for name, text in (("output", F.col("output")), ("restored", restored()))}
    return rearranged(table(spark, root, "documents")).withColumns(digest).drop("output")
