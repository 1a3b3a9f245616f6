"""Finding passages of a benchmark in documents, with a budget of edits.

An item may stand in a document with up to ``edit_share`` of its characters changed.  It is cut into
one piece more than the edits allowed, so at least one piece stands unchanged wherever the item does.
One automaton finds all pieces of a block of items in a pass over the text; around each hit, Myers'
bit-parallel distance compares the item with the text.  Short items must stand there unchanged, as whole
words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import stored

from .batches import keyed_texts, sent_if_small, slices, table

EDIT_SHARE = 0.05
SHORT_CHARACTERS = 25
BLOCK_CHARACTERS = 4_000_000
FOUND = "doc_id long, item_id long, start long, end long, distance int"


def normal(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, text) of edits + 1 pieces of nearly equal length that make up the item."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str, edits: int) -> tuple[int, int] | None:
    """(distance, end) of the substring of ``text`` nearest to ``item``, if within ``edits``.

    Myers' algorithm: the differences of a column of the edit table are two bit masks, one bit for
    each character of the item.
    """
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(across | up) & full
        right_down = up & across
        distance += bool(right_up & top) - bool(right_down & top)
        right_up = right_up << 1 & full
        up = (right_down << 1 & full) | ~((same | down) | right_up) & full
        down = right_up & (same | down)
        if distance <= edits and (best is None or distance < best[0]):
            best = distance, end
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch of ``text`` begins and ends with no word cut."""
    return not (text[max(start - 1, 0):start + 1].isalnum() and start > 0
                or text[end - 1:end + 1].isalnum() and end < len(text))


class Items:
    """A block of benchmark items with the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        import ahocorasick

        self.items = [(i, t, int(len(t) * edit_share) if len(t) >= SHORT_CHARACTERS else 0) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item, edits) in enumerate(self.items):
            for offset, piece in pieces(item, edits):
                places.setdefault(piece, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            self.automaton.add_word(piece, (len(piece), at))
        self.automaton.make_automaton()

    def found(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, end, distance) of each item's nearest passage in a normalised text."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                _, item, edits = self.items[k]
                start = last + 1 - length - offset
                if k in best and best[k][0] == 0:
                    continue
                if len(item) < SHORT_CHARACTERS:
                    if whole_words(text, start, start + len(item)):
                        best[k] = 0, start, start + len(item)
                elif text.startswith(item, max(start, 0)) and start >= 0:
                    best[k] = 0, start, start + len(item)
                elif abs(tried.get(k, -2 * edits - 2) - start) > edits:
                    # windows within ``edits`` of one another overlap in all that can match
                    tried[k] = start
                    low = max(0, start - 2 * edits)
                    near = closest(item, text[low:start + len(item) + 2 * edits], edits)
                    if near and (k not in best or near[0] < best[k][0]):
                        end = low + near[1]
                        # the same comparison from the end backwards finds where the passage starts
                        back = closest(item[::-1], text[max(0, end - len(item) - edits):end][::-1], edits)
                        best[k] = near[0], end - (back or near)[1], end
        return [(self.items[k][0], a, b, d) for k, (d, a, b) in sorted(best.items())]


def original_offsets(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where spans of the normalised text stand in the text itself."""
    at: list[int] = []
    for word in re.finditer(r"\S+", text):
        at += [word.start() - 1] if at else []
        for k, c in enumerate(word[0], word.start()):
            at += [k] * len(c.lower())
    return [(at[a] if text[at[a]:at[a] + 1].strip() or a + 1 >= len(at) else at[a + 1], at[b - 1] + 1)
            for a, b in spans]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The nearest passage for every document and benchmark item that it holds.

    Returns doc_id, item_id, start and end (code points of the document's text) and the edit distance
    after lower-casing and joining white space.  NULL or empty texts hold nothing; items of fewer than
    25 characters match only unchanged and as whole words, those without a letter or digit never; equal
    items and repeated rows each match.
    The benchmark goes to the executors in blocks of bounded size, with a pass over the documents each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * size // BLOCK_CHARACTERS))
    texts = keyed_texts(docs)
    return reduce(DataFrame.unionAll, (
        in_block(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k), edit_share)
        for k in range(blocks)))


def in_block(texts: DataFrame, items: DataFrame, edit_share: float) -> DataFrame:
    block = [(r.item_id, normal(r.text)) for r in items.collect()]
    sent = texts.sparkSession.sparkContext.broadcast(
        [(i, t) for i, t in block if any(map(str.isalnum, t))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(sent.value, edit_share) if sent.value else None
        for part in slices(batches) if known else ():
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                found = known.found(normal(text))
                spans = original_offsets(text, [(a, b) for _, a, b, _ in found]) if found else []
                rows += [(doc_id, i, *span, d) for (i, _, _, d), span in zip(found, spans)]
            if rows:
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])],
                    names=["doc_id", "item_id", "start", "end", "distance"])

    return texts.mapInArrow(run, FOUND)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the benchmark that stands in a document, changed by a few edits at most."""
    return benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns.

    Each row is judged by its own text, also where ids are NULL or shared.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    found = stored(benchmark_passages(docs.select(row.alias("doc_id"), "text"), benchmark)
                   .select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return docs.withColumn("_row", row).join(sent_if_small(found), "_row", "left_anti").drop("_row")
