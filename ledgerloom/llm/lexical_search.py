"""Ranking all documents for each of many queries by the words they share.

One pass over the texts notes which terms of the queries each document holds, and counts what the
weights need.  A second pass puts these notes, block by block, into a grid of impacts that is searched
for every query; a task carries each query's best documents on from block to block, so later blocks are
searched only where they can do better.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .batches import keyed_texts, slices, table
from .impact_grid import ImpactGrid

MOST_RANKED = 50
MOST_QUERY_TERMS = 200_000
BLOCK_DOCUMENTS, BLOCK_TERMS = 16_384, 2_000_000
SLICE = 500_000
# Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lowered.
FOLDED = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(FOLDED).split()


def query_blocks(queries: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[dict[int, set[bytes]]]:
    """The terms of the queries, in blocks of about ``most`` terms that fit the driver and every task."""
    texts = stored(keyed_texts(queries.where(F.col(id_column).isNotNull()), id_column, text_column), "queries")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * most)
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for row in texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(row.doc_id, set()).update(terms_of(row.text.encode()))
        yield {k: t for k, t in terms.items() if t}


def noted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document with a term: doc_id, n (its terms with repeats), and number and times of each known term."""
    known = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for part in slices(batches, limit=SLICE):
            ids, counts, ends, terms, times = [], [], [0], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary())):
                own = terms_of(text.as_py())
                if own:
                    held = [(numbers[t], n) for t, n in Counter(own).items() if t in numbers]
                    ids.append(doc_id)
                    counts.append(len(own))
                    terms += [t for t, _ in held]
                    times += [n for _, n in held]
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Searches:
    """The best documents of each query so far, over the blocks of one task."""

    def __init__(self, queries: dict[int, np.ndarray], row: np.ndarray, weights: np.ndarray, total: int,
                 terms: int, most: int):
        self.queries, self.row, self.weights = queries, row, weights
        self.total, self.terms, self.most = total, terms, most
        self.found = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}

    def add(self, ids: np.ndarray, n: np.ndarray, held: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> None:
        """Search a block of documents: ids, lengths, and the terms held, ``sizes`` of them by each."""
        rows = self.row[held]
        length = 50 + 50 * n * self.total // self.terms
        columns = np.repeat(np.arange(len(ids)), sizes)
        times = times.astype(np.int64)
        impacts = self.weights[rows] * (1_000_000_000 * times // (1000 * times + 20 * length[columns]))
        some = impacts > 0
        if not some.any():
            return
        grid = ImpactGrid(rows[some], columns[some], impacts[some], len(self.weights), len(ids))
        for query, own in self.queries.items():
            known, scores = self.found[query]
            least = int(scores[-1]) if len(scores) == self.most else 1
            at, new = grid.best(own, ids, self.most, least)
            if len(at):
                known, scores = np.append(known, ids[at]), np.append(scores, new)
                kept = np.lexsort((known, -scores))[:self.most]
                self.found[query] = known[kept], scores[kept]


def searched(notes: DataFrame, queries: dict[int, np.ndarray], row: np.ndarray, weights: np.ndarray,
             total: int, terms: int, most: int) -> DataFrame:
    """The best documents of each query in each task: item_id, doc_id, score.

    ``row`` is the grid's row for each noted term, ``weights`` the weight of each row, ``queries`` their rows.
    """
    shared = notes.sparkSession.sparkContext.broadcast((queries, row, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = Searches(*shared.value, total, terms, most)
        block: list[pa.RecordBatch] = []

        def search() -> None:
            if block:
                whole = pa.Table.from_batches(block).combine_chunks()
                lists = whole.column("terms").combine_chunks()
                searches.add(whole.column("doc_id").fill_null(NO_ID).to_numpy(), whole.column("n").to_numpy(),
                             lists.flatten().to_numpy(), whole.column("times").combine_chunks().flatten().to_numpy(),
                             np.asarray(lists.value_lengths()))
                block.clear()

        held = documents = 0
        for batch in batches:
            if documents and (documents + batch.num_rows > BLOCK_DOCUMENTS or held > BLOCK_TERMS):
                search()
                held = documents = 0
            block.append(batch)
            documents += batch.num_rows
            held += len(batch.column("terms").flatten())
        search()
        for query, (ids, scores) in searches.found.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                    names=["item_id", "doc_id", "score"])

    return notes.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, most: int = MOST_RANKED, id_column: str = "item_id",
           text_column: str = "text", most_terms: int = MOST_QUERY_TERMS) -> DataFrame:
    """The ``most`` documents with the highest scores for each query: item_id, rank (from 1), doc_id, score.

    A document scores, for each term it shares with the query, the term's weight (high for terms in few
    documents) times a share that grows with the term's repeats and falls with the document's length.
    Equal scores rank by ascending id, NULL ids last.  Documents and queries without terms (NULL and
    empty texts too) rank nowhere; repeated rows of documents rank each; queries of one id are one query
    with the terms of all, and those without an id are left out.

    Queries are taken in blocks of about ``most_terms`` terms, each of which reads the documents once.
    """
    spark = docs.sparkSession
    results = []
    for block in query_blocks(queries, id_column, text_column, most_terms):
        vocabulary = sorted(set().union(*block.values()))
        if not vocabulary:
            continue
        notes = stored(noted(docs, vocabulary), "noted-terms")
        total, terms = notes.agg(F.count("*"), F.sum("n")).first()
        # at most one row for each term of the block
        held = {r.term: r.n for r in notes.select(F.explode("terms").alias("term")).groupBy("term")
                .agg(F.count("*").alias("n")).collect()}
        if not held:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held[k] + 1))) if k in held else 0
                            for k in range(len(vocabulary))], np.int64)
        # rows of like weight lie together, which keeps the bounds of large cells close
        order = np.argsort(-weights, kind="stable")
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        number = {t: int(row[k]) for k, t in enumerate(vocabulary)}
        own = {q: np.array(sorted(number[t] for t in words)) for q, words in block.items()}
        results.append(stored(searched(notes, own, row, weights[order], total, terms, most), "ranked-in-tasks"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionAll, results).withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents closest to each benchmark item by shared words."""
    return ranked(table(spark, root, "documents"), table(spark, root, "benchmark"))
