"""Text quality by a sparse ensemble of rules.

Statistics of each text are the inputs.  Shallow trees on labelled texts propose rules, each the
conjunction of the tests on a tree's path; a lasso logistic regression keeps the few that matter; and
these become one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import slices, table, utf8
from .words import words

MOST_LABELLED = 20_000
TRAINING_PARTS = 2
TREES, DEPTH = 30, 3
PENALTY = 0.002
LEAST_SCORE = 0.3
FOLDS = 5

CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "white": (32, *range(9, 14)),
           "stop": b".,;:?", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@\\^_`{}~", "wide": range(128, 256)}
STATISTICS = [*(f"{c}_share" for c in CLASSES), "log_words", "word_length", "distinct_words", "commonest_word",
              "words_per_line", "distinct_pairs"]
CLASS_OF = np.full(256, len(CLASSES))
for _k, _bytes in enumerate(CLASSES.values()):
    CLASS_OF[[*_bytes]] = _k


def statistics(texts: pa.StringArray) -> np.ndarray:
    """A row of STATISTICS for each text; an empty text has zeros only."""
    data, ends = utf8(texts)
    n, size = len(texts), np.maximum(np.diff(ends), 1)
    out = np.zeros((n, len(STATISTICS)))
    text = np.repeat(np.arange(n), np.diff(ends))
    counts = np.bincount(text * (len(CLASSES) + 1) + CLASS_OF[data], minlength=n * (len(CLASSES) + 1))
    out[:, :len(CLASSES)] = counts.reshape(n, -1)[:, :-1] / size[:, None]
    lines = np.bincount(text, data == 10, minlength=n) + 1
    hashes, lengths, first = words(data, ends)
    total = np.diff(first)
    sums = np.append(0, np.cumsum(lengths))[first]
    for k in np.flatnonzero(total):
        own = hashes[first[k]:first[k + 1]]
        distinct, times = np.unique(own, return_counts=True)
        pairs = np.unique(own[1:] * np.uint64(3) + own[:-1]) if len(own) > 1 else own
        out[k, len(CLASSES):] = (math.log(total[k] + 1), (sums[k + 1] - sums[k]) / total[k],
                                 len(distinct) / total[k], times.max() / total[k], total[k] / lines[k],
                                 len(pairs) / max(1, total[k] - 1))
    return out


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one more column, the array ``_statistics``; a NULL text is empty."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        rows = [statistics(part.column("text"))
                for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))]
        values = np.concatenate(rows).reshape(-1) if rows else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), values)

    # not repeated where a filter uses the result
    return docs.withColumn("_statistics", measure.asNondeterministic()(F.col(text_column)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, never teaches the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


Rule = tuple[tuple[int, bool, float], ...]  # tests (statistic, at most or above, limit)


def paths(tree: str) -> Iterator[Rule]:
    """The conjunctions of tests on the way to every node of a tree, from Spark's description of it."""
    way: list[tuple[int, bool, float]] = []
    for depth, feature, sign, limit in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", tree, re.M):
        del way[len(depth) - 2:]
        way.append((int(feature), sign == "<=", float(limit)))
        yield tuple(sorted(set(way)))


def applies(rule: Rule) -> Column:
    return reduce(and_, ((F.get("_statistics", F.lit(k)) <= limit) if below else
                         (F.get("_statistics", F.lit(k)) > limit) for k, below, limit in rule))


class Rules:
    """Weighted rules; the score is the logistic function of an offset and the weights that apply."""

    def __init__(self, offset: float, weights: list[tuple[Rule, float]]):
        self.offset, self.weights = offset, weights

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(applies(r), w).otherwise(0.0) for r, w in self.weights),
                       F.lit(self.offset))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join([f"{self.offset:+.2f}"] + [
            f"{w:+.2f} if " + " and ".join(f"{STATISTICS[k]} {'<=' if b else '>'} {x:.4g}" for k, b, x in r)
            for r, w in sorted(self.weights, key=lambda x: -abs(x[1]))])


def trained(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Rules:
    """Rules learnt from the texts of labelled documents outside the held-out fold.

    About ``most`` labels at most are used, chosen by a hash of the id; labels that are NULL or have no
    document are left out.  With labels of one kind or none, the rules are empty and every score is the
    share of label 1 (a half without any).
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
    share = min(1.0, most / max(1, usable.count()))
    chosen = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("quality").cast("double").alias("label")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # ids and labels of a bounded sample; its numbers go to few partitions, as each training step reads all
    rows = (with_statistics(texts.join(F.broadcast(chosen), "doc_id")).select("_statistics", "label")
            .repartition(TRAINING_PARTS).persist())
    try:
        kinds = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(kinds) < 2:
            return Rules({0.0: -5.0, 1.0: 5.0}.get(next(iter(kinds), None), 0.0), [])
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird",
                                        subsamplingRate=0.7, minInstancesPerNode=5).fit(
            rows.select(array_to_vector("_statistics").alias("features"), "label"))
        rules = sorted({p for tree in forest.toDebugString.split("Tree ")[1:] for p in paths(tree)})
        ones = F.array(*(applies(r).cast("double") for r in rules))
        lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(
            rows.select(array_to_vector(ones).alias("features"), "label"))
        return Rules(lasso.intercept, [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6])
    finally:
        rows.unpersist()


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.3 on).

    Only the text decides a score.  NULL and empty texts are scored as empty ones; repeated rows and
    NULL ids are scored each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (with_statistics(texts).select("doc_id", "_statistics")
            .select("doc_id", held_out().alias("held_out"), trained(docs, labels).score().alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by rules learnt from labelled ones."""
    return quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least 0.3, with all their columns."""
    return (with_statistics(docs).where(trained(docs, labels).score() >= LEAST_SCORE).drop("_statistics"))
