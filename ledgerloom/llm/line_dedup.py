"""Removing passages that repeat across documents, by hashes of their lines and of all their stretches of words.

The units are short lines and every stretch of 50 words, wherever it begins.  Of equal units anywhere
in the corpus, the one in the earliest document stays.  Neighbouring repeats form a passage, and passages
of enough words are removed.

Stretches travel in groups under the least hash of the few words they hold in common: equal stretches have
the same one, so only groups that meet another are compared stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .batches import keyed_texts, sent_if_small, slices, table, utf8
from .words import mixed, powers, spans, words

LEAST_WORDS = 50
# Repeats of fewer words count only as whole lines.
LEAST_STRETCH = 12
COMMON_SHARE, SAMPLED = 1000, 64
MOST_SENT_PASSAGES = 500_000
UNITS = "doc_id long, text_hash int, digest long, first_word int, words int, hashes array<long>"
PASSAGES = "array<struct<start:bigint,end:bigint,words:bigint,first_doc_id:bigint>>"


def least_of_each(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` neighbouring values."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (n - width)], values[n - width:])


def units_of(data: np.ndarray, ends: np.ndarray, stretch: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The units of all texts, first groups of stretches and then the lines shorter than a stretch.

    Each time text, digest, first word, words of a unit, where each group's hashes begin, and the hashes.
    The hashes of a group are those of the stretches from its first word on, one for each next word.
    """
    begin, _ = spans(data, ends)
    hashes, _, first = words(data, ends)
    count = len(hashes)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    size = 1 << max(18, int(count).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers(size, False)[:count]))

    def digests(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed((sums[b] - sums[a]) * powers(size, True)[a])

    if count >= stretch:
        part = stretch * 2 // 5
        at = np.arange(count - part + 1)
        least = least_of_each(digests(at, at + part), stretch - part + 1)
        at = np.flatnonzero(text[:count - stretch + 1] == text[stretch - 1:])
        least = least[at]
        new = np.append(True, (least[1:] != least[:-1]) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
        # stretches of a group overlap, also where one word goes on and on
        group = np.flatnonzero(new)
        new |= (np.arange(len(at)) - np.repeat(group, np.diff(np.append(group, len(at))))) % stretch == 0
        group = np.flatnonzero(new)
        own = text[at[group]]
        yield (own, least[group], at[group] - first[own], np.full(len(group), stretch), np.append(group, len(at)),
               digests(at, at + stretch))
    line = np.searchsorted(np.flatnonzero(data == 10), begin)
    opening = np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1]))[:count]
    a = np.flatnonzero(opening)
    b = np.append(a[1:], count)[:len(a)]
    a, b = a[b - a < stretch], b[b - a < stretch]
    digest = digests(a, b)
    yield text[a], digest, a - first[text[a]], b - a, np.arange(len(a) + 1), digest


def units(stretch: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in UNITS.split(", ")]
    for part in slices(batches):
        for own, digest, first_word, length, groups, hashes in units_of(*utf8(part.column("text")), stretch):
            yield pa.RecordBatch.from_arrays(
                [part.column(c).take(pa.array(own)) for c in names[:2]]
                + [pa.array(digest.view(np.int64)), pa.array(first_word, pa.int32()), pa.array(length, pa.int32()),
                   pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=names)


def with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns the word numbers ``start`` and ``end`` of passages into code points; whole lines go with their margins."""
    for part in slices(batches):
        data, ends = utf8(part.column("text"))
        begin, end = spans(data, ends)
        found = part.column("removed")
        own = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
        start, stop, *others = found.flatten().flatten()
        first = np.searchsorted(begin, ends)[own]
        a, b = first + start.to_numpy(), first + stop.to_numpy() - 1
        edges = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
        line_start = np.maximum(edges[np.searchsorted(edges, begin[a]) - 1] + 1, ends[own])
        line_end = np.minimum(edges[np.searchsorted(edges, end[b])], ends[own + 1])
        opens = (a == first) | (end[a - 1] <= line_start)
        closes = (b + 1 == np.searchsorted(begin, ends)[own + 1]) | (begin[(b + 1) % len(begin)] >= line_end)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        offsets = [pa.array(characters[at] - characters[ends[own]]) for at in (
            np.where(opens, line_start, begin[a]), np.where(closes, line_end, end[b]))]
        passages = pa.StructArray.from_arrays([*offsets, *others], ["start", "end", "words", "first_doc_id"])
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(found.value_lengths().to_numpy())), pa.int32()), passages)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), lists],
                                         names=["doc_id", "text", "removed"])


def repeated_words(texts: DataFrame, least_words: int) -> DataFrame:
    """The repeated passages by the numbers of their words: doc_id, text_hash, start, end, words, first_doc_id."""
    def found(some: DataFrame) -> DataFrame:
        return some.mapInArrow(partial(units, max(least_words, LEAST_STRETCH)), UNITS)

    def one_by_one(groups: DataFrame, *columns: Column | str) -> DataFrame:
        return groups.select("digest", *columns, F.posexplode("hashes").alias("place", "hash"))

    # the copies of a very common unit need not meet in one task; fewer than COMMON_SHARE digests are so common
    place = F.xxhash64("doc_id", "text_hash")
    sample = stored(found(texts.where(F.pmod(place, F.lit(SAMPLED)) == 0)).select("digest"), "sampled-units")
    common = F.col("digest").isin([r.digest for r in sample.groupBy("digest").count().where(
        F.col("count") > max(1, sample.count() / COMMON_SHARE)).select("digest").collect()])
    alike = (found(texts).where(common).groupBy("digest", "hashes")
             .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    first = stored(one_by_one(alike, "doc_id", "copies").groupBy("digest", "hash")
                   .agg(F.min("doc_id").alias("common_first"), F.sum("copies").alias("copies"))
                   .where("copies > 1").drop("copies"), "common-units")
    group = ["digest", "share"]
    groups = (found(texts).withColumn("share", F.when(common, F.pmod(place, F.lit(COMMON_SHARE))).otherwise(-1))
              .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*group)))
              # a group can also repeat within itself, as where one word goes on and on
              .where("copies > 1 or share >= 0 or size(array_distinct(hashes)) < size(hashes)"))
    text = ["doc_id", "text_hash"]
    repeats = (one_by_one(groups, "share", *text, "words", F.col("first_word").alias("group_word"))
               .withColumn("first_word", F.col("group_word") + F.col("place"))
               .join(sent_if_small(first), ["digest", "hash"], "left")
               .withColumn("own_first", F.min("first_word").over(Window.partitionBy(*group, "hash", *text)))
               .withColumn("first_doc_id", F.coalesce(
                   "common_first", F.min("doc_id").over(Window.partitionBy(*group, "hash"))))
               .where((F.col("first_word") > F.col("own_first"))
                      | ~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
               .groupBy(*group, *text, "group_word", "words")
               .agg(F.min("first_word").alias("start"), F.max(F.col("first_word") + F.col("words")).alias("end"),
                    F.min_by("first_doc_id", "first_word").alias("first_doc_id")))
    so_far = Window.partitionBy(*text).orderBy("start", "end")
    reach = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("starts", F.when(F.col("start") <= reach, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(so_far)).groupBy(*text, "run")
            .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
                 F.min_by("first_doc_id", "start").alias("first_doc_id"))
            .withColumn("words", F.col("end") - F.col("start")).where(F.col("words") >= least_words).drop("run"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with runs of at least ``least_words`` words that stand earlier in the corpus.

    Returns doc_id, text and removed: start and end (code points, the last line's break not included), words,
    and first_doc_id, the document that keeps the first of the words.  Words compare with A-Z lowered,
    whatever the white space between them, line breaks included.  The document with the smallest id keeps a
    unit, and of a unit repeated within a text the first stays.  Texts that share an id don't count as repeats
    of each other, nor do those without one.

    Every passage of ``least_words`` words or more is found, to the word.  Lines that each stand earlier, if in
    different places, form a passage too.
    """
    texts = keyed_texts(docs).withColumn("text_hash", F.hash("text"))
    passages = stored(repeated_words(texts, least_words), "repeated-passages")
    removed = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "words", "first_doc_id"))).alias("removed"))
    if passages.count() <= MOST_SENT_PASSAGES:  # numbers only, some 40 bytes each; no text has to move then
        removed = F.broadcast(removed)
    same = [F.col("found.doc_id").eqNullSafe(F.col("docs.doc_id")),
            F.col("found.text_hash") == F.col("docs.text_hash")]
    return (texts.alias("docs").join(removed.alias("found"), same).select("docs.doc_id", "text", "removed")
            .mapInArrow(with_offsets, f"doc_id long, text string, removed {PASSAGES}"))


def shortened(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that lose repeated passages: doc_id, text (what remains), kept, removed.

    ``removed`` lists the passages (start, end, words, first_doc_id) and ``kept`` the remaining
    stretches (start, end), all by their offsets in the original text, so ``text`` is the stretches
    of ``kept`` joined.  NULL and empty texts lose nothing.
    """
    whole = F.struct(F.lit(-1).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"))
    bounds = F.concat(F.array(whole),
                      F.transform("removed", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))),
                      F.array(F.struct(F.length("text").cast("long").alias("start"),
                                       F.length("text").cast("long").alias("end"))))
    # a removed passage goes with the white space character after it
    kept = F.filter(F.transform(
        F.sequence(F.lit(1), F.size("removed") + 1),
        lambda k: F.struct((F.element_at("bounds", k)["end"] + 1).alias("start"),
                           F.element_at("bounds", k + 1)["start"].alias("end"))),
        lambda s: s["start"] < s["end"])
    remains = F.array_join(F.transform("kept", lambda s: F.substring(
        F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))), "")
    return (repeated_passages(docs, least_words).withColumn("bounds", bounds)
            .withColumn("kept", kept).select("doc_id", remains.alias("text"), "kept", "removed"))


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What remains of the documents that repeat passages of earlier ones, and what goes."""
    return shortened(table(spark, root, "documents"))
