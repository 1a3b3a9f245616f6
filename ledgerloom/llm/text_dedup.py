"""Near-duplicate documents by MinHash, with sequential Bayesian verification of the candidates.

Texts with equal shingle sets form a class, and only classes are compared.  Bands of the signature
propose candidates.  For each pair, batches of signature values are compared until the posterior chance
of enough similarity falls below a chosen miss probability (BayesLSH; Satuluri and Parthasarathy, 2012);
what survives is verified on the full shingle sets.

A band's bucket may hold many texts, so pairs within it are not listed.  First every member is compared
with one of them; what that links is one component.  Only members outside a bucket's main component are
then compared with the rest of it, in tiles of bounded size that put out just the links between components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import stored

from .batches import keyed_texts, sent_if_small, slices, table, utf8
from .components import connected_components
from .words import mixed, shingles, words

SIMILAR = (75, 100)  # least intersection over union, as a fraction
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 16
MISS = 1e-5
TILE = 2048
TILE_SHINGLES = 1 << 20

_seeds = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
FACTORS, OFFSETS = _seeds[:HASHES] | np.uint32(1), _seeds[HASHES:]


def fewest_matches(miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal values at which a pair is still compared further.

    With a uniform prior, the chance that the similarity is at least t after m of n values were equal
    is that of at most m successes in n + 1 trials of chance t.
    """
    t, out = SIMILAR[0] / SIMILAR[1], []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Positions of the rows whose signatures may belong to similar texts."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int32)
    for k, least in enumerate(fewest_matches()):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def signatures(column: pa.Array) -> np.ndarray:
    data, offset = column.buffers()[2], column.offset
    start = int(np.frombuffer(column.buffers()[1], np.int32)[offset]) if len(column) else 0
    return np.frombuffer(data, np.uint32, len(column) * HASHES, start).reshape(-1, HASHES)


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, _, first = words(*utf8(part.column("text")))
        sets = shingles(hashes, first)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        out = np.zeros((len(full), HASHES), np.uint32)
        if len(full):
            values = np.concatenate([sets[k] for k in full]).astype(np.uint32)
            starts = np.append(0, np.cumsum(sizes[full])[:-1])
            for k in range(HASHES):
                out[:, k] = np.minimum.reduceat(values * FACTORS[k] + OFFSETS[k], starts)
        keys, marks = [None] * len(sets), [None] * len(sets)
        for row, k in zip(out, full):
            keys[k], marks[k] = set_key(sets[k]), row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("row_hash"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.int64()), pa.array(marks, pa.binary())],
            names=["doc_id", "row_hash", "n_shingles", "key", "signature"])


def set_key(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, _, first = words(*utf8(part.column("text")))
        sets = shingles(hashes, first)
        yield pa.RecordBatch.from_arrays(
            [part.column("key"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["key", "shingles"])


def unpruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = likely(signatures(batch.column("left")), signatures(batch.column("right")))
        yield batch.select(["a", "b"]).take(pa.array(near))


def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(SIMILAR[1] * both >= SIMILAR[0] * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with a column of ``values`` (key, column) for each side, as left and right."""
    return (pairs.join(values.select(F.col("key").alias("a"), F.col(column).alias("left")), "a")
            .join(values.select(F.col("key").alias("b"), F.col(column).alias("right")), "b"))


def shingle_sets(keys: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, shingles) of the classes of these keys, each read from one of its texts."""
    rows = stored(classes.select("key", "row_hash").join(keys, "key"), "compared-classes")
    return stored(texts.select("row_hash", "text").join(sent_if_small(rows), "row_hash").select("key", "text")
                  .mapInArrow(full_sets, "key long, shingles binary").dropDuplicates(["key"]), "shingle-sets")


def links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of classes whose full shingle sets are similar."""
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), classes, texts)
    return stored(with_both(pairs, sets, "shingles").mapInArrow(similar, "a long, b long"), "links")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by tile, in batches that part no tile."""
    rest: pa.RecordBatch | None = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        marks = batch.column("tile").to_numpy()
        cut = int(np.searchsorted(marks, marks[-1])) if len(marks) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def likely_pairs(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of likely pairs of different components within each tile.

    A pair counts in the first band that both signatures share, and once if both sides hold it.
    """
    marks, keys, parts, bands = (rows.column(c).to_numpy() for c in ("tile", "key", "component", "band"))
    left, outside = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("left", "outside"))
    own = signatures(rows.column("signature"))
    cuts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    for start, stop in zip(cuts, np.append(cuts[1:], len(marks))):
        x, y = (start + np.flatnonzero(left[start:stop] == side) for side in (True, False))
        for k in range(0, len(x), 16):
            a, b = (p.ravel() for p in np.meshgrid(x[k:k + 16], y, indexing="ij"))
            open_pairs = (parts[a] != parts[b]) & (~outside[b] | (keys[a] < keys[b]))
            a, b = a[open_pairs], b[open_pairs]
            near = likely(own[a], own[b])
            a, b = a[near], b[near]
            shared = (own[a] == own[b]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            yield a[shared == bands[a]], b[shared == bands[a]]


def in_likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_tiles(batches):
        found = np.zeros(rows.num_rows, bool)
        for a, b in likely_pairs(rows):
            found[a] = found[b] = True
        yield rows.filter(pa.array(found))


def tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components of each tile, confirmed on the full sets; no more than it takes."""
    for rows in whole_tiles(batches):
        keys = rows.column("key").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, np.cumsum([len(x) for x in sets])[:-1])
        seen = np.zeros(len(distinct), bool)
        group = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
        links = []
        for lefts, rights in likely_pairs(rows):
            for x in np.unique(lefts):
                seen[sets[x]] = True
                for y in rights[lefts == x]:
                    if group[x] != group[y]:
                        both = np.count_nonzero(seen[sets[y]])
                        if SIMILAR[1] * both >= SIMILAR[0] * (len(sets[x]) + len(sets[y]) - both):
                            links.append((keys[x], keys[y]))
                            group[group == group[y]] = group[x]
                seen[sets[x]] = False
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def remaining_links(members: DataFrame, components: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of a bucket that are not yet in one component.

    Members of a bucket's largest component needn't be compared with one another, so each pair has a
    member outside it.  Those members go to the left side of the bucket's tiles, all to the right side.
    Pairs are never listed: tiles first put out the members that have a likely partner, and then,
    given their full sets, the links.
    """
    placed = (members.join(components, "key", "left")
              .withColumn("component", F.coalesce("component_id", "key"))
              .select("bucket", "band", "key", "n_shingles", "component"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    pieces = F.ceil(F.greatest(F.col("n") / TILE, F.col("size") / TILE_SHINGLES)).cast("int")
    buckets = (parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("size").alias("size"),
                                           F.count("*").alias("parts"),
                                           F.max(F.struct("n", "component", "size")).alias("main"))
               .where("parts > 1").withColumn("columns", pieces)
               .withColumn("n", F.col("n") - F.col("main.n")).withColumn("size", F.col("size") - F.col("main.size"))
               .select("bucket", F.col("main.component").alias("main"), pieces.alias("rows"), "columns"))
    open_members = placed.join(buckets, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    spread = F.xxhash64("key")
    left = (open_members.where("outside").withColumn("i", F.pmod(spread, "rows"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1))).withColumn("left", F.lit(True)))
    right = (open_members.withColumn("j", F.pmod(spread, "columns"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).withColumn("left", F.lit(False)))
    tile = F.xxhash64("bucket", F.col("i").cast("int"), F.col("j").cast("int")).alias("tile")
    columns = [tile, "band", "left", "outside", "key", "component"]
    rows = (left.select(columns).unionAll(right.select(columns)).join(classes.select("key", "signature"), "key")
            .select("tile", "band", "left", "outside", "key", "component", "signature"))
    found = stored(by_tile(rows).mapInArrow(in_likely_pairs, rows.schema), "likely-members")
    sets = shingle_sets(found.select("key").distinct(), classes, texts)
    return stored(by_tile(found.join(sets, "key")).mapInArrow(tile_links, "a long, b long"), "links")


def by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_hash (Spark's hash of id and text), n_shingles, component_id and kept.

    Words are runs of characters other than ASCII white space, A-Z as a-z.  A text's set has its distinct
    sequences of five words, or its whole sequence if it has fewer.  Texts link if their sets share at
    least 75 of 100 of all their shingles; component_id is the smallest id that links reach, and kept
    marks the rows that have it.  NULL and empty texts link with nothing; rows that share an id but not a
    text are compared on their own.  A row without an id is kept only if no row with an id is reached.
    Classes are known by 64-bit hashes: among a billion texts, two share one with a chance of 3 %.
    """
    texts = keyed_texts(docs).withColumn("row_hash", F.xxhash64("doc_id", "text"))
    sketches = stored(texts.mapInArrow(sketched, "doc_id long, row_hash long, n_shingles long, key long, "
                                                 "signature binary"), "sketches")
    classes = stored(sketches.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("least_id"), F.min("row_hash").alias("row_hash"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")
    buckets = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, F.substring(F.col("signature"), band * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    banded = classes.select("key", "n_shingles", F.posexplode(buckets).alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    members = stored(banded.join(shared.where("first < last").drop("last"), "bucket"), "buckets")

    pairs = members.where("first < key").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct()
    pairs = stored(with_both(pairs, classes, "signature").mapInArrow(unpruned, "a long, b long"), "pairs")
    found = links(pairs, classes, texts)
    components = stored(connected_components(found).withColumnRenamed("id", "key"), "components")
    rest = remaining_links(members, components, classes, texts)
    if not rest.isEmpty():
        # with the components as edges, as they stand for all links found before
        earlier = components.select(F.col("key").alias("a"), F.col("component_id").alias("b"))
        components = connected_components(earlier.unionAll(rest)).withColumnRenamed("id", "key")

    named = (classes.select("key", "least_id").join(components, "key", "left")
             .withColumn("component", F.coalesce("component_id", "key")).drop("component_id"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (sketches.drop("signature").join(named, "key", "left")
            .select("doc_id", "row_hash", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents nearly repeat others, and one to keep of each group."""
    return near_duplicates(table(spark, root, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates, with all their columns.

    Of rows repeated with the same id and text, one stays.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    rows = near_duplicates(docs).groupBy(F.col("row_hash").alias("_row")).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    rows = stored(rows.where("n > 1 or not kept"), "dropped-rows")
    marked = docs.withColumn("_row", row)
    single = marked.join(sent_if_small(rows.select("_row")), "_row", "left_anti").drop("_row")
    repeated = rows.where("kept").select("_row")
    if repeated.isEmpty():
        return single
    return single.unionByName(marked.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row"))
