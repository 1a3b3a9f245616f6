"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors, a cosine of at least c is a distance of at most r = sqrt(2 - 2c).  Pivots partition
the vectors into cells, each vector belonging to its nearest pivot.  By the triangle inequality a vector
can only have neighbours in cells whose pivot is at most 2r farther from it than its own, and it lies
within r of the plane between the two pivots; such cells get a copy of it.  Cells then join on their
own, in tiles of bounded size, so a crowded cell spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import stored

from .batches import table
from .components import connected_components

LEAST_COSINE = 0.95
TILE = 8192
MOST_PIVOTS = 256
SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of an array<double> column of one length, without NULLs."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(vector, id, copies): each usable vector once, with its smallest id and number of rows."""
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                               & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return (vectors.where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy("vector").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies")))


def pivots_of(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, a pivot for every ``TILE / 2`` vectors, chosen by a hash."""
    sizes = {r.size: r["count"] for r in vectors.groupBy(F.size("vector").alias("size")).count().collect()}
    out = {}
    for size, count in sizes.items():
        wanted = min(MOST_PIVOTS, -(-2 * count // TILE))
        rows = (vectors.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id")
                .limit(wanted).select("vector").collect())
        out[size] = unit(np.array([r.vector for r in rows], float))
    return out


def placed(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Each vector in its own cell (home) and in those where it may have neighbours."""
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                own, centres = unit(matrix(part.column("vector"))), sent.value[int(size)]
                away = np.sqrt(np.maximum(2 - 2 * own @ centres.T, 0))
                home = away.argmin(axis=1)
                nearest = away[np.arange(len(own)), home][:, None]
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                near = (away - nearest <= 2 * reach) & (away ** 2 - nearest ** 2 <= 2 * reach * between + SLACK)
                near[np.arange(len(own)), home] = True
                row, cell = np.nonzero(near)
                for a in range(0, len(row), TILE):
                    rows, cells = row[a:a + TILE], cell[a:a + TILE]
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), size, np.int32)), pa.array(cells.astype(np.int32)),
                         pa.array(cells == home[rows]), *(taken.column(c) for c in ("id", "copies", "vector"))],
                        names=["size", "cell", "home", "id", "copies", "vector"])

    return vectors.mapInArrow(run, "size int, cell int, home boolean, id long, copies long, "
                                   f"vector {vectors.schema['vector'].dataType.simpleString()}")


def tiles(cells: DataFrame) -> DataFrame:
    """The cells' rows dealt to tiles (size, cell, i, j) of some home rows and some of all rows."""
    counts = cells.groupBy("size", "cell").agg(F.count("*").alias("all"), F.count_if("home").alias("own"))
    pieces = counts.select("size", "cell", F.ceil(F.col("own") / TILE).cast("int").alias("rows"),
                           F.ceil(F.col("all") / TILE).cast("int").alias("columns"))
    # at most MOST_PIVOTS rows for each length of vector
    cells = cells.join(F.broadcast(pieces), ["size", "cell"])
    part = F.xxhash64("id")
    left = (cells.where("home and rows > 0").withColumn("i", F.pmod(part, "rows").cast("int"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1))).withColumn("left", F.lit(True)))
    right = (cells.where("rows > 0").withColumn("j", F.pmod(part, "columns").cast("int"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).withColumn("left", F.lit(False)))
    columns = ["size", "cell", "i", "j", "left", "id", "copies", "vector"]
    return left.select(columns).unionAll(right.select(columns))


def joined(cosine: float):
    """For a tile: how many vectors each home row links with, and edges that keep all links' components."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        left = tile.column("left").to_numpy()
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        vectors = unit(matrix(tile.column("vector").combine_chunks()).astype(float))
        own, other = np.flatnonzero(left), np.flatnonzero(~left)
        rough = vectors[other].astype(np.float32).T
        group = np.arange(len(other))  # of each column, a column of its component so far
        out: list[tuple[np.ndarray, ...]] = []
        for a in range(0, len(own), 512):
            rows = own[a:a + 512]
            close = vectors[rows].astype(np.float32) @ rough
            linked = close >= cosine
            x, y = np.nonzero(np.abs(close - cosine) < SLACK)  # too close to tell in single precision
            linked[x, y] = np.einsum("ij,ij->i", vectors[rows[x]], vectors[other[y]]) >= cosine
            linked &= ids[rows][:, None] != ids[other][None, :]
            totals = linked @ copies[other].astype(np.float64)
            for k in np.flatnonzero(totals):
                groups = np.unique(group[linked[k]])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
                ends = ids[other[groups]]
                links = np.zeros(len(ends), np.int64)
                links[0] = totals[k]
                out.append((np.full(len(ends), ids[rows[k]]), ends, links))
        a, b, links = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"a": a, "b": b, "links": links})

    return run


def near_duplicates(vectors: DataFrame, id_column: str, vector_column: str,
                    cosine: float = LEAST_COSINE) -> DataFrame:
    """Per row: its id, n_links, component_id and kept, over all pairs with at least this cosine.

    n_links counts the other ids linked directly, component_id is the smallest id that links reach, and
    kept marks the row that has it.  Vectors that are NULL, empty or zero or hold NULL or non-finite
    values link with nothing, nor do vectors of different lengths; a NULL id has a NULL component and is
    kept.  Equal vectors are compared once, so any number of copies costs one vector's work.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    distinct = stored(distinct_vectors(rows), "vectors")
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    cells = placed(distinct, pivots_of(distinct), reach)
    links = stored(tiles(cells).groupBy("size", "cell", "i", "j")
                   .applyInArrow(joined(cosine), "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    component = connected_components(links.select("a", "b")).withColumnRenamed("id", "first")
    known = (distinct.withColumnRenamed("id", "first").join(counts, "first", "left")
             .join(component, "first", "left"))
    n_links = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies"), F.lit(1)) - 1
    named = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first", "id"))
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_column), n_links.alias("n_links"), named.alias("component_id"),
                    F.coalesce(F.col("id") == named, F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings nearly repeat others, and one to keep of each group."""
    return near_duplicates(table(spark, root, "embeddings"), "vec_id", "embedding")
