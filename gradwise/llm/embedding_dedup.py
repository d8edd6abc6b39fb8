"""Near duplicates among embeddings: spherical k-means cells, blocked cosine products.

A vector belongs to the cell of its nearest centroid and visits each cell whose border
is close enough for a partner to lie behind it, so no pair is lost between cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.components import connected_components
from gradwise.llm.storage import saved

COSINE = 0.93
SAMPLE = 20_000  # vectors to which the centroids are fitted
CELL = 2000  # vectors of one label that a cell should hold
MOST_CELLS = 256
BLOCK = 2000  # vectors of each side that a task multiplies


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # against overflow of the squares
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors; an empty cell keeps its centroid."""
    centroids = x[np.random.default_rng(0).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        home = (x @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centroids)
    return centroids


def _assign(centroids, cosine: float) -> Callable:
    """Home cell and cells to visit. Of a linked pair, the nearer vector to the border between
    its cells is within half the largest angle, so it visits the other's cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = centroids.value
        apart = np.linalg.norm(c[:, None] - c[None], axis=2)
        reach = math.sin(math.acos(cosine) / 2) + 1e-9
        for batch in batches:
            cells = []
            if len(batch):
                near = _unit(_matrix(batch.column("embedding"))) @ c.T
                home = near.argmax(1)
                gap = near[np.arange(len(home)), home][:, None] - near
                close = gap <= reach * apart[home]
                close[np.arange(len(home)), home] = False
                cells = [[int(h), *np.flatnonzero(row).tolist()] for h, row in zip(home, close, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return run


def _links(cosine: float) -> Callable:
    """Links of one pair of blocks: for each vector the copies linked to it, and one edge to its group."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        cell, i, j = (k.as_py() for k in key[1:])
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        block, cells = table.column("block").to_numpy(), table.column("cells").to_pylist()
        home = np.array([c[0] for c in cells])
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        x = _unit(_matrix(table.column("embedding")))
        near = x[left] @ x[right].T >= cosine
        # a pair from two cells may meet in both; it counts in the lower one
        visits_home = {c: np.array([c in own for own in cells]) for c in np.unique(home)}
        meet = np.zeros_like(near)
        for c in np.unique(home):
            rows, other = left[home[left] == c], right
            a = np.isin(left, rows)
            if c == cell:
                for d in np.unique(home):
                    b = home[other] == d
                    if d >= cell:
                        meet[np.ix_(a, b)] = True
                    else:  # counted in cell d if this row visits it
                        meet[np.ix_(a, b)] = ~visits_home[d][rows][:, None]
            else:
                b = home[other] == cell
                if c > cell:
                    meet[np.ix_(a, b)] = True
                else:
                    meet[np.ix_(a, b)] = ~visits_home[c][other[b]][None]
        near &= meet
        if i == j:
            near = np.triu(near, 1)
        count = np.zeros(len(ids), np.int64)
        count[left] += near @ copies[right]
        np.add.at(count, right, near.T @ copies[left])
        label = np.arange(len(ids))
        while True:  # the least row of each group, by passing labels along links
            down = np.where(near, label[right][None], len(ids)).min(1, initial=len(ids))
            across = np.where(near, label[left][:, None], len(ids)).min(0, initial=len(ids))
            new = label.copy()
            np.minimum.at(new, left, down)
            np.minimum.at(new, right, across)
            new = new[new]
            if (new == label).all():
                break
            label = new
        linked = count > 0
        return pa.table({"vec_id": ids[linked], "links": count[linked], "to": ids[label[linked]]})

    return run


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups vectors of one label whose cosine is `cosine` or more, in double precision.

    vectors needs vec_id (whole numbers), embedding and label. A vector that is null, zero or
    holds a null or non-finite component, or whose label is null, links with nothing; so do
    vectors of different lengths. Returns for each input row vec_id, n_links (other vectors
    linked to it), component_id (least vec_id reachable by links) and kept (it is that one).
    Equal vectors are compared once. Repeated rows count as vectors of their own.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    vectors = vectors.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    group = ["label", "embedding"]
    distinct = saved(vectors.filter("sound").groupBy(*group).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct vectors")

    parts = []
    sizes = [r.n for r in distinct.select(F.size("embedding").alias("n")).distinct().collect()]
    for size in sizes:  # one length, as a rule
        own = distinct.filter(F.size("embedding") == size)
        sample = _unit(_matrix(own.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow().column(0)))
        largest = own.groupBy("label").count().agg(F.max("count")).first()[0]
        centroids = spark.sparkContext.broadcast(spherical_kmeans(sample, min(MOST_CELLS, largest // CELL + 1)))
        schema = f"vec_id long, label {own.schema['label'].dataType.simpleString()}, embedding array<double>, copies long, cells array<int>"
        placed = saved(own.select("vec_id", "label", "embedding", "copies").mapInArrow(_assign(centroids, cosine), schema), "cells")
        visits = placed.select("*", F.explode("cells").alias("cell"))
        blocks = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        visits = visits.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        pair = lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j"))
        tasks = visits.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
        tasks = tasks.select("vec_id", "embedding", "copies", "cells", "block", "label", "cell", F.col("task.i").alias("i"), F.col("task.j").alias("j"))
        parts.append(tasks.groupBy("label", "cell", "i", "j").applyInArrow(_links(cosine), "vec_id long, links long, to long"))
    if not parts:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = parts[0]
    for more in parts[1:]:
        links = links.unionAll(more)
    links = saved(links, "links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    first = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    first = first.select(*group, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    rows = vectors.filter("sound").join(first, group).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    rest = vectors.filter("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.unionAll(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within equal labels."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
