"""Hard negatives of anchors: exact search along lists that clusters of anchors share.

Anchors and candidates meet in blocks of bounded size. In a block the anchors are clustered by
angle. A cluster sorts the candidates once by the largest inner product that any of its members
can have with them, from the angle to its centre and the width of the cluster. Every member
walks down this one list and stops as soon as nothing further down can enter its result, so
no pair is missed whatever the clusters look like.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gradwise.llm.embedding_dedup import spherical_kmeans
from gradwise.llm.storage import saved

POSITIVES = 5
NEGATIVES = 3
BAND = (50, 95)  # a negative's score in percent of the positive's
SCALE = 256
MEMBERS = 64  # anchors that a cluster should have
MOST_MEMBERS = 512  # anchors of a cluster that walk together
BLOCK = 1 << 25  # bytes of vectors of each side that a task takes
LEAST = -(1 << 62)  # below any score


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in whole steps of 1 / SCALE; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _clusters(x: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and centre of each cluster of anchors."""
    unit = x / np.maximum(length, 1)[:, None]
    centres = spherical_kmeans(unit, -(-len(x) // MEMBERS), rounds=3)
    home = (unit @ centres.T).argmax(1)
    for k in np.unique(home):
        members = np.flatnonzero(home == k)
        for low in range(0, len(members), MOST_MEMBERS):
            yield members[low : low + MOST_MEMBERS], centres[k]


def _bounds(members: np.ndarray, centre: np.ndarray, x: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each candidate the largest inner product with a unit vector no further from the centre than the members are."""
    angle = lambda v, size: np.arccos(np.clip(v @ centre / np.maximum(size, 1e-9) / max(np.linalg.norm(centre), 1e-9), -1, 1))
    width = angle(members, np.linalg.norm(members, axis=1)).max() + 1e-6
    return length * np.cos(np.maximum(angle(x, length) - width, 0)) + 1e-6


def _walk(anchors: dict, candidates: dict, low: np.ndarray, high: np.ndarray, take: int, same: bool) -> Iterator[tuple]:
    """The `take` best candidates of every anchor for each of its ranges of scores, low to high.

    Yields arrays: anchor row, range, candidate id, score. same tells whether candidates share
    the anchor's label or have another one. Ties go to the smaller id.
    """
    x, ids = candidates["x"], candidates["id"]
    length = np.linalg.norm(x, axis=1)
    own_length = np.linalg.norm(anchors["x"], axis=1)
    largest = own_length.max(initial=0) * length.max(initial=0)  # no partial sum of a product is larger
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    ranges = low.shape[1]
    for members, centre in _clusters(anchors["x"], own_length):
        bound = _bounds(anchors["x"][members], centre, x, length)
        order = np.lexsort((ids, -bound))
        own, own_label, own_id = anchors["x"][members].astype(exact), anchors["label"][members], anchors["id"][members]
        score = np.full((len(members) * ranges, take), LEAST)
        found = np.full((len(members) * ranges, take), np.iinfo(np.int64).max)
        at, step = 0, 256
        while at < len(order):
            # a range is over once neither its worst result nor its lower end can be reached
            worst = np.maximum(score[:, -1].reshape(-1, ranges), low[members])
            open_ = (own_length[members, None] * bound[order[at]] * (1 + 1e-9) >= worst) & (low[members] <= high[members])
            active = np.flatnonzero(open_.any(1))
            if not len(active):
                break
            part = order[at : at + step]
            product = own[active] @ x[part].astype(exact).T
            fits = ((own_label[active, None] == candidates["label"][part]) == same) & (own_id[active, None] != ids[part])
            for k in range(ranges):
                row, column = np.nonzero(fits & (product >= worst[active, k, None]) & (product <= high[members][active, k, None]))
                if len(row):
                    _enter(score, found, active[row] * ranges + k, product[row, column].astype(np.int64), ids[part[column]])
            at, step = at + step, min(2 * step, 4096)
        row, column = np.nonzero(score > LEAST)
        yield members[row // ranges], row % ranges, found[row, column], score[row, column]


def _enter(score: np.ndarray, found: np.ndarray, row: np.ndarray, new_score: np.ndarray, new_id: np.ndarray) -> None:
    """Merges new results into the rows of best ones."""
    rows, take = np.unique(row), score.shape[1]
    row = np.concatenate([np.repeat(rows, take), row])
    new_score = np.concatenate([score[rows].ravel(), new_score])
    new_id = np.concatenate([found[rows].ravel(), new_id])
    order = np.lexsort((new_id, -new_score, row))
    place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    best = order[place < take]
    score[rows], found[rows] = new_score[best].reshape(-1, take), new_id[best].reshape(-1, take)


def _side(table: pa.Table, width: int) -> dict:
    return {"id": table.column("vec_id").to_numpy(), "label": table.column("label").to_numpy(), "x": _matrix(table.column("embedding"), width)}


def _positives(width: int, take: int, left: pa.Table, right: pa.Table) -> pa.Table:
    anchors, candidates = _side(left, width), _side(right, width)
    out = [(np.zeros(0, np.int64),) * 3]
    for label in np.intersect1d(anchors["label"], candidates["label"]):
        mine, theirs = ({k: v[side["label"] == label] for k, v in side.items()} for side in (anchors, candidates))
        limits = np.full((len(mine["id"]), 1), LEAST + 1), np.full((len(mine["id"]), 1), np.iinfo(np.int64).max)
        out += [(mine["id"][row], ids, score) for row, _, ids, score in _walk(mine, theirs, *limits, take, same=True)]
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def _negatives(width: int, take: int, band: tuple[int, int], left: pa.Table, right: pa.Table) -> pa.Table:
    anchors, candidates = _side(left, width), _side(right, width)
    positives = left.column("positives").to_pylist()
    most = max(map(len, positives), default=1)
    scores = np.array([[p["positive_score"] for p in own] + [-1] * (most - len(own)) for own in positives], np.int64).reshape(-1, most)
    low, high = -(-band[0] * scores // 100), band[1] * scores // 100
    low[scores < 0], high[scores < 0] = 0, -1  # no score is in a band of a negative one
    out = [(np.zeros(0, np.int64),) * 5]
    for row, k, ids, score in _walk(anchors, candidates, low, high, take, same=False):
        positive = np.array([positives[r][i]["positive_id"] for r, i in zip(row, k, strict=True)], np.int64)
        out.append((anchors["id"][row], positive, scores[row, k], ids, score))
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table(dict(zip(names, map(np.concatenate, zip(*out, strict=True)), strict=True)))


def _in_blocks(anchors: DataFrame, candidates: DataFrame, groups: int, shards: int, search: Callable, schema: str) -> DataFrame:
    """Brings each group of anchors together with each shard of candidates and searches there."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.withColumn("group", part(groups)).withColumn("shard", every(shards))
    # both sides may come from one table; new aliases keep their columns apart in the plan
    right = candidates.select(*(F.col(c).alias(c) for c in candidates.columns)).withColumn("shard", part(shards)).withColumn("group", every(groups))
    return left.groupBy("group", "shard").cogroup(right.groupBy("group", "shard")).applyInArrow(search, schema)


def _best(found: DataFrame, by: list[str], name: str, take: int) -> DataFrame:
    """The `take` best rows of each group over all blocks, with their rank."""
    order = W.partitionBy(*by).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= take)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND) -> DataFrame:
    """For anchors and their nearest vectors of the same label, the nearest ones of other labels within a band.

    vectors needs vec_id (whole numbers), embedding and label (whole numbers); is_anchor is a
    condition on them. Components are rounded down to steps of 1 / SCALE; a score is the inner
    product in these steps, a whole number that must fit into a long. A positive is one of the
    `positives` best other vectors of the anchor's label, a negative one of the `negatives` best
    of other labels whose score is band[0] to band[1] percent of the positive's. Ties go to the
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; pairs without a negative have no row.

    A row takes no part if its vec_id, label or vector is null or a component is null or not
    finite. Of rows with one vec_id the one with the smallest label, then vector, counts.
    Shorter vectors count as if they ended in zeros.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding", "anchor")).alias("row"))
    rows = saved(one.select("vec_id", "row.*"), "vectors of the search")
    size = rows.agg(F.count("*").alias("all"), F.count_if("anchor").alias("anchors"), F.max(F.size("embedding")).alias("width")).first()
    width = size.width or 0
    blocks = lambda n: -(-n * width * 8 // BLOCK) or 1
    groups, shards = blocks(size.anchors), max(blocks(size["all"]), rows.sparkSession.sparkContext.defaultParallelism)
    candidates, anchors = rows.drop("anchor"), rows.filter("anchor").drop("anchor")

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _positives(width, positives, left, right)

    def hardest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _negatives(width, negatives, band, left, right)

    near = _in_blocks(anchors, candidates, groups, shards, nearest, "anchor_id long, positive_id long, positive_score long")
    near = _best(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = saved(anchors.join(near, "vec_id"), "anchors with their positives")
    hard = _in_blocks(asked, candidates, groups, shards, hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(hard, ["anchor_id", "positive_id"], "negative", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
