"""Exact Jaccard similarity join of documents on sets of word n-grams.

The global order of n-grams is that of their 64-bit hashes. It is cut into fragments; the
overlap of two documents is counted in each fragment separately and summed, and a pair is
given up as soon as the n-grams missing so far rule the threshold out. Pairs are compared
only within clusters that min-hash bands propose, so frequent n-grams cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm import hashing as H
from gradwise.llm.components import connected_components
from gradwise.llm.storage import saved

BAND_ROWS = 5
MISS = 1e-7  # largest chance that no band holds a pair exactly at the threshold
BLOCK = 1000  # sets of one cluster that a task compares at once
FRAGMENTS = 4
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2, 512), dtype=np.uint32) | np.uint32(1)


def _bands(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """count band hashes for each row; a row without values gets zeros."""
    out = np.zeros((len(rows) - 1, count), np.uint64)
    full = np.flatnonzero(rows[1:] > rows[:-1])
    i = 0
    while i < len(full):
        low = rows[full[i]]
        j = max(i + 1, int(np.searchsorted(rows[full], low + (1 << 18))))
        part = (values[low : rows[full[j - 1] + 1]] >> np.uint64(32)).astype(np.uint32)
        at = rows[full[i:j]] - low
        for band in range(count):
            key = np.full(j - i, band + 1, np.uint64)
            for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                key = H.mix(key + np.minimum.reduceat((part ^ _SEEDS[0, k]) * _SEEDS[1, k], at))
            out[full[i:j], band] = key
        i = j
    return out


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, rows = H.text_buffer(column)
    data = H.lower_ascii(data)
    starts, ends, rows = H.words(data, rows)
    return H.shingle_sets(H.word_hashes(data, starts, ends), rows, size)


def _sketches(size: int, bands: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in H.slices(batches):
            values, rows = _sets(batch.column("text"), size)
            count = np.diff(rows)
            sums = np.append(np.uint64(0), np.cumsum(H.mix(values), dtype=np.uint64))
            digest = H.mix((sums[rows[1:]] - sums[rows[:-1]]) ^ H.mix(count.astype(np.uint64)))
            keys = _bands(values, rows, bands).view(np.int64).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * bands), pa.array(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(count), pa.array(digest.view(np.int64)), lists],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands"],
            )

    return run


def link_sets(values: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
    """Component (its least row number) of each set under links of `percent` % Jaccard similarity.

    A search from set to set compares each one with those not reached yet, so a group of
    near copies costs about one comparison for each member, not one for each pair.
    """
    n = len(rows) - 1
    size, owner = np.diff(rows), np.repeat(np.arange(n), np.diff(rows))
    label, open_rows = np.full(n, -1), np.ones(n, bool)
    cuts = [i << (64 - int(math.log2(FRAGMENTS))) for i in range(1, FRAGMENTS)]

    def index():
        live = np.flatnonzero(open_rows[owner])
        order = live[np.argsort(values[live], kind="stable")]
        return values[order], owner[order], int(open_rows.sum())

    keys, posts, indexed = index()
    left = n
    for root in range(n):
        if not open_rows[root]:
            continue
        queue, open_rows[root], label[root] = [root], False, root
        left -= 1
        while queue and left:
            if left * 2 < indexed:
                keys, posts, indexed = index()
            u = queue.pop()
            own = values[rows[u] : rows[u + 1]]
            # inter * (100 + percent) >= percent * (|a| + |b|)
            least = -(-percent * (size[u] + size) // (100 + percent))
            overlap, seen = np.zeros(n, np.int64), 0
            for part in np.split(own, np.searchsorted(own, np.array(cuts, np.uint64))):
                low, high = np.searchsorted(keys, part, "left"), np.searchsorted(keys, part, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                overlap += np.bincount(posts[at], minlength=n)
                seen += len(part)
                if not (open_rows & (overlap + size[u] - seen >= least)).any():
                    break
            else:
                near = np.flatnonzero(open_rows & (overlap >= least) & (overlap > 0))
                open_rows[near], label[near] = False, root
                left -= len(near)
                queue.extend(near.tolist())
    return label


def _links(size: int, percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        values, rows = _sets(table.column("text"), size)
        digest = table.column("digest").to_numpy()
        label = link_sets(values, rows, percent)
        linked = label != np.arange(len(label))
        return pa.table({"a": digest[linked], "b": digest[label[linked]]})

    return run


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of `size`-word n-grams have a Jaccard similarity of `percent` % or more.

    docs needs doc_id and text; letters A to Z are lower-cased, words are runs of non-space
    characters. A text with fewer words has its whole sequence as its one n-gram; a null or
    blank text has none and stays alone. Returns for each input row doc_id, n_shingles,
    component_id, the least doc_id reachable by links (a null doc_id joins groups but names
    none), text_hash and group, which texts without words lack. Equal sets are compared once.
    """
    spark = docs.sparkSession
    share = percent / 100
    bands = math.ceil(math.log(MISS) / math.log(1 - share**BAND_ROWS))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    schema = "doc_id long, text_hash long, n_shingles long, digest long, bands array<long>"
    sketches = saved(docs.mapInArrow(_sketches(size, bands), schema), "sketches")

    first = F.min(F.struct("doc_id", "text_hash", "bands")).alias("first")
    sets = sketches.filter("n_shingles > 0").groupBy("digest").agg(first).select("digest", "first.*")
    keys = sets.select("digest", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("digest").alias("b"), F.count("*").alias("n")).filter("n > 1")
    clusters = connected_components(keys.join(hubs, "band").select(F.col("digest").alias("a"), "b"))

    clusters = saved(clusters, "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), clusters.count() // BLOCK + 1)
    member = clusters.withColumnRenamed("node", "digest").join(blocks, "component")
    own = F.pmod(F.xxhash64("digest", F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    task = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(F.filter(pairs, lambda p: p["i"] < p["j"]))
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.col("component"))
    member = member.select("digest", group.alias("group"), task.alias("task"))
    chosen = sets.select("doc_id", "text_hash", "digest").join(member, "digest")
    # null-safe on doc_id through the text's hash, which is the join key
    texts = docs.join(chosen.withColumnRenamed("doc_id", "own_id"), "text_hash").filter(F.col("doc_id").eqNullSafe(F.col("own_id")))
    texts = texts.select("group", F.explode("task").alias("task"), "digest", "text").select("group", "task.i", "task.j", "digest", "text")
    links = texts.groupBy("group", "i", "j").applyInArrow(_links(size, percent), "a long, b long")

    groups = connected_components(links).select(F.col("node").alias("digest"), F.col("component").alias("set"))
    rows = sketches.drop("bands").join(groups, "digest", "left").withColumn("set", F.coalesce("set", "digest"))
    least = rows.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    return rows.join(least, "set", "left").select("doc_id", "n_shingles", component, "text_hash", F.when(~alone, F.col("set")).alias("group"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """docs without near copies: of each group the text with the least doc_id stays, unchanged.

    Repeated rows stay once. Texts without words belong to no group and all stay.
    """
    found = similar_documents(docs, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    first = found.filter("group is not null").groupBy("group").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    rows = docs.withColumn("_hash", F.xxhash64(F.col("text").cast("string")))
    blank = F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    kept = rows.filter(~blank).join(first, "_hash").filter(F.col("doc_id").eqNullSafe(F.col("_id")))
    kept = kept.dropDuplicates(["_hash", "_id"]).select(*docs.columns)
    return kept.unionAll(docs.filter(blank))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the size of its set of 4-word n-grams and its group under links of 85 % similarity."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_documents(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id")
