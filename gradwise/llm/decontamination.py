"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

Pairs of neighbouring words lead from a benchmark item to the places where a text may hold
it. There the item is aligned word by word, so copies with changed, missing or added words
are found as well.

No copy that scores high enough is missed: an alignment with m matches and e edits has at most
e + 1 runs of matches, so it keeps at least m - e - 1 of the item's pairs, which is its score
less one. An item may therefore leave out its most frequent pairs, as long as they are fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm import hashing as H

SEED = 2
LEAK = 0.5  # alignment score, as a share of a perfect copy's, from which a text counts as contaminated
ITEMS = 20_000  # items searched for in one pass over the corpus
WORDS = 2_000_000  # words of the items of one pass
LONGEST = 500  # an item with more words is searched for in equal parts of at most this length


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, rows = H.text_buffer(column)
    data = H.lower_ascii(data)
    starts, ends, rows = H.words(data, rows, H.SIGNS)
    return H.word_hashes(data, starts, ends), rows


def _seeds(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each seed; a row with fewer than SEED words is one seed."""
    size = np.diff(rows)
    full = np.flatnonzero(H.within_rows(rows, SEED)) if len(words) else np.zeros(0, np.int64)
    short = np.flatnonzero((size > 0) & (size < SEED))
    start = np.concatenate([full, rows[short]])
    end = np.concatenate([full + SEED, rows[short + 1]])
    order = np.argsort(start, kind="stable")
    return H.mix(H.range_hash(words, start[order], end[order])), start[order]


def _positions(keys: np.ndarray, words: np.ndarray, rows: np.ndarray, single: bool) -> tuple[np.ndarray, np.ndarray]:
    """Every match of a text's seeds with the sorted keys: (index of the key, first word); with `single` also of its single words."""
    seed, start = _seeds(words, rows)
    if single:
        more = np.flatnonzero(np.repeat(np.diff(rows) >= SEED, np.diff(rows)))  # a shorter text is a seed already
        seed, start = np.append(seed, H.mix(H.range_hash(words, more, more + 1))), np.append(start, more)
    at = np.minimum(np.searchsorted(keys, seed), len(keys) - 1)
    hit = keys[at] == seed
    return at[hit], start[hit]


def _frequencies(keys, single: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys.value), np.int64)
        for batch in H.slices(batches):
            total += np.bincount(_positions(keys.value, *_terms(batch.column("text")), single)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    return run


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: score and end in the window.

    Both are word hashes, one row a pair, padded with 0 and 1. A match counts 1, a
    mismatch or a gap -1. Row by row, a gap in the item is a running maximum.
    """
    n, width = windows.shape
    slope = np.arange(width + 1, dtype=np.int32)
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(items.shape[1]):
        now = np.maximum(above - 1, 0)
        now[:, 1:] = np.maximum(now[:, 1:], above[:, :-1] + np.where(windows == items[:, k, None], 1, -1))
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        top = now.argmax(1)
        value = now[np.arange(n), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
        above = now
    return best, end


def _gather(words: np.ndarray, start: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, pad: int) -> np.ndarray:
    """words[start:start + size] of each pair as a padded matrix; outside low..high is padding."""
    at = start[:, None] + np.arange(size.max(initial=0))
    inside = (at >= low[:, None]) & (at < np.minimum(high, start + size)[:, None])
    return np.where(inside, words[np.clip(at, 0, max(len(words) - 1, 0))], np.uint64(pad))


def _least_score(size: np.ndarray, least: float) -> np.ndarray:
    """The lowest whole score that is a share of `least` of a perfect copy of `size` words."""
    return np.ceil(least * size - 1e-9).astype(np.int64)


def _hold_pairs(items: np.ndarray, windows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which windows hold enough of their item's pairs of words for a score of `least`."""
    salt = np.arange(len(items), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    own, other = (x[:, :-1] * np.uint64(3) + x[:, 1:] + salt for x in (items, windows))
    return np.isin(own, other).sum(1) >= least - 1


def _joined(row: np.ndarray, part: np.ndarray, score: np.ndarray, first: np.ndarray, end: np.ndarray, whole: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Places of whole items from those of parts: each part counts once, at its best place in the row.

    Returns row, one part of the item, its words' share that the row holds, first and last word.
    """
    order = np.lexsort((first, -score, part, row))
    best = order[np.append(True, (np.diff(row[order]) != 0) | (np.diff(part[order]) != 0))] if len(order) else order
    row, part, score, first, end = (x[best] for x in (row, part, score, first, end))
    _, at, group = np.unique(np.stack([row, whole[part]], 1), axis=0, return_index=True, return_inverse=True)
    low, high = np.full(len(at), np.iinfo(np.int64).max), np.zeros(len(at), np.int64)
    np.minimum.at(low, group.ravel(), first)
    np.maximum.at(high, group.ravel(), end)
    held = np.bincount(group.ravel(), score, len(at))
    return [row[at], part[at], held / np.bincount(whole, size)[whole[part[at]]], low, high]


def _matches(column: pa.Array, index: tuple, least: float) -> list[np.ndarray]:
    """Row, item, score, first and last word of each place where a text holds an item."""
    keys, owners, places, bounds, item_words, item_rows, item_ids, whole = index
    words, rows = _terms(column)
    seed, start = _positions(keys, words, rows, bool((np.diff(item_rows) == 1).any()))
    count = bounds[seed + 1] - bounds[seed]
    at = np.repeat(bounds[seed] - np.cumsum(count) + count, count) + np.arange(count.sum())
    item, shift = owners[at], places[at]
    start = np.repeat(start, count)
    row = np.searchsorted(rows, start, "right") - 1
    size = np.diff(item_rows)[item]
    step = (start - rows[row] - shift) // size  # where the item would begin, in steps of its length
    found = np.unique(np.stack([row, item, step], 1), axis=0)
    out = []
    for low in range(0, len(found), 512):
        row, item, step = found[low : low + 512].T
        size = np.diff(item_rows)[item]
        lowest = _least_score(size, least)
        room = size - lowest  # words that a copy may have added
        first = rows[row] + step * size - room
        window = _gather(words, first, 2 * (size + room), rows[row], rows[row + 1], 1)
        text = _gather(item_words, item_rows[item], size, item_rows[item], item_rows[item + 1], 0)
        near = _hold_pairs(text, window, lowest)
        if not near.any():
            continue
        row, item, first, size, lowest, text, window = (x[near] for x in (row, item, first, size, lowest, text, window))
        score, end = align(text, window)
        good = score >= lowest
        if good.any():
            _, back = align(text[good][:, ::-1], window[good][:, ::-1])  # the same alignment from behind gives its start
            row, item, first, end, size, score = (x[good] for x in (row, item, first, end, size, score))
            out.append((row, item, score, first + window.shape[1] - back - rows[row], first + end - rows[row]))
    places = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 5
    row, item, share, first, end = _joined(*places, whole, np.diff(item_rows))
    good = share >= least - 1e-9
    return [row[good], item_ids[item[good]], share[good], first[good], end[good]]


def _leaks(index, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in H.slices(batches):
            row, *columns = _matches(batch.column("text"), index.value, least)
            doc = batch.column("doc_id").take(pa.array(row))
            kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([doc, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "item_id", "score", "start", "end"])

    return run


def _without(index, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in H.slices(batches):
            clean = np.ones(len(batch), bool)
            clean[_matches(batch.column("text"), index.value, least)[0]] = False
            yield batch.filter(pa.array(clean))

    return run


def _item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in blocks of bounded size, read one partition at a time: item_id, text, and the number of
    the item that the text is a part of. All parts of an item share a block."""
    ids, texts, wholes, total = [], [], [], 0
    block = lambda: pa.table({"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()), "whole": pa.array(wholes, pa.int64())})
    for r in benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("item_id is not null").distinct().toLocalIterator():
        pieces = (r.text or "").split()
        parts = -(-len(pieces) // LONGEST)
        number = wholes[-1] + 1 if wholes else 0
        for k in range(parts):
            ids.append(r.item_id)
            texts.append(" ".join(pieces[k * len(pieces) // parts : (k + 1) * len(pieces) // parts]))
            wholes.append(number)
        total += len(pieces)
        if len(ids) >= ITEMS or total >= WORDS:
            yield block()
            ids, texts, wholes, total = [], [], [], 0
    if ids:
        yield block()


def _indexes(docs: DataFrame, benchmark: DataFrame, least: float) -> Iterator[object]:
    """For each block of items the seeds to look up, broadcast: at most WORDS words each and those of one more item."""
    spark = docs.sparkSession
    for block in _item_blocks(benchmark):
        words, rows = _terms(block.column("text"))
        seed, start = _seeds(words, rows)
        if not len(seed):
            continue
        keys, at = np.unique(seed, return_inverse=True)
        counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_frequencies(spark.sparkContext.broadcast(keys), bool((np.diff(rows) == 1).any())), "seed long, n long")
        often = np.zeros(len(keys), np.int64)
        for r in counted.groupBy("seed").agg(F.sum("n").alias("n")).collect():  # at most one row for each seed of the block
            often[r.seed] = r.n
        item = np.searchsorted(rows, start, "right") - 1
        order = np.lexsort((often[at], item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        size = np.diff(rows)[item[order]]
        kept = order[rank <= size - _least_score(size, least)]  # a copy lacks fewer seeds than these, the rarest
        kept = kept[often[at[kept]] > 0]
        kept = kept[np.argsort(seed[kept], kind="stable")]
        keys, first = np.unique(seed[kept], return_index=True)
        yield spark.sparkContext.broadcast((keys, item[kept], start[kept] - rows[item[kept]], np.append(first, len(kept)), words, rows, block.column("item_id").to_numpy(), block.column("whole").to_numpy()))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK) -> DataFrame:
    """Places where a text holds a benchmark item, whole or edited.

    docs needs doc_id and text, benchmark needs item_id and text; null texts hold nothing.
    Words are lower-cased runs of letters and digits. Returns doc_id, item_id, score (1 for
    a perfect copy) and the first and last word (exclusive) of the best passage. A benchmark
    of any size is searched for in blocks; each block is sent to all executors.

    An item of more than LONGEST words is searched for in equal parts. Its score is the share
    of the whole item that the text holds; a part held to less than `least` counts as absent.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, start long, end long")
    for index in _indexes(docs, benchmark, least):
        result = result.unionAll(docs.mapInArrow(_leaks(index, least), result.schema))
    best = F.max(F.struct("score", "start", "end")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK) -> DataFrame:
    """The rows of docs that hold no benchmark item, unchanged, with all their columns."""
    for index in _indexes(docs, benchmark, least):
        docs = docs.mapInArrow(_without(index, least), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
