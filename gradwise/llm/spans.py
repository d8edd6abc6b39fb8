"""Repeated runs of tokens, found exactly through the compacted de Bruijn graph of a corpus.

An edge of the graph is a window of `window` consecutive tokens. Windows that follow each
other and share the same least k-mer form a path without branches, which is handled as one
row (its anchor k-mer, a hash of its content and its source coordinates). About one row
for six word windows, or for forty byte windows, is shuffled instead of one for each.

A path equal to an earlier one goes as a whole. A path whose anchor also stands in other
paths may share some of its windows with them; it is divided again by longer k-mers, at
last by whole windows. All other paths are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwise.llm import hashing as H

ANCHORED, EXAMINED, REMOVED = 0, 1, 2
BLOCK_BYTES = 1 << 22  # text whose paths are compared before they are shuffled
_NULL_ID = -(1 << 63)
_PATHS = "key long, kind int, anchor long, content long, doc long, pos long, n int"
_SHIFT = 40  # pos: the text's number among those under one id, above the token's index


def _tokens(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    data, rows = H.text_buffer(column)
    if unit == "byte":
        return data, rows
    starts, ends, rows = H.words(data, rows)
    return H.word_hashes(data, starts, ends), rows


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    low, span = values, 1
    while span * 2 <= size:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = size - span
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def paths(tokens: np.ndarray, ok: np.ndarray, cuts: np.ndarray, window: int, k: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of each path.

    `ok` marks the windows (by first token) to be divided into paths, `cuts` windows that must
    begin one. A path also ends where the least k-mer changes or its first occurrence drops
    out, so equal windows have equal anchors and no path holds the same window twice.
    """
    out = []
    for low in range(0, len(tokens) - window + 1, H.CHUNK):
        part = tokens[low : low + H.CHUNK + window - 1]
        valid = ok[low : low + len(part) - window + 1]
        if not valid.any():
            continue
        grams = H.mix(H.rolling_hash(part, k))
        least = _sliding_min(grams, window - k + 1)
        cut = cuts[low : low + len(valid)].copy()
        cut[0] = True
        cut[1:] |= ~valid[:-1] | ~valid[1:] | (least[1:] != least[:-1]) | (grams[: len(valid) - 1] == least[:-1])
        bounds = np.append(np.flatnonzero(cut), len(valid))
        start, n = bounds[:-1], np.diff(bounds)
        start, n = start[valid[start]], n[valid[start]]
        content = H.mix(H.range_hash(part, start, start + n + window - 1) + n.astype(np.uint64))
        out.append((start + low, n, least[start], content))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _in_order(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """The batch by document, repeated rows once, with each document's id and position base."""
    doc = batch.column("doc").to_numpy(zero_copy_only=False)
    mark = batch.column("mark").to_numpy(zero_copy_only=False)
    order = np.lexsort((mark, doc))
    d, m = doc[order], mark[order]
    new = np.ones(len(order), bool)
    new[1:] = (d[1:] != d[:-1]) | (m[1:] != m[:-1])
    order = order[new]
    return batch.take(pa.array(order)), doc[order], mark[order].astype(np.int64) << _SHIFT


def _settled(anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind of each row as far as its own batch tells, and whether its anchor has several contents here.

    Rows come in order of documents. One row for each anchor goes on to be compared with
    other batches, however many rows of the batch share the anchor.
    """
    order = np.lexsort((content, anchor))  # stable: equal rows stay in order of documents
    a, c = anchor[order], content[order]
    new_a, new_c = np.ones(len(a), bool), np.ones(len(a), bool)
    new_a[1:] = a[1:] != a[:-1]
    new_c[1:] = new_a[1:] | (c[1:] != c[:-1])
    kind = np.where(new_a, ANCHORED, np.where(new_c, EXAMINED, REMOVED))
    group = np.cumsum(new_a) - 1
    several = np.bincount(group, weights=new_c & ~new_a)[group] > 0 if len(a) else new_a
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return kind[back], several[back], order


def _rows(anchor, content, doc, pos, n) -> Iterator[pa.RecordBatch]:
    kind, several, _ = _settled(anchor, content)
    key = np.where(kind == ANCHORED, anchor.view(np.int64), doc)
    n = np.where(several & (kind == ANCHORED), -n, n)
    columns = [key, kind.astype(np.int32), anchor.view(np.int64), np.where(kind == ANCHORED, content.view(np.int64), 0), doc, pos, n.astype(np.int32)]
    columns[2] = np.where(kind == EXAMINED, columns[2], 0)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "kind", "anchor", "content", "doc", "pos", "n"])


def _lists(column: pa.Array, fields: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row and fields of every entry of a column of lists of structs; a null list has none."""
    flat = column.flatten()
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(size)), size), {f: flat.field(f).to_numpy(zero_copy_only=False) if len(flat) else np.zeros(0, np.int64) for f in fields}


def _own(column: pa.Array, doc: np.ndarray, base: np.ndarray, fields: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Entries that belong to the text itself, not to another text under the same id, with local positions."""
    row, x = _lists(column, fields)
    own = (x["pos"] >> _SHIFT) == (base[row] >> _SHIFT) if len(row) else np.zeros(0, bool)
    x = {f: v[own] for f, v in x.items()}
    row = row[own]
    x["pos"] = x["pos"] - base[row]
    return row, x


def _joined_runs(row: np.ndarray, pos: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with those that follow each other in a row made one."""
    order = np.lexsort((pos, row))
    row, pos, n = row[order], pos[order], n[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (pos[1:] != pos[:-1] + n[:-1])
    at = np.flatnonzero(new)
    return row[at], pos[at], np.add.reduceat(n, at) if len(at) else n


def _path_rows(unit: str, window: int, k: int, first: bool) -> Callable:
    """Rows of all paths at first, later of those to be examined; runs known to go pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in H.slices(batches, size=BLOCK_BYTES):
            batch, doc, base = _in_order(batch)
            tokens, rows = _tokens(batch.column("text"), unit)
            if first:
                ok, cuts = H.within_rows(rows, window), np.zeros(len(tokens), bool)
            else:
                row, x = _own(batch.column("found"), doc, base, ["pos", "n", "kind", "anchor"])
                gone = x["kind"] == REMOVED
                r, at, n = _joined_runs(row[gone], x["pos"][gone], x["n"][gone])
                zero = np.zeros(len(r), np.int64)
                known = [doc[r], np.full(len(r), REMOVED, np.int32), zero, zero, doc[r], base[r] + at, n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in known], ["key", "kind", "anchor", "content", "doc", "pos", "n"])
                low = rows[row[~gone]] + x["pos"][~gone]
                order = np.argsort(low)
                low, n, before = low[order], x["n"][~gone][order], x["anchor"][~gone][order].view(np.uint64)
                step = np.zeros(len(tokens) + 1, np.int8)
                np.add.at(step, low, 1)
                np.add.at(step, low + n, -1)
                ok, cuts = np.cumsum(step[:-1], dtype=np.int8).astype(bool), np.zeros(len(tokens), bool)
                cuts[low] = True
            start, n, anchor, content = paths(tokens, ok, cuts, window, k)
            if not first:  # a path is known by all its anchors so far
                anchor = H.mix(before[np.searchsorted(low, start, "right") - 1]) ^ anchor
            row = np.searchsorted(rows, start, "right") - 1
            yield from _rows(anchor, content, doc[row], base[row] + start - rows[row], n)

    return run


def _first_occurrences(rows: DataFrame) -> DataFrame:
    """Rows that are not the first of their content, and rows whose anchor has other contents too."""
    group = Window.partitionBy("key", "kind")
    same = Window.partitionBy("key", "kind", "content").orderBy("doc", "pos")
    found = rows.withColumns({
        "rank": F.rank().over(same),
        "several": (F.min("content").over(group) != F.max("content").over(group)) | (F.min("n").over(group) < 0),
    })
    kind = F.when(F.col("kind") != ANCHORED, F.col("kind")).when(F.col("rank") > 1, REMOVED).when(F.col("several"), EXAMINED)
    anchor = F.when(F.col("kind") == ANCHORED, F.col("key")).otherwise(F.col("anchor"))
    return found.select("doc", "pos", F.abs("n").alias("n"), kind.alias("kind"), anchor.alias("anchor")).filter("kind is not null")


def _cut(unit: str, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in H.slices(batches, size=BLOCK_BYTES):
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            base = batch.column("mark").to_numpy(zero_copy_only=False).astype(np.int64) << _SHIFT
            data, bounds = H.text_buffer(batch.column("text"))
            rows, starts, ends = (bounds, None, None)
            if unit == "word":
                starts, ends, rows = H.words(data, bounds)
            row, x = _own(batch.column("found"), doc, base, ["pos", "n"])
            cover = np.zeros(rows[-1] + 1, np.int32)
            low = rows[row] + x["pos"]
            np.add.at(cover, low, 1)
            np.add.at(cover, low + x["n"] + window - 1, -1)
            gone = np.cumsum(cover[:-1]) > 0
            sums = np.append(0, np.cumsum(gone))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = rows[:-1][rows[:-1] < rows[1:]]
            edge[inner] = gone[inner]
            at = np.flatnonzero(edge)
            last = gone.copy()
            last[:-1] &= ~gone[1:]
            final = rows[1:][rows[:-1] < rows[1:]] - 1
            last[final] = gone[final]
            to = np.flatnonzero(last) + 1
            owner = np.searchsorted(rows, at, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(at - rows[owner]), pa.array(to - rows[owner])], ["start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows))).astype(np.int32)), spans)
            if unit == "word":
                kept = _joined(data, starts, ends, rows, gone)
            else:
                left = data[~gone].tobytes()
                b = rows - sums[rows]
                kept = [left[i:j] for i, j in zip(b[:-1].tolist(), b[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(rows)), pa.array(np.diff(sums[rows])), spans, pa.array(kept, pa.binary())],
                ["doc_id", "n_tokens", "n_removed", "spans", "kept"],
            )

    return run


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, gone: np.ndarray) -> list[bytes]:
    """Kept words of each row with one space between them."""
    size = np.where(gone, 0, ends - starts + 1)  # each word with a space behind it
    to = np.append(0, np.cumsum(size))
    out = np.full(to[-1], 32, np.uint8)
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, starts[~gone], 1)
    np.add.at(keep, ends[~gone], -1)
    place = np.ones(to[-1], bool)
    place[to[1:][~gone] - 1] = False
    out[place] = data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    whole, b = out.tobytes(), to[rows].tolist()
    return [whole[i : max(i, j - 1)] for i, j in zip(b[:-1], b[1:], strict=True)]


def remove_repeats(docs: DataFrame, unit: str, window: int, anchors: list[int]) -> DataFrame:
    """Removes every token covered by a window of tokens that also starts earlier in the corpus.

    `anchors` are the lengths of the k-mers, ascending, by which paths are divided; the
    result does not depend on them. docs needs doc_id (whole numbers) and text; further columns are ignored. `unit` is
    "word" (runs of non-space bytes) or "byte". Earlier means a smaller doc_id, or an
    earlier start in the same document; a null doc_id comes before all others. A null text
    is empty. Rows with the same doc_id and text are one document and keep the same parts;
    different texts under one doc_id are ordered by a hash.

    Returns one row for each input row: doc_id, n_tokens, n_removed, spans (start and end
    token of each maximal removed run) and kept (UTF-8 bytes; words joined by one space).

    The texts are shuffled once, by document; all later steps read that same shuffle.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))
    texts = docs.select(doc.alias("doc"), F.col("text").cast("string").alias("text")).repartition(parts, "doc")
    texts = texts.withColumn("mark", F.dense_rank().over(Window.partitionBy("doc").orderBy(F.xxhash64("text"))) - 1)
    found = _first_occurrences(texts.mapInArrow(_path_rows(unit, window, anchors[0], True), _PATHS))
    for k in [*anchors[1:], window]:
        lists = found.groupBy("doc").agg(F.collect_list(F.struct("pos", "n", "kind", "anchor")).alias("found"))
        found = _first_occurrences(texts.join(lists, "doc").mapInArrow(_path_rows(unit, window, k, False), _PATHS))
    gone = found.filter(F.col("kind") == REMOVED)
    found = gone.groupBy("doc").agg(F.collect_list(F.struct("pos", "n")).alias("found"))
    out = texts.join(found, "doc", "left").withColumn("id", F.when(F.col("doc") != _NULL_ID, F.col("doc")))
    schema = "doc_id long, n_tokens long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return out.mapInArrow(_cut(unit, window), schema)
