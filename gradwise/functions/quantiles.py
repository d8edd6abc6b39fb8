"""Exact interpolated percentiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer, which does not survive a continuous column of billions of
rows. Here each requested order statistic is found by selection. Up to four probabilities per
column are selected so (``percentiles_by_rank`` serves more):

1. ``percentile_approx`` brackets every target rank (one job for all columns).
2. One aggregation counts the rows below each bracket and inside it.
3. Only the rows inside the brackets (a bounded band, by construction a tiny
   share of the column) are ranked: value counts per band and a running count
   over each band give every value's rank range, and a join with the wanted
   ranks yields the order statistics; only those reach the driver. A band with
   too many distinct values is narrowed again with ``percentile_approx`` on the
   band's rows alone; a band of one repeated value needs no ranking.

The result equals linear interpolation between order statistics at position
p x (n - 1), as Spark's ``percentile`` and DuckDB's ``quantile_cont`` define it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwise.functions.blocks import added_up, write_blocks
from gradwise.functions.columns import count_below_sql, dlit
from gradwise.session import remove_own, shared_dir

_ACCURACY = 10000
_MAX_BAND = 50_000
# combines a column number and a band number into one filter key
_KEY = 1 << 20
# above this many probabilities per column, ranks come from sorted blocks
_MANY = 4
# values of one column at which ranks are taken in one pass, and rows of a sorted block
_CUTS = 8192
_SORTED = 131_072
# rows that the last pass may fetch, of all columns together
_FETCHED = 1_000_000


def _merge(intervals: list[tuple[float, float]]) -> list[tuple[float, float]]:
    out: list[list[float]] = []
    for a, b in sorted(intervals):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def exact_percentiles(
    df: DataFrame,
    probs: Mapping[str, Sequence[float]],
    accuracy: int = _ACCURACY,
    max_band: int = _MAX_BAND,
) -> dict[str, list[float | None]]:
    """Exact interpolated percentiles of several numeric columns at once.

    ``probs`` maps a column name to its probabilities in [0, 1]. Nulls and NaN
    are ignored. Returns, per column, the values in the order requested (None
    for a column without values).
    """
    cols = list(probs)
    if not cols:
        return {}
    if max(len(v) for v in probs.values()) > _MANY:
        return percentiles_by_rank(df, probs)
    clean = df.select(
        *[F.when(F.isnan(F.col(c).cast("double")), None).otherwise(F.col(c).cast("double")).alias(f"c{i}")
          for i, c in enumerate(cols)]
    )
    clean = clean.persist()
    try:
        return _select(clean, cols, probs, accuracy, max_band)
    finally:
        clean.unpersist()


def _select(clean, cols, probs, accuracy, max_band):
    margin = 4.0 / accuracy
    bracket_probs = {}
    aggs = []
    for i, c in enumerate(cols):
        ps = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs[c] for s in (-1, 1)})
        bracket_probs[i] = ps
        aggs += [F.count(f"c{i}").alias(f"n{i}"), F.percentile_approx(f"c{i}", ps, accuracy).alias(f"a{i}")]
    first = clean.agg(*aggs).collect()[0]
    n = {i: int(first[f"n{i}"]) for i in range(len(cols))}

    # target ranks per column
    targets: dict[int, list[tuple[int, int, float]]] = {}
    need: dict[int, set[int]] = {}
    for i, c in enumerate(cols):
        targets[i] = []
        need[i] = set()
        if n[i] == 0:
            continue
        for p in probs[c]:
            r = p * (n[i] - 1)
            lo = int(math.floor(r))
            hi = min(lo + 1, n[i] - 1)
            targets[i].append((lo, hi, r - lo))
            need[i].update((lo, hi) if r > lo else (lo,))

    # initial brackets: approx values around each needed rank
    approx = {i: dict(zip(bracket_probs[i], first[f"a{i}"] or [])) for i in range(len(cols))}
    intervals: dict[int, list[tuple[float, float]]] = {}
    for i, c in enumerate(cols):
        if n[i] == 0:
            continue
        iv = []
        for p in probs[c]:
            a = approx[i].get(min(1.0, max(0.0, p - margin)))
            b = approx[i].get(min(1.0, max(0.0, p + margin)))
            iv.append((float(a), float(b)))
        intervals[i] = _merge(iv)

    values: dict[int, dict[int, float]] = {i: {} for i in range(len(cols))}
    spark = clean.sparkSession

    exhausted: set[tuple[int, float, float]] = set()
    while pending := {i: iv for i, iv in intervals.items() if iv}:
        # Per column: k = number of interval starts at or below x; the row lies in
        # interval k - 1 when it is not past that interval's end, else band = -1.
        # k and band are computed as separate projected columns so that each stays a
        # small method inside whole-stage codegen; the explode only gathers them.
        ks, bands = [], []
        for i, iv in pending.items():
            starts = sorted(-a for a, _ in iv)
            ends = ", ".join(dlit(e) for _, e in iv)
            ks.append(F.expr(f"{len(iv)} - {count_below_sql(f'-c{i}', starts)}").alias(f"k{i}"))
            bands.append(F.expr(
                f"CASE WHEN k{i} > 0 AND c{i} <= element_at(array({ends}), greatest(k{i}, 1)) THEN k{i} - 1 ELSE -1 END"
            ).alias(f"b{i}"))
        structs = ", ".join(f"named_struct('ci', {i}, 'x', c{i}, 'k', k{i}, 'band', b{i})" for i in pending)
        tagged = (
            clean.select("*", *ks)
            .select("*", *bands)
            .select(F.expr(f"explode(array({structs}))").alias("s"))
            .select("s.*")
            .where(F.col("x").isNotNull())
        )
        # a few rows per column: counts below each start, and size and distinct values inside each band
        hist = tagged.groupBy("ci", "k", "band").agg(
            F.count(F.lit(1)).alias("n"), F.approx_count_distinct("x").alias("nd")).collect()
        below: dict[tuple[int, int], int] = {}
        inside: dict[tuple[int, int], tuple[int, int]] = {}
        for row in hist:
            i, k, band, cnt = row["ci"], row["k"], row["band"], row["n"]
            for j in range(k, len(pending[i])):
                below[(i, j)] = below.get((i, j), 0) + cnt
            if band >= 0:
                inside[(i, band)] = (cnt, row["nd"])
        want: list[tuple[int, int, int, int]] = []
        retry: dict[int, list[tuple[float, float, int, int]]] = {}
        for i, iv in pending.items():
            for j, (a, b) in enumerate(iv):
                lo_rank = below.get((i, j), 0)
                cnt, nd = inside.get((i, j), (0, 0))
                covered = [r for r in need[i] if r not in values[i] and lo_rank <= r < lo_rank + cnt]
                if not covered:
                    continue
                if a == b:
                    for r in covered:
                        values[i][r] = a
                elif nd <= max_band or (i, a, b) in exhausted:
                    want += [(i, j, r, r - lo_rank) for r in covered]
                else:
                    retry.setdefault(i, []).append((a, b, lo_rank, cnt))
        if want:
            # Order statistics inside the small bands, found where the rows are: value
            # counts per band, a running count per band (one band holds at most max_band
            # distinct values) and a join with the wanted in-band ranks.
            keys = sorted({i * _KEY + j for i, j, _, _ in want})
            vc = (
                tagged.where(F.expr(f"ci * {_KEY} + band IN ({', '.join(map(str, keys))})"))
                .groupBy("ci", "band", "x").count()
            )
            w = Window.partitionBy("ci", "band").orderBy("x")
            ranked = vc.select("ci", "band", "x", (F.sum("count").over(w) - F.col("count")).alias("lo"),
                               F.sum("count").over(w).alias("hi"))
            wanted = spark.createDataFrame(want, "ci int, band int, r long, pos long")
            hits = (
                ranked.join(F.broadcast(wanted), ["ci", "band"])
                .where((F.col("pos") >= F.col("lo")) & (F.col("pos") < F.col("hi")))
                .select("ci", "r", "x").collect()
            )
            for row in hits:
                values[row["ci"]][row["r"]] = row["x"]
        # ranks still missing: narrow each band with too many values on its own, or widen a missed bracket
        intervals = {}
        for i in pending:
            missing = [r for r in need[i] if r not in values[i]]
            if not missing:
                continue
            narrower = []
            for a, b, lo_base, cnt in retry.get(i, []):
                own = [r for r in missing if lo_base <= r < lo_base + cnt]
                qs = [(r - lo_base) / max(cnt - 1, 1) for r in own]
                ps = sorted({min(1.0, max(0.0, q + s * margin)) for q in qs for s in (-1, 1)})
                band = clean.select(F.col(f"c{i}").alias("x")).where(F.col("x").between(a, b))
                amap = dict(zip(ps, band.agg(F.percentile_approx("x", ps, accuracy)).collect()[0][0]))
                found = _merge([(float(amap[min(1.0, max(0.0, q - margin))]), float(amap[min(1.0, max(0.0, q + margin))])) for q in qs])
                narrower += found
                if found == [(a, b)]:  # the sketch cannot tell these values apart: rank them all
                    exhausted.add((i, a, b))
            intervals[i] = _merge(narrower) if i in retry else [(-math.inf, math.inf)]

    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(cols):
        res: list[float | None] = []
        for lo, hi, frac in targets[i]:
            vlo = values[i][lo]
            res.append(vlo + frac * (values[i][hi] - vlo) if frac else vlo)
        out[c] = res if n[i] else [None] * len(probs[c])
    return out


def exact_median(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    res = exact_percentiles(df, {c: [0.5] for c in cols})
    return {c: v[0] for c, v in res.items()}


def _ordered(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the doubles ``x`` (as int64 bits), and back again."""
    return x ^ ((x >> 63) & np.int64(2**63 - 1))


def _sorted_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """The different values of each column in order, and under ``upto`` how many rows lie before each and in all."""
    columns = {}
    for name in table.column_names:
        x = table.column(name).to_numpy().astype(float)
        columns[name], count = np.unique(_ordered((x[~np.isnan(x)] + 0.0).view(np.int64)), return_counts=True)  # -0.0 counts as 0.0
        columns[f"upto_{name}"] = np.append(0, np.cumsum(count))
    return columns


def _between(cuts: Sequence[np.ndarray]) -> Callable:
    """Per partition, for the values up to each cut of a column and those after the last: how many, the least and the greatest."""

    def run(blocks: Iterator[dict[str, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.repeat([[0], [2**63 - 1], [-(2**63)]], sum(len(c) + 1 for c in cuts), 1)
        for block in blocks:
            parts = []
            for i, own in enumerate(cuts):
                x, upto = block[f"c{i}"], block[f"upto_c{i}"]
                ends = np.append(np.searchsorted(x, own, "right"), len(x))
                starts = np.append(0, ends[:-1])
                x = x if len(x) else np.zeros(1, np.int64)
                full = ends > starts
                parts.append([upto[ends] - upto[starts], np.where(full, x[np.minimum(starts, len(x) - 1)], 2**63 - 1), np.where(full, x[ends - 1], -(2**63))])
            total = _joined(total, np.concatenate(parts, 1))
        yield total

    return run


def _inside(spans: Sequence[np.ndarray]) -> Callable:
    """Per partition and column, the values within its spans (least and greatest value, by row) and their counts."""

    def run(blocks: Iterator[dict[str, np.ndarray]]) -> Iterator[list[np.ndarray]]:
        found: list[list[np.ndarray]] = [[np.zeros((2, 0), np.int64)] for _ in spans]
        for block in blocks:
            for i, own in enumerate(spans):
                x, count = block[f"c{i}"], np.diff(block[f"upto_c{i}"])
                found[i] += [np.stack([x[a:b], count[a:b]]) for a, b in zip(np.searchsorted(x, own[:, 0]), np.searchsorted(x, own[:, 1], "right"), strict=True)]
        yield [np.concatenate(x, 1) for x in found]

    return run


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])


def percentiles_by_rank(df: DataFrame, probs: Mapping[str, Sequence[float]]) -> dict[str, list[float | None]]:
    """Exact interpolated percentiles for many probabilities at once.

    Blocks of rows are sorted once, column by column. Each pass then counts the values between
    some cuts by binary search and cuts the spans that hold wanted ranks more finely, until few
    rows are left in them; the last pass fetches those. A pass returns a bounded number of values.
    """
    cols, spark = list(probs), df.sparkSession
    folder = shared_dir(spark, "percentiles")
    blocks = None
    try:
        flat = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
        blocks = write_blocks(flat, _sorted_columns, folder, _SORTED).persist(StorageLevel.MEMORY_AND_DISK)
        cuts = [np.array([], np.int64) for _ in cols]
        values: list[dict[int, float]] = [{} for _ in cols]
        wanted: list[np.ndarray] | None = None
        while True:
            found = np.split(added_up(blocks, _between(cuts), _joined), np.cumsum([len(c) + 1 for c in cuts])[:-1], axis=1)
            if wanted is None:
                n = [int(counts.sum()) for counts, _, _ in found]
                places = [np.array(probs[c], float) * (m - 1) if m else np.array([]) for c, m in zip(cols, n, strict=True)]
                wanted = [np.unique(np.append(np.floor(r), np.ceil(r))).astype(np.int64) for r in places]
            left, spans, before = 0, [], []
            for i, (counts, least, most) in enumerate(found):
                upto = np.cumsum(counts)
                span = np.searchsorted(upto, wanted[i], "right")
                single = least[span] == most[span]
                values[i].update(zip(wanted[i][single].tolist(), _ordered(least[span[single]]).view(np.float64).tolist(), strict=True))
                wanted[i], span = wanted[i][~single], np.unique(span[~single])
                left += int(counts[span].sum())
                spans.append(np.stack([least[span], most[span]], 1))
                before.append(upto[span] - counts[span])
            if left <= _FETCHED:
                fetched = added_up(blocks, _inside(spans), lambda a, b: [np.concatenate(x, 1) for x in zip(a, b, strict=True)]) if left else []
                for i, (x, count) in enumerate(fetched):
                    order = np.argsort(x)
                    x, count = x[order], count[order]
                    own = np.searchsorted(spans[i][:, 0], x, "right") - 1  # the span of each value
                    upto = np.cumsum(count)
                    start = np.append(0, upto)[np.searchsorted(own, np.arange(len(spans[i])))]  # fetched rows before each span
                    at = wanted[i] - (before[i] - start)[np.searchsorted(before[i], wanted[i], "right") - 1] if len(x) else wanted[i]
                    values[i].update(zip(wanted[i].tolist(), _ordered(x[np.searchsorted(upto, at, "right")]).view(np.float64).tolist(), strict=True))
                break
            for i, own in enumerate(spans):
                finer: list[int] = []
                for a, b in own.tolist():
                    steps = min(b - a, max(2, _CUTS // len(own)))
                    finer += [a - 1, *(a + (b - a) * j // steps for j in range(steps)), b]
                cuts[i] = np.unique(np.array(finer, np.int64))
    finally:
        if blocks is not None:
            blocks.unpersist()
        remove_own(spark, [folder])
    out: dict[str, list[float | None]] = {}
    for c, own, ranks, m in zip(cols, values, places, n, strict=True):
        between = [(own[math.floor(r)], own[math.ceil(r)], r - math.floor(r)) for r in ranks.tolist()]
        out[c] = [a + part * (b - a) if part else a for a, b, part in between] if m else [None] * len(probs[c])
    return out
