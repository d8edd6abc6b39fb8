"""Equal-frequency bins, weight of evidence, information value and stability.

Bins are right-closed: with distinct edges e0 < e1 < ... < em, bin(x) is the number
of inner edges (e1 .. e(m-1)) strictly below x, so bin 0 holds the minimum and
values outside the fitted range fall into the end bins. Fitted edges are a few
numbers per feature and travel inside the plan as literals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwise.functions.columns import count_below, count_below_sql, dlit, nan_to_null
from gradwise.functions.quantiles import exact_percentiles


def quantile_edges(df: DataFrame, cols: Sequence[str], q: int = 10) -> dict[str, list[float]]:
    """Distinct interpolated percentiles at 0, 1/q, ..., 1 per column."""
    probs = [k / q for k in range(q + 1)]
    res = exact_percentiles(df, {c: probs for c in cols})
    out = {}
    for c in cols:
        vals = [v for v in res[c] if v is not None]
        out[c] = sorted(set(vals))
    return out


def inner_edges(edges: Sequence[float]) -> list[float]:
    return list(edges[1:-1])


def bin_of(c: str, edges: Sequence[float]):
    """Right-closed bin number of a column (or SQL expression) for fitted edges."""
    return count_below(f"CAST({c} AS DOUBLE)", inner_edges(edges))


def n_bins(edges: Sequence[float]) -> int:
    return max(1, len(edges) - 1)


def with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]], suffix: str = "_bin") -> DataFrame:
    return df.select("*", *[bin_of(c, e).alias(c + suffix) for c, e in edges.items()])


def unpivot_bins(df: DataFrame, key: str, edges: Mapping[str, Sequence[float]], extra: Sequence[str] = ()) -> DataFrame:
    """Long table (key, extra..., feature, value, bin)."""
    items = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), bin_of(c, e).alias("bin"))
        for c, e in edges.items()
    ]
    return df.select(key, *extra, F.explode(F.array(*items)).alias("s")).select(key, *extra, "s.*")


def quantile_bins(df: DataFrame, key: str, cols: Sequence[str], q: int = 10, edges=None) -> DataFrame:
    edges = edges or quantile_edges(df, cols, q)
    return unpivot_bins(df, key, edges)


def woe_table(df: DataFrame, cols: Sequence[str], label: str, q: int = 10, edges=None) -> DataFrame:
    """Per feature and non-empty bin: lo, hi, total, events, non_events, woe, iv_part.

    e = (events + 0.5) / E and ne = (non_events + 0.5) / NE with unsmoothed
    feature totals E and NE; woe = ln(e / ne), positive for riskier bins.
    """
    edges = edges or quantile_edges(df, cols, q)
    items = [F.struct(F.lit(c).alias("feature"), bin_of(c, e).alias("bin")) for c, e in edges.items()]
    long = df.select(F.col(label).alias("__y"), F.explode(F.array(*items)).alias("s")).select("__y", "s.*")
    per_bin = long.where(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("__y") == 1, 1).otherwise(0)).alias("events"),
    ).withColumn("non_events", F.col("total") - F.col("events"))
    wf = Window.partitionBy("feature")
    lo_expr = F.lit(None).cast("double")
    hi_expr = F.lit(None).cast("double")
    for c, e in edges.items():
        lo_arr = F.array(*[F.lit(float(v)) for v in e]) if e else F.array().cast("array<double>")
        lo_expr = F.when(F.col("feature") == c, F.element_at(lo_arr, F.col("bin") + 1)).otherwise(lo_expr)
        hi_expr = F.when(
            F.col("feature") == c, F.element_at(lo_arr, F.least(F.col("bin") + 2, F.lit(len(e))))
        ).otherwise(hi_expr)
    ev_t = F.sum("events").over(wf)
    ne_t = F.sum("non_events").over(wf)
    e_share = (F.col("events") + 0.5) / ev_t
    ne_share = (F.col("non_events") + 0.5) / ne_t
    out = per_bin.select(
        "feature", "bin", lo_expr.alias("lo"), hi_expr.alias("hi"), "total", "events", "non_events",
        e_share.alias("__e"), ne_share.alias("__ne"),
    ).withColumn("woe", F.log(F.col("__e") / F.col("__ne"))).withColumn(
        "iv_part", (F.col("__e") - F.col("__ne")) * F.col("woe")
    )
    return out.drop("__e", "__ne")


def iv_band(iv):
    return (
        F.when(iv < 0.02, "useless").when(iv < 0.1, "weak").when(iv < 0.3, "medium").otherwise("strong")
    )


def information_value(woe: DataFrame, min_iv: float = 0.02) -> DataFrame:
    """Per feature: iv, band, kept (iv > min_iv) and rank (1 = largest; ties by name)."""
    iv = woe.groupBy("feature").agg(F.sum("iv_part").alias("iv"))
    w = Window.orderBy(F.col("iv").desc(), F.col("feature"))
    # one row per feature: a global window over a handful of rows
    return iv.select(
        "feature", "iv", iv_band(F.col("iv")).alias("band"), (F.col("iv") > min_iv).alias("kept"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def woe_maps(woe: DataFrame) -> dict[str, dict[int, float]]:
    """Collects a fitted WoE table (one row per feature and bin)."""
    out: dict[str, dict[int, float]] = {}
    for r in woe.select("feature", "bin", "woe").collect():
        out.setdefault(r["feature"], {})[int(r["bin"])] = float(r["woe"])
    return out


def woe_value(c: str, edges: Sequence[float], woe: Mapping[int, float]):
    """WoE of a value's bin; a bin without training rows gives null."""
    arr = ", ".join(dlit(woe[k]) if k in woe else "CAST(NULL AS DOUBLE)" for k in range(n_bins(edges)))
    return F.expr(f"element_at(array({arr}), {count_below_sql(f'CAST({c} AS DOUBLE)', inner_edges(edges))} + 1)")


def woe_transform(df: DataFrame, edges: Mapping[str, Sequence[float]], woe: Mapping[str, Mapping[int, float]],
                  suffix: str = "") -> DataFrame:
    """Replaces each feature by the WoE of its bin (wide form)."""
    out = df
    for c, e in edges.items():
        if c in woe:
            out = out.withColumn(c + suffix, woe_value(c, e, woe[c]))
    return out


def population_stability(expected: DataFrame, actual: DataFrame, cols: Sequence[str], q: int = 10) -> DataFrame:
    """PSI per feature over the expected table's decile bins:
    sum over bins of (a - e) ln(a / e), with e = (count + 0.5) / E and a likewise.
    Null and NaN values count in no bin."""
    number = lambda df: df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    expected, actual = number(expected), number(actual)
    edges = quantile_edges(expected, cols, q)
    inner = {c: np.array(inner_edges(e), float) for c, e in edges.items() if e}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {c: np.zeros(len(e) + 1, np.int64) for c, e in inner.items()}
        for batch in batches:
            for c, e in inner.items():
                x = batch.column(c).drop_null().to_numpy(zero_copy_only=False)
                total[c] += np.bincount(np.searchsorted(e, x), minlength=len(e) + 1)
        rows = [{"feature": c, "bin": b, "n": n} for c, own in total.items() for b, n in enumerate(own.tolist()) if n]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("feature", pa.string()), ("bin", pa.int32()), ("n", pa.int64())]))

    def counts(df: DataFrame, side: str) -> DataFrame:
        """Each partition adds up its own rows, so only features x bins numbers are shuffled."""
        return df.select(*inner).mapInArrow(counted, "feature string, bin int, n long").groupBy("feature", "bin").agg(F.sum("n").alias(side))

    spark = expected.sparkSession
    grid = spark.createDataFrame(
        [(c, b, n_bins(e)) for c, e in edges.items() if e for b in range(n_bins(e))], "feature string, bin int, bins int"
    )
    joined = (
        grid.join(counts(expected, "exp_n"), ["feature", "bin"], "left")
        .join(counts(actual, "act_n"), ["feature", "bin"], "left")
        .fillna(0, ["exp_n", "act_n"])
    )
    wf = Window.partitionBy("feature")
    e = (F.col("exp_n") + 0.5) / F.sum("exp_n").over(wf)
    a = (F.col("act_n") + 0.5) / F.sum("act_n").over(wf)
    return (
        joined.select("feature", "bins", ((a - e) * F.log(a / e)).alias("part"))
        .groupBy("feature", "bins")
        .agg(F.sum("part").alias("psi"))
        .select("feature", F.col("bins").cast("int"), "psi")
    )
