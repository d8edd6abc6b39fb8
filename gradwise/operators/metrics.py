"""Evaluation metrics as DataFrame operators.

Curves and areas never sort a whole table in one task: rows are first aggregated
per distinct score (map-side combine), then the running positive and negative
totals come from the bucketed prefix sum of ``gradwise.functions.prefix``.
Every metric takes optional ``weight`` and ``group`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwise.functions.columns import safe_div, with_single_row
from gradwise.functions.prefix import running_totals


def _w(weight: str | Column | None) -> Column:
    if weight is None:
        return F.lit(1.0)
    return (F.col(weight) if isinstance(weight, str) else weight).cast("double")


def confusion_matrix(df: DataFrame, label: str, score: str, t: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp with predicted positive when score > t (strict)."""
    pred = F.col(score) > t
    y = F.col(label) == 1
    return df.agg(
        F.lit(float(t)).alias("t"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def accuracy_recall(df: DataFrame, label: str, pred: Column) -> DataFrame:
    """Share of correct predictions, and tp / (tp + fn) (null without positives)."""
    y = F.col(label)
    return df.agg(
        F.avg((pred == y).cast("double")).alias("accuracy"),
        safe_div(F.count_if((pred == 1) & (y == 1)), F.count_if(y == 1)).alias("recall"),
    )


def log_loss_of(label: str | Column, prob: str | Column, eps: float = 1e-15) -> Column:
    """Negative log-likelihood of one row; probabilities are kept ``eps`` away from 0 and 1."""
    y, p = (F.col(c) if isinstance(c, str) else c for c in (label, prob))
    p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def log_loss(df: DataFrame, label: str, prob: str | Column, eps: float = 1e-15, weight=None) -> DataFrame:
    loss = log_loss_of(label, prob, eps)
    w = _w(weight)
    return df.agg(F.count(F.lit(1)).alias("rows"), (F.sum(loss * w) / F.sum(w)).alias("log_loss"))


def regression_loss(y: Column, pred: Column, penalty: float = 1.0) -> Column:
    """0.5 r^2 with r = y - pred, times ``penalty`` when under-predicting (y > pred)."""
    r = y - pred
    return F.when(y > pred, F.lit(penalty) * 0.5 * r * r).otherwise(0.5 * r * r)


def campaign_profit(df: DataFrame, label: str, score: str, t: float = 0.5,
                    revenue: float = 100.0, cost: float = 5.0) -> DataFrame:
    called = F.col(score) > t
    y = F.col(label) == 1
    agg = df.agg(F.count_if(called & y).alias("tp"), F.count_if(called & ~y).alias("fp"))
    return agg.select(
        F.lit(float(t)).alias("t"), "tp", "fp",
        (F.lit(revenue) * F.col("tp") - F.lit(cost) * (F.col("tp") + F.col("fp"))).cast("double").alias("profit"),
    )


def even_grid(lo: float = 0.05, hi: float = 0.5, steps: int = 20) -> list[float]:
    return [lo + i * (hi - lo) / (steps - 1) for i in range(steps)]


def profit_by_threshold(df: DataFrame, label: str, score: str, grid: Sequence[float],
                        revenue: float = 100.0, cost: float = 5.0) -> DataFrame:
    """Profit at every threshold of ``grid`` from one scan (two conditional counts
    per threshold); best marks the highest profit, ties to the lowest threshold."""
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(grid):
        called = F.col(score) > t
        aggs += [F.count_if(called & y).alias(f"tp{i}"), F.count_if(called).alias(f"c{i}")]
    row = df.agg(*aggs)
    items = [
        F.struct(F.lit(float(t)).alias("t"),
                 (F.lit(revenue) * F.col(f"tp{i}") - F.lit(cost) * F.col(f"c{i}")).cast("double").alias("profit"))
        for i, t in enumerate(grid)
    ]
    long = row.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    best = long.agg(F.min_by("t", F.struct(-F.col("profit"), F.col("t"))).alias("best_t"))
    return with_single_row(long, best).select("t", "profit", (F.col("t") == F.col("best_t")).alias("best"))


def _score_counts(df: DataFrame, label: str, score: str, weight, group: Sequence[str]) -> DataFrame:
    w = _w(weight)
    y = F.col(label) == 1
    return df.groupBy(*group, F.col(score).alias("score")).agg(
        F.sum(F.when(y, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(~y, w).otherwise(0.0)).alias("neg"),
    )


def _curve(df: DataFrame, label: str, score: str, weight, group: Sequence[str]) -> DataFrame:
    """Per (group, distinct score), descending: own and cumulative (>= score) weights,
    and the group totals."""
    counts = _score_counts(df, label, score, weight, group)
    cum = running_totals(counts, [("score", False)], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, group=group)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, list(group), "inner") if group else with_single_row(cum, totals)


def roc_curve(df: DataFrame, label: str, score: str, weight=None, group: Sequence[str] = ()) -> DataFrame:
    c = _curve(df, label, score, weight, group)
    return c.select(*group, "score", safe_div(F.col("cum_neg"), F.col("N")).alias("fpr"),
                    safe_div(F.col("cum_pos"), F.col("P")).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str, weight=None, group: Sequence[str] = ()) -> DataFrame:
    """Weighted AUC: over negatives, weight of positives scored higher plus half of
    those tied, over P x N. Null when a class has no weight."""
    c = _curve(df, label, score, weight, group)
    part = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    return c.groupBy(*group).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(part) / (F.first("P") * F.first("N"))).alias("roc_auc")
    )


def pr_curve(df: DataFrame, label: str, score: str, weight=None, group: Sequence[str] = ()) -> DataFrame:
    c = _curve(df, label, score, weight, group)
    return c.select(*group, "score",
                    safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                    safe_div(F.col("cum_pos"), F.col("P")).alias("recall"))


def pr_auc(df: DataFrame, label: str, score: str, weight=None, group: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the PR curve from (recall 0, precision 1), points from
    the highest score down; points with undefined precision are skipped."""
    c = _curve(df, label, score, weight, group)
    prec = safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    rec = safe_div(F.col("cum_pos"), F.col("P"))
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_all = prev_tp + F.col("cum_neg") - F.col("neg")
    prev_prec = F.when(prev_all > 0, prev_tp / prev_all).otherwise(F.lit(1.0))
    prev_rec = F.when(prev_all > 0, safe_div(prev_tp, F.col("P"))).otherwise(F.lit(0.0))
    part = F.when(prec.isNotNull(), (rec - prev_rec) * (prec + prev_prec) / 2.0)
    return c.groupBy(*group).agg(F.when(F.first("P") > 0, F.sum(part)).alias("pr_auc"))


def cumulative_gains(df: DataFrame, label: str, score: str, key: str) -> DataFrame:
    """Rank by score descending (ties by key), population % and gain % per row."""
    ranked = running_totals(df, [(score, False), (key, True)], {"rank": F.lit(1), "__cum_pos": F.col(label)})
    totals = df.agg(F.count(F.lit(1)).alias("__n"), F.sum(label).alias("__p"))
    return with_single_row(ranked, totals).select(
        "*",
        (100.0 * F.col("rank") / F.col("__n")).alias("population_pct"),
        safe_div(100.0 * F.col("__cum_pos"), F.col("__p")).alias("gain_pct"),
    )


def gain_at_budget(gains: DataFrame, pct: float = 30.0) -> DataFrame:
    """gain_pct at the first rank whose population_pct >= pct."""
    first = gains.where(F.col("population_pct") >= pct).agg(
        F.min_by(F.struct("rank", "gain_pct"), F.col("rank")).alias("s"))
    return first.select(F.lit(float(pct)).alias("pct"), F.col("s.rank").alias("rank"), F.col("s.gain_pct").alias("gain_pct"))


def decile_lift(gains: DataFrame, label: str) -> DataFrame:
    """Per decile (1 = highest scores): rows, positives, capture % and lift."""
    d = gains.withColumn("decile", F.ceil(10.0 * F.col("rank") / F.col("__n")).cast("int"))
    per = d.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).cast("bigint").alias("positives"),
        F.first("__n").alias("__n"), F.first("__p").alias("__p"),
    )
    return per.select(
        "decile", "rows", "positives",
        safe_div(100.0 * F.col("positives"), F.col("__p")).alias("capture_pct"),
        safe_div(F.col("positives") / F.col("rows"), F.col("__p") / F.col("__n")).alias("lift"),
    )


def top_k(df: DataFrame, score: str, key: str, k: int = 10) -> DataFrame:
    """The k highest-scoring rows (ties by key ascending) with rank 1..k.
    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own
    top k, so only k rows per partition are shuffled."""
    from pyspark.sql import Window

    top = df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    # k rows at most: ranking them in one task is bounded by k
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
