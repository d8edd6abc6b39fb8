"""Sampling and validation splits decided by key hashes, so every assignment is
the same under any partitioning, rerun or row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradwise.functions.columns import unit_hash
from gradwise.functions.prefix import running_totals


def sample_fraction(df: DataFrame, key: str, frac: float = 0.25, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``frac`` by its key's hash."""
    return df.where(unit_hash(f"sample{seed}", key) < frac)


def random_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42) -> Column:
    """'test' with probability ``test``, else 'train'."""
    return F.when(unit_hash(f"split{seed}", key) < test, F.lit("test")).otherwise(F.lit("train"))


def kfold_assign(key: str, k: int = 3, seed: int = 42) -> Column:
    """Fold in 0..k-1, each equally likely, by the key's hash."""
    return F.least(F.floor(unit_hash(f"fold{seed}", key) * k).cast("int"), F.lit(k - 1))


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``role``: exactly round(n_c x test) (half away from zero) test rows per
    class, the first in a seeded hash order of the key."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    cut = {c: int(math.floor(n * test + 0.5)) for c, n in counts.items()}
    ranked = running_totals(
        df.withColumn("__u", unit_hash(f"strat{seed}", key)),
        order=[("__u", True), (key, True)],
        sums={"__rank": F.lit(1)},
        group=[label],
    )
    cut_expr = F.lit(0)
    for c, m in cut.items():
        cut_expr = F.when(F.col(label) == F.lit(c), F.lit(m)).otherwise(cut_expr)
    return ranked.withColumn("role", F.when(F.col("__rank") <= cut_expr, "test").otherwise("train")).drop("__u", "__rank")


def out_of_time_role(period: str = "month", train_end: int = 5, validation: int = 6, test: int = 7) -> Column:
    p = F.col(period)
    return (
        F.when(p <= train_end, F.lit("train"))
        .when(p == validation, F.lit("validation"))
        .when(p == test, F.lit("test"))
    )


def _positions(df: DataFrame, by: str = "symbol", order: str = "date") -> DataFrame:
    w = Window.partitionBy(by).orderBy(order)
    return df.withColumn("__pos", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(by))
    )


def purged_walk_forward(df: DataFrame, n_splits: int = 5, gap: int = 10, by: str = "symbol", order: str = "date") -> DataFrame:
    """Per series with n rows and f = n // (n_splits + 1): fold i trains on
    positions [0, i f) and tests on [i f + gap, min(i f + gap + f, n)).
    Adds ``fold`` and ``role``; rows in neither range of a fold are absent."""
    p = _positions(df, by, order)
    f = F.floor(F.col("__n") / (n_splits + 1))
    folded = p.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    start = F.col("fold") * f
    test_start = start + gap
    test_end = F.least(test_start + f, F.col("__n"))
    role = F.when(F.col("__pos") < start, "train").when(
        (F.col("__pos") >= test_start) & (F.col("__pos") < test_end), "test"
    )
    return folded.withColumn("role", role).where(F.col("role").isNotNull()).drop("__pos", "__n")


def purged_holdout(df: DataFrame, train: float = 0.8, gap: int = 20, by: str = "symbol", order: str = "date") -> DataFrame:
    """s = floor(train x n): [0, s - gap) trains, [s, n) tests; the gap is dropped."""
    p = _positions(df, by, order)
    s = F.floor(F.col("__n") * train)
    role = F.when(F.col("__pos") < s - gap, "train").when(F.col("__pos") >= s, "test")
    return p.withColumn("role", role).where(F.col("role").isNotNull()).drop("__pos", "__n")
