"""Distributed running totals over a global order.

A window ordered over a whole table (or a whole group) runs in a single task. Here the rows
are range-partitioned on the order, every range runs its own window, and each adds the totals
of the ranges before it, a table with one row per range and group. Rows with equal keys share
a range. The ranges are written once, so both sides see the same ones after any retry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradwise.session import cut_lineage


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Mapping[str, Column],
    group: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Adds, for each name in ``sums``, the running total of that column in
    ``order`` (a list of (column, ascending)) within ``group``.

    Nulls come first in ascending and last in descending order; a null group is a group.
    ``include_current`` True gives totals up to and including the row; False gives totals of
    the rows strictly before it. The order must be total within a group (callers add a unique
    key as the last order column).
    """
    group = list(group)
    ordering = [F.col(k).asc() if asc else F.col(k).desc() for k, asc in order]
    rows = df.select("*", *[c.alias(f"__v_{n}") for n, c in sums.items()])
    ranges = cut_lineage(rows.repartitionByRange(*group, *ordering).withColumn("__range", F.spark_partition_id()))

    totals = ranges.groupBy(*[F.col(g).alias(f"__g_{g}") for g in group], F.col("__range").alias("__at")).agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    earlier = Window.partitionBy(*[f"__g_{g}" for g in group]).orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("*", *[F.coalesce(F.sum(f"__t_{n}").over(earlier), F.lit(0)).alias(f"__o_{n}") for n in sums])

    within = Window.partitionBy(*group, "__range").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1)
    inside = ranges.select("*", *[F.coalesce(F.sum(f"__v_{n}").over(within), F.lit(0)).alias(f"__in_{n}") for n in sums])
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group], F.col("__range") == F.col("__at"))
    return inside.join(offsets, same).select(*df.columns, *[(F.col(f"__in_{n}") + F.col(f"__o_{n}")).alias(n) for n in sums])
