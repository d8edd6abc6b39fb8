"""Joins of feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwise.functions.prefix import running_totals

# Largest dimension table broadcast without further thought (rows).
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after the row count is checked; otherwise a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def fuse_on_key(a: DataFrame, b: DataFrame, key: str | None = None, how: str = "inner") -> DataFrame:
    """Equi-join on the one shared column (or ``key`` when several are shared).
    Other shared names get _x and _y suffixes."""
    shared = [c for c in a.columns if c in b.columns]
    if key is None:
        if len(shared) != 1:
            raise ValueError(f"tables share {shared}; name the join key")
        key = shared[0]
    dup = [c for c in shared if c != key]
    a2 = a.select(*[F.col(c).alias(c + "_x") if c in dup else F.col(c) for c in a.columns])
    b2 = b.select(*[F.col(c).alias(c + "_y") if c in dup else F.col(c) for c in b.columns])
    return a2.join(b2, key, how)


def with_position(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "position") -> DataFrame:
    """0-based row position in a total order, as a distributed prefix count."""
    return running_totals(df, order, {name: F.lit(1)}).withColumn(name, F.col(name) - 1)


def fuse_by_position(a: DataFrame, b: DataFrame, order_a, order_b) -> DataFrame:
    """Pastes two tables side by side by row position; the shorter side is padded
    with nulls. Columns of ``b`` that clash with ``a`` must be renamed first."""
    pa = with_position(a, order_a)
    pb = with_position(b, order_b)
    return pa.join(pb, "position", "full")


def align_series(base: DataFrame, other: DataFrame, on: str = "date") -> DataFrame:
    """Attaches a second series by exact key; absent keys give nulls (no as-of fill).
    The other series is one row per calendar day, so it is broadcast after a size check."""
    return base.join(broadcast_if_small(other), on, "left")


def intersect_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Restricts every table to the keys present in all of them."""
    common = dfs[0].select(*keys)
    for d in dfs[1:]:
        common = common.join(d.select(*keys), list(keys), "left_semi")
    common = common.distinct()
    return [d.join(common, list(keys), "left_semi") for d in dfs]
