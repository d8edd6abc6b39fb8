"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(salt: str, key: str | Column) -> Column:
    """Seeded hash of a key in [0, 1): first 8 hex digits of md5('salt:key') over 2^32.

    Depends only on the salt and the key value, so it is stable under any
    partitioning, rerun or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))
    num = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return num.cast("double") / F.lit(4294967296.0)


def hash_below(salt: str, key: str | Column, share: float) -> Column:
    """``unit_hash(salt, key) < share`` for a share below 1, told from the hex digits themselves."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))
    return F.coalesce(F.substring(digest, 1, 8) < F.lit(f"{math.ceil(share * 2**32):08x}"), F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def norm_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def norm_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def dlit(v: float) -> str:
    """A double literal in Spark SQL text, exact to the last bit."""
    v = float(v)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({repr(v)}D)"


def count_below_sql(x: str, edges: Sequence[float]) -> str:
    """SQL text: number of sorted ``edges`` strictly below the expression ``x``,
    as a balanced CASE tree (depth O(log n)); null x gives null."""
    edges = [float(e) for e in edges]

    def build(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN {x} > {dlit(edges[mid])} THEN {build(mid + 1, hi)} ELSE {build(lo, mid)} END"

    return f"CASE WHEN {x} IS NULL THEN CAST(NULL AS INT) ELSE CAST({build(0, len(edges))} AS INT) END"


def count_below_search(x: Column, edges: Sequence[float]) -> Column:
    """Number of sorted ``edges`` strictly below ``x`` by binary search over a
    literal array: ceil(log2(len + 1)) steps of a higher-order fold, so long
    edge lists stay a small expression. Null x gives null."""
    edges = [float(e) for e in edges]
    m = len(edges)
    if m == 0:
        return F.when(x.isNotNull(), F.lit(0))
    arr = F.array(*[F.lit(e) for e in edges])
    steps = max(1, math.ceil(math.log2(m + 1)))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.element_at(arr, mid + 1) < x
        active = lo < hi
        return F.struct(F.when(active & below, mid + 1).otherwise(lo).alias("lo"),
                        F.when(active & ~below, mid).otherwise(hi).alias("hi"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.struct(F.lit(0).alias("lo"), F.lit(m).alias("hi")), step)
    return F.when(x.isNotNull(), found["lo"])


def count_below(x: str, edges: Sequence[float]) -> Column:
    """Number of sorted ``edges`` strictly below the SQL expression or column ``x``.

    Built as SQL text and parsed once: large expressions cost one call into the
    JVM instead of one per node, and the balanced tree stays inside whole-stage codegen.
    """
    return F.expr(count_below_sql(x, edges))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Null-preserving clip to [lo, hi]."""
    return F.when(c.isNull(), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def with_single_row(df, one_row):
    """Attaches the columns of a one-row frame (an aggregate without grouping) to
    every row. The single row is broadcast; Spark plans it as a broadcast
    nested-loop join whose build side is that one row, so the cost is one pass
    over ``df`` and no pairs are formed."""
    from pyspark.sql import functions as F

    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")
