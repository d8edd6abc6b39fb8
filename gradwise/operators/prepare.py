"""Projections, role assignment and cleansing of feature tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradwise.functions.columns import clip, nan_to_null, norm_lower, norm_upper
from gradwise.functions.quantiles import exact_percentiles

_NUMERIC_TYPES = {"int": T.IntegerType, "bigint": T.LongType, "double": T.DoubleType}


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: Sequence[str] = ()) -> list[tuple[str, str, int]]:
    """(name, type name, 0-based position) of the numeric (int, bigint, double) or
    string columns, minus ``exclude``."""
    out = []
    for pos, f in enumerate(df.schema.fields):
        if f.name in exclude:
            continue
        t = f.dataType.simpleString()
        if kind == "numeric" and t in _NUMERIC_TYPES:
            out.append((f.name, t, pos))
        elif kind == "string" and t == "string":
            out.append((f.name, t, pos))
    return out


def schema_table(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str], types: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    return spark.createDataFrame(list(rows), schema)


def infer_roles(columns: Sequence[str], substring: bool = False) -> list[tuple[str, str]]:
    """Target: first name containing 'default' or 'target' (case ignored). Dropped:
    'id' as a whole underscore-separated token (or anywhere, with ``substring``).
    Everything else is a feature."""
    roles = []
    target_found = False
    for c in columns:
        low = c.lower()
        if not target_found and ("default" in low or "target" in low):
            roles.append((c, "target"))
            target_found = True
        elif ("id" in low) if substring else ("id" in low.split("_")):
            roles.append((c, "dropped"))
        else:
            roles.append((c, "feature"))
    return roles


def column_roles(
    columns: Sequence[str],
    key: str,
    label: str,
    split: str | None = None,
    leakage: Sequence[str] = (),
    weight: str | None = None,
    other: Sequence[str] = (),
) -> list[tuple[str, str]]:
    """Separates key, label, split, leakage, weight and feature columns. The weight
    also stays a feature, so it yields two rows."""
    out = []
    for c in columns:
        if c == key:
            out.append((c, "key"))
        elif c == label:
            out.append((c, "label"))
        elif c == split:
            out.append((c, "split"))
        elif c in leakage:
            out.append((c, "leakage"))
        elif c in other:
            out.append((c, "other"))
        elif c == weight:
            out += [(c, "weight"), (c, "feature")]
        else:
            out.append((c, "feature"))
    return out


def map_label(c: str | Column, mapping: Mapping[str, int], normalize: bool = True) -> Column:
    """Dictionary lookup of a label; values outside the mapping become null."""
    v = norm_lower(c) if normalize else F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[x for k, val in mapping.items() for x in (F.lit(k), F.lit(val))])
    return F.try_element_at(m, v).cast("int")


def binarize(c: str | Column, threshold: float) -> Column:
    """1 when strictly above the threshold, else 0 (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c > F.lit(threshold)).cast("int")


def normalized(df: DataFrame, cols: Sequence[str], lower: Sequence[str] = ()) -> DataFrame:
    return df.select(*[
        (norm_lower(c) if c in lower else norm_upper(c)).alias(c) if c in cols else F.col(c) for c in df.columns
    ])


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): the distinct non-null values of each column get
    codes 0, 1, ... in ascending code-point order. Values must be normalised first.

    The distinct step is a hash aggregation with map-side combine; the ranking
    window runs per column over its distinct values only.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull()).distinct()
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("value")
    return long.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def dictionary_maps(dictionary: DataFrame) -> dict[str, dict[str, int]]:
    """Collects a category dictionary (one row per category, bounded by cardinality)."""
    out: dict[str, dict[str, int]] = {}
    for r in dictionary.collect():
        out.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
    return out


def encode_with(df: DataFrame, maps: Mapping[str, Mapping[str, int]], suffix: str = "") -> DataFrame:
    """Replaces each category by its code; unseen values and null become null."""
    out = df
    for c, m in maps.items():
        lit_map = F.create_map(*[x for k, v in sorted(m.items()) for x in (F.lit(k), F.lit(v))]) if m else None
        expr = F.try_element_at(lit_map, F.col(c)) if m else F.lit(None)
        out = out.withColumn(c + suffix, expr.cast("int"))
    return out


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Null and NaN become ``value``; everything else, -1 sentinels included, stays."""
    out = df
    for c in cols:
        dt = df.schema[c].dataType
        fill = F.coalesce(nan_to_null(c) if isinstance(dt, (T.DoubleType, T.FloatType)) else F.col(c), F.lit(value).cast(dt))
        out = out.withColumn(c, fill)
    return out


def impute_median(df: DataFrame, cols: Sequence[str], medians: Mapping[str, float] | None = None):
    """Fills nulls with the exact interpolated median; returns (frame, medians).

    Pass ``medians`` fitted on training rows to apply them elsewhere.
    """
    if medians is None:
        res = exact_percentiles(df, {c: [0.5] for c in cols})
        medians = {c: res[c][0] for c in cols}
    out = df
    for c in cols:
        if medians[c] is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(medians[c]))))
    return out, dict(medians)


def winsorize(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99,
              bounds: Mapping[str, tuple[float, float]] | None = None):
    """Clips to the interpolated lo and hi percentiles; nulls stay null.
    Returns (frame, bounds)."""
    if bounds is None:
        res = exact_percentiles(df, {c: [lo, hi] for c in cols})
        bounds = {c: (res[c][0], res[c][1]) for c in cols}
    out = df
    for c in cols:
        a, b = bounds[c]
        if a is not None:
            out = out.withColumn(c, clip(F.col(c).cast("double"), float(a), float(b)))
    return out, dict(bounds)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no missing value (null or NaN) in ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return df.where(cond)


def overwrite_where(df: DataFrame, target: str, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Masked assignments in order; the later rule wins where several match. A null
    condition matches nothing."""
    expr = F.col(target)
    for cond, value in rules:
        expr = F.when(F.coalesce(cond, F.lit(False)), value).otherwise(expr)
    return df.withColumn(target, expr)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Packs columns into one MLlib vector (nulls kept as NaN)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep").transform(df)


def whole_token(name: str, token: str) -> bool:
    return token in re.split(r"_+", name.lower())
