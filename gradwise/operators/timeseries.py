"""Per-series window operators: returns, lags, rolling statistics, exponential
averages and strategy equity.

Every window is partitioned by the series key and ordered by date, so a window
task holds one series. Series here are daily bars over a fixed calendar, so a
partition's size is bounded by the calendar, not by the number of series.
All frames are ROWS frames: a window of n counts rows, and missing days are
simply absent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def series_window(by: str = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(by).orderBy(order)


def trailing(n: int, by: str = "symbol", order: str = "date") -> Window:
    """The n rows ending at the current row."""
    return series_window(by, order).rowsBetween(1 - n, 0)


def cumulative(by: str = "symbol", order: str = "date") -> Window:
    return series_window(by, order).rowsBetween(Window.unboundedPreceding, 0)


def simple_return(price: str = "close", by: str = "symbol", order: str = "date") -> Column:
    """x[t] / x[t-1] - 1; null on the first row (and when the previous price is 0)."""
    prev = F.lag(price).over(series_window(by, order))
    return F.try_divide(F.col(price).cast("double"), prev.cast("double")) - F.lit(1.0)


def lead_value(c: str, k: int = 1, by: str = "symbol", order: str = "date") -> Column:
    return F.lead(c, k).over(series_window(by, order))


def lag_value(c: str, k: int = 1, by: str = "symbol", order: str = "date") -> Column:
    return F.lag(c, k).over(series_window(by, order))


def up_label(next_ret: Column) -> Column:
    """1 if the next return is positive, 0 if not, null when unknown."""
    return F.when(next_ret.isNull(), F.lit(None).cast("int")).otherwise((next_ret > 0).cast("int"))


def rolling_std(c: str, n: int, by: str = "symbol", order: str = "date") -> Column:
    """Sample standard deviation of the n values ending at the row; null unless
    all n rows exist and are non-null."""
    w = trailing(n, by, order)
    x = F.col(c).cast("double")
    return F.when(F.count(x).over(w) == n, F.stddev_samp(x).over(w))


def rolling_zscore(c: str, n: int, by: str = "symbol", order: str = "date") -> Column:
    """(x - mean) / sample std over the n rows ending at the row, current row
    included; null unless all n are non-null, and null for a zero std."""
    w = trailing(n, by, order)
    x = F.col(c).cast("double")
    z = F.try_divide(x - F.avg(x).over(w), F.stddev_samp(x).over(w))
    return F.when(F.count(x).over(w) == n, z)


def _ema(x: np.ndarray, span: float) -> np.ndarray:
    return pd.Series(x).ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()


def _along_series(df: DataFrame, names: Sequence[str], values: Callable[[np.ndarray], Sequence[np.ndarray]], price: str,
                  by: str, order: str) -> DataFrame:
    """Adds columns that ``values`` computes from a series' prices in order. A recurrence needs
    the row before it, so each series passes through one task once, as Arrow columns."""
    kept = [c for c in df.columns if c not in names]

    def run(series: pa.Table) -> pa.Table:
        series = series.take(pc.sort_indices(series, sort_keys=[(order, "ascending")]))
        prices = series.column(price).cast(pa.float64()).to_numpy(zero_copy_only=False)
        for name, column in zip(names, values(prices), strict=True):
            series = series.append_column(name, pa.array(column, from_pandas=True))
        return series

    rows = df.select(*kept)
    schema = T.StructType([*rows.schema, *(T.StructField(n, T.DoubleType()) for n in names)])
    return rows.groupBy(by).applyInArrow(run, schema)


def with_ema(df: DataFrame, price: str, span: float, name: str = "ema", by: str = "symbol", order: str = "date") -> DataFrame:
    """Adds e[0] = x[0], e[t] = (1 - a) e[t-1] + a x[t] with a = 2 / (span + 1) over each series.

    A missing price repeats the average before it; there is none before the first price.
    """
    return _along_series(df, [name], lambda x: [_ema(x, span)], price, by, order)


def with_macd(df: DataFrame, price: str = "close", fast: int = 12, slow: int = 26, signal: int = 9,
              by: str = "symbol", order: str = "date") -> DataFrame:
    """Adds macd_line = ema_fast - ema_slow and macd_hist = line - ema_signal(line)."""

    def values(x: np.ndarray) -> list[np.ndarray]:
        line = _ema(x, fast) - _ema(x, slow)
        return [line, line - _ema(line, signal)]

    return _along_series(df, ["macd_line", "macd_hist"], values, price, by, order)


def running_product(c: Column, by: str = "symbol", order: str = "date") -> Column:
    return F.product(c).over(cumulative(by, order))


def with_equity_drawdown(df: DataFrame, ret: str = "ret", by: str = "symbol", order: str = "date") -> DataFrame:
    """equity = running product of (1 + r) with null r as 0; drawdown against the
    running peak; max_drawdown = the running minimum drawdown."""
    cum = cumulative(by, order)
    eq = df.withColumn("equity", F.product(F.lit(1.0) + F.coalesce(F.col(ret), F.lit(0.0))).over(cum))
    dd = eq.withColumn("drawdown", (F.col("equity") - F.max("equity").over(cum)) / F.max("equity").over(cum))
    return dd.withColumn("max_drawdown", F.min("drawdown").over(cum))


def sharpe(ret: str = "ret", periods: int = 252) -> Column:
    """sqrt(periods) x mean / sample std of the non-null returns; 0 when the std
    is 0 or undefined. An aggregate expression, for ``groupBy(...).agg``."""
    s = F.stddev_samp(ret)
    return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.lit(math.sqrt(periods)) * F.avg(ret) / s)


def position_size(prob: Column) -> Column:
    """Long-or-cash position from an up probability: clip(2 (p - 0.5), 0, 1)."""
    return F.least(F.greatest(F.lit(2.0) * (prob - F.lit(0.5)), F.lit(0.0)), F.lit(1.0))


def with_net_returns(df: DataFrame, pos: str = "position", ret: str = "ret", cost: float = 0.0005, lag: int = 1,
                     by: str = "symbol", order: str = "date", first_row: str = "zero") -> DataFrame:
    """turnover = |pos - previous pos| (0 on the first row); net = pos[t - lag] x
    ret[t] - turnover x cost. The first row's lagged position is missing: it is
    counted as 0 (``first_row='zero'``) or the row gets a null net (``'drop'``)."""
    w = series_window(by, order)
    turnover = F.coalesce(F.abs(F.col(pos) - F.lag(pos).over(w)), F.lit(0.0))
    held = F.lag(pos, lag).over(w) if lag else F.col(pos)
    if first_row == "zero":
        held = F.coalesce(held, F.lit(0.0))
    return df.withColumn("turnover", turnover).withColumn(
        "net_ret", held * F.col(ret) - F.col("turnover") * F.lit(cost))


def with_positions(df: DataFrame, by: str = "symbol", order: str = "date") -> DataFrame:
    """0-based position by date within the series, and the series length."""
    return df.withColumn("__pos", F.row_number().over(series_window(by, order)) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(by)))


def all_known(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond
