"""Trading jobs over daily bars: price windows, returns, rolling features,
exponential averages, equity and risk, and purged validation ranges.

Every job starts from the clean bars (one row per symbol-day) and windows by
symbol in date order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.operators import joins, splits
from gradwise.operators import timeseries as ts
from gradwise.plans.common import CLEAN_BARS_SQL
from gradwise.sources.tables import clean_bars, read_table

# The six model features of the direction model, in model order.
TRADING_FEATURES = ["ret_lag1", "ret_lag2", "vol_z", "volume_z", "vix_z", "macd_hist"]


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def bars(spark: SparkSession, root: str, symbols: Sequence[str] | None = None,
         start="2010-01-01", end="2024-01-01") -> DataFrame:
    """Clean bars of the chosen symbols with start <= date < end. The filter is
    applied to the raw rows, so it reaches the Parquet scan."""
    raw = read_table(spark, root, "daily_bars").where(
        (F.col("date") >= F.lit(_date(start))) & (F.col("date") < F.lit(_date(end))))
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(list(symbols)))
    return clean_bars(raw)


def price_bar_window(spark: SparkSession, root: str, symbols: Sequence[str] | None = None,
                     start="2010-01-01", end="2024-01-01") -> DataFrame:
    """Daily close and volume per symbol over [start, end), repeated symbol-days resolved."""
    return bars(spark, root, symbols, start, end).select("symbol", "date", "close", "volume")


def with_vix(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Attaches the index level of the same date; absent dates give null."""
    index = read_table(spark, root, "index_levels").select("date", F.col("vix").cast("double").alias("vix"))
    return joins.align_series(df, index, "date")


def align_index_series(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar with the volatility index of its exact date."""
    return with_vix(spark, root, clean_bars(read_table(spark, root, "daily_bars"))).select(
        "symbol", "date", "close", "vix")


def returns(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "daily_bars")).withColumn("ret", ts.simple_return("close"))


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    """close / previous close - 1 per symbol, null on the first row."""
    return returns(spark, root).select("symbol", "date", "ret")


def forward_labels(spark: SparkSession, root: str) -> DataFrame:
    """Next row's return and the up-or-not label."""
    r = returns(spark, root).withColumn("next_ret", ts.lead_value("ret"))
    return r.select("symbol", "date", "next_ret", ts.up_label(F.col("next_ret")).alias("target"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Returns one and two rows earlier."""
    r = returns(spark, root)
    return r.select("symbol", "date", ts.lag_value("ret", 1).alias("ret_lag1"), ts.lag_value("ret", 2).alias("ret_lag2"))


def rolling_volatility(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Sample std of the last 20 returns, null until 20 non-null returns exist."""
    return returns(spark, root).select("symbol", "date", ts.rolling_std("ret", n).alias("vol_20"))


def _zscores(spark: SparkSession, root: str) -> DataFrame:
    r = with_vix(spark, root, returns(spark, root)).withColumn("vol_20", ts.rolling_std("ret", 20))
    return r.select(
        "*", ts.rolling_zscore("volume", 20).alias("volume_z"), ts.rolling_zscore("vix", 20).alias("vix_z"),
        ts.rolling_zscore("vol_20", 252).alias("vol_z"))


def rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    """20-row z-scores of volume and the index level, and the 252-row z-score of vol_20."""
    return _zscores(spark, root).select("symbol", "date", "volume_z", "vix_z", "vol_z")


def exponential_average(spark: SparkSession, root: str, span: float = 26) -> DataFrame:
    """Exponential moving average of each symbol's close, started at the first close."""
    b = clean_bars(read_table(spark, root, "daily_bars"))
    return ts.with_ema(b.select("symbol", "date", "close"), "close", span).select("symbol", "date", "ema")


def macd_histogram(spark: SparkSession, root: str) -> DataFrame:
    """ema12 - ema26 of the close, minus its own ema9."""
    b = clean_bars(read_table(spark, root, "daily_bars"))
    return ts.with_macd(b, "close").select("symbol", "date", "macd_hist")


def buy_hold_equity_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Buy-and-hold equity, drawdown from the running peak and the running maximum drawdown."""
    return ts.with_equity_drawdown(returns(spark, root)).select(
        "symbol", "date", "equity", "drawdown", "max_drawdown")


def sharpe_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio of each symbol's daily returns."""
    return returns(spark, root).groupBy("symbol").agg(
        F.count("ret").alias("days"), ts.sharpe("ret").alias("sharpe"))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with ret, the six features and the target (nulls kept)."""
    z = _zscores(spark, root)
    z = ts.with_macd(z, "close")
    z = z.select(
        "*", ts.lag_value("ret", 1).alias("ret_lag1"), ts.lag_value("ret", 2).alias("ret_lag2"),
        ts.lead_value("ret").alias("next_ret"))
    return z.withColumn("target", ts.up_label(F.col("next_ret")))


def trading_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The six features and target per bar, where all of them and the return are known."""
    cols = ["ret", *TRADING_FEATURES, "target"]
    return feature_table(spark, root).where(ts.all_known(cols)).select("symbol", "date", *cols)


def purged_walk_forward(spark: SparkSession, root: str, n_splits: int = 5, gap: int = 10) -> DataFrame:
    """Per symbol and fold, the train and test dates of purged walk-forward validation."""
    b = clean_bars(read_table(spark, root, "daily_bars")).select("symbol", "date")
    return splits.purged_walk_forward(b, n_splits, gap).select(
        "symbol", F.col("fold").cast("int").alias("fold"), "date", "role")


def purged_holdout(spark: SparkSession, root: str, train: float = 0.8, gap: int = 20) -> DataFrame:
    """Per symbol, the final train and hold-out dates with the purge gap cut from training."""
    b = clean_bars(read_table(spark, root, "daily_bars")).select("symbol", "date")
    return splits.purged_holdout(b, train, gap).select("symbol", "date", "role")


_RETURNS_SQL = CLEAN_BARS_SQL + """,
r AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret FROM clean_bars)"""

PRICE_BAR_WINDOW_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT symbol, date, close, volume FROM clean_bars
WHERE date >= DATE '2010-01-01' AND date < DATE '2024-01-01'"""

ALIGN_INDEX_SERIES_SQL = "WITH " + CLEAN_BARS_SQL + """
SELECT b.symbol, b.date, b.close, i.vix::DOUBLE AS vix FROM clean_bars b LEFT JOIN index_levels i USING (date)"""

SIMPLE_RETURNS_SQL = "WITH " + _RETURNS_SQL + """
SELECT symbol, date, ret FROM r"""

FORWARD_LABELS_SQL = "WITH " + _RETURNS_SQL + """,
f AS (SELECT symbol, date, lead(ret) OVER (PARTITION BY symbol ORDER BY date) AS next_ret FROM r)
SELECT symbol, date, next_ret, CASE WHEN next_ret IS NULL THEN NULL WHEN next_ret > 0 THEN 1 ELSE 0 END::INTEGER AS target
FROM f"""

LAG_FEATURES_SQL = "WITH " + _RETURNS_SQL + """
SELECT symbol, date, lag(ret, 1) OVER w AS ret_lag1, lag(ret, 2) OVER w AS ret_lag2
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

ROLLING_VOLATILITY_SQL = "WITH " + _RETURNS_SQL + """
SELECT symbol, date, CASE WHEN count(ret) OVER t = 20 THEN stddev_samp(ret) OVER t END AS vol_20
FROM r WINDOW t AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

_ZSCORES_SQL = _RETURNS_SQL + """,
v AS (SELECT r.*, i.vix::DOUBLE AS vix,
             CASE WHEN count(ret) OVER t = 20 THEN stddev_samp(ret) OVER t END AS vol_20
      FROM r LEFT JOIN index_levels i USING (date)
      WINDOW t AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
z AS (SELECT *,
        CASE WHEN count(volume) OVER t20 = 20 AND stddev_samp(volume) OVER t20 <> 0
             THEN (volume - avg(volume) OVER t20) / stddev_samp(volume) OVER t20 END AS volume_z,
        CASE WHEN count(vix) OVER t20 = 20 AND stddev_samp(vix) OVER t20 <> 0
             THEN (vix - avg(vix) OVER t20) / stddev_samp(vix) OVER t20 END AS vix_z,
        CASE WHEN count(vol_20) OVER t252 = 252 AND stddev_samp(vol_20) OVER t252 <> 0
             THEN (vol_20 - avg(vol_20) OVER t252) / stddev_samp(vol_20) OVER t252 END AS vol_z
      FROM v
      WINDOW t20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             t252 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))"""

ROLLING_ZSCORE_SQL = "WITH " + _ZSCORES_SQL + """
SELECT symbol, date, volume_z, vix_z, vol_z FROM z"""

# The exponential averages by their defining recursion, one row step at a time.
_EMA_RECURSION_SQL = """
n AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn FROM clean_bars),
e AS (
  SELECT symbol, rn, date, close AS e12, close AS e26, close AS e_span, 0.0::DOUBLE AS sig FROM n WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, n.date,
         (1 - 2.0 / 13) * e.e12 + (2.0 / 13) * n.close,
         (1 - 2.0 / 27) * e.e26 + (2.0 / 27) * n.close,
         (1 - 2.0 / 27) * e.e_span + (2.0 / 27) * n.close,
         (1 - 2.0 / 10) * e.sig + (2.0 / 10) * (((1 - 2.0 / 13) * e.e12 + (2.0 / 13) * n.close)
                                                - ((1 - 2.0 / 27) * e.e26 + (2.0 / 27) * n.close))
  FROM e JOIN n ON n.symbol = e.symbol AND n.rn = e.rn + 1)"""

EXPONENTIAL_AVERAGE_SQL = "WITH RECURSIVE " + CLEAN_BARS_SQL + "," + _EMA_RECURSION_SQL + """
SELECT symbol, date, e_span AS ema FROM e"""

MACD_HISTOGRAM_SQL = "WITH RECURSIVE " + CLEAN_BARS_SQL + "," + _EMA_RECURSION_SQL + """
SELECT symbol, date, (e12 - e26) - sig AS macd_hist FROM e"""

BUY_HOLD_EQUITY_DRAWDOWN_SQL = "WITH " + _RETURNS_SQL + """,
q AS (SELECT symbol, date, product(1 + coalesce(ret, 0)) OVER c AS equity FROM r
      WINDOW c AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, (equity - max(equity) OVER c) / max(equity) OVER c AS drawdown FROM q
      WINDOW c AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, date, equity, drawdown,
       min(drawdown) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
FROM d"""

SHARPE_BY_SYMBOL_SQL = "WITH " + _RETURNS_SQL + """
SELECT symbol, count(ret) AS days,
       CASE WHEN stddev_samp(ret) IS NULL OR stddev_samp(ret) = 0 THEN 0.0
            ELSE sqrt(252) * avg(ret) / stddev_samp(ret) END AS sharpe
FROM r GROUP BY symbol"""

TRADING_FEATURE_TABLE_SQL = "WITH RECURSIVE " + _ZSCORES_SQL + "," + _EMA_RECURSION_SQL + """,
f AS (SELECT z.symbol, z.date, z.ret,
             lag(z.ret, 1) OVER w AS ret_lag1, lag(z.ret, 2) OVER w AS ret_lag2,
             z.vol_z, z.volume_z, z.vix_z, (e.e12 - e.e26) - e.sig AS macd_hist,
             lead(z.ret) OVER w AS next_ret
      FROM z JOIN e USING (symbol, date) WINDOW w AS (PARTITION BY z.symbol ORDER BY z.date))
SELECT symbol, date, ret, ret_lag1, ret_lag2, vol_z, volume_z, vix_z, macd_hist,
       CASE WHEN next_ret > 0 THEN 1 ELSE 0 END::INTEGER AS target
FROM f
WHERE ret IS NOT NULL AND ret_lag1 IS NOT NULL AND ret_lag2 IS NOT NULL AND vol_z IS NOT NULL
  AND volume_z IS NOT NULL AND vix_z IS NOT NULL AND macd_hist IS NOT NULL AND next_ret IS NOT NULL"""

_POSITIONS_SQL = CLEAN_BARS_SQL + """,
p AS (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM clean_bars)"""

PURGED_WALK_FORWARD_SQL = "WITH " + _POSITIONS_SQL + """,
f AS (SELECT p.*, fold, n // 6 AS f FROM p, range(1, 6) t(fold))
SELECT symbol, fold::INTEGER AS fold, date, CASE WHEN pos < fold * f THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < fold * f OR (pos >= fold * f + 10 AND pos < least(fold * f + 10 + f, n))"""

PURGED_HOLDOUT_SQL = "WITH " + _POSITIONS_SQL + """
SELECT symbol, date, CASE WHEN pos < floor(0.8 * n) - 20 THEN 'train' ELSE 'test' END AS role
FROM p WHERE pos < floor(0.8 * n) - 20 OR pos >= floor(0.8 * n)"""
