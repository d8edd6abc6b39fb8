"""Trading jobs against reference SQL, and exponential averages against their recurrence."""

import os

import pytest

from gradwise.operators import timeseries as ts
from gradwise.plans import trading
from oracle import assert_same

CASES = [
    (trading.price_bar_window, trading.PRICE_BAR_WINDOW_SQL),
    (trading.align_index_series, trading.ALIGN_INDEX_SERIES_SQL),
    (trading.simple_returns, trading.SIMPLE_RETURNS_SQL),
    (trading.forward_labels, trading.FORWARD_LABELS_SQL),
    (trading.lag_features, trading.LAG_FEATURES_SQL),
    (trading.rolling_volatility, trading.ROLLING_VOLATILITY_SQL),
    (trading.rolling_zscore, trading.ROLLING_ZSCORE_SQL),
    (trading.exponential_average, trading.EXPONENTIAL_AVERAGE_SQL),
    (trading.macd_histogram, trading.MACD_HISTOGRAM_SQL),
    (trading.buy_hold_equity_drawdown, trading.BUY_HOLD_EQUITY_DRAWDOWN_SQL),
    (trading.sharpe_by_symbol, trading.SHARPE_BY_SYMBOL_SQL),
    (trading.trading_feature_table, trading.TRADING_FEATURE_TABLE_SQL),
    (trading.purged_walk_forward, trading.PURGED_WALK_FORWARD_SQL),
    (trading.purged_holdout, trading.PURGED_HOLDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql, digits=6)


def test_averages_match_the_recurrence_over_a_long_series(spark):
    def ema(x, span):
        out = [x[0]]
        for v in x[1:]:
            out.append(out[-1] + 2 / (span + 1) * (v - out[-1]))
        return out

    closes = {s: [100 + ((i * k) % 17) * 0.75 for i in range(3000)] for s, k in (("AAAA", 5), ("BBBB", 11))}
    rows = [(s, i, x, "kept") for s, xs in closes.items() for i, x in enumerate(xs)]
    frame = spark.createDataFrame(rows, "symbol string, date int, close double, note string").orderBy("close")
    got = ts.with_macd(ts.with_ema(frame, "close", 400), "close")
    assert got.columns == ["symbol", "date", "close", "note", "ema", "macd_line", "macd_hist"]
    got = {(r.symbol, r.date): r for r in got.collect()}
    for s, xs in closes.items():
        line = [a - b for a, b in zip(ema(xs, 12), ema(xs, 26))]
        hist = [a - b for a, b in zip(line, ema(line, 9))]
        for i, (e, h) in enumerate(zip(ema(xs, 400), hist)):
            assert got[s, i].ema == pytest.approx(e, abs=1e-9) and got[s, i].macd_hist == pytest.approx(h, abs=1e-9)


def test_average_with_missing_prices(spark):
    frame = spark.createDataFrame([("A", 1, None), ("A", 2, 4.0), ("A", 3, None), ("A", 4, 8.0)], "symbol string, date int, close double")
    assert [r.ema for r in ts.with_ema(frame, "close", 3).orderBy("date").collect()] == [None, 4.0, 4.0, 6.0]
    assert ts.with_ema(frame.limit(0), "close", 3).count() == 0
