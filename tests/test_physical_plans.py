"""Physical plans: no cartesian products, no row-at-a-time Python, filters at the scan."""

import os

import pytest

from gradwise.plans import applications, gradients, marketing, trading


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [marketing.cumulative_gains, marketing.best_threshold, applications.pr_auc,
                                 applications.roc_curve, gradients.split_gain, trading.trading_feature_table],
                         ids=lambda j: j.__name__)
def test_no_pairs_and_no_row_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    # attaching a one-row aggregate is the only nested-loop join allowed, built on that row
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "BuildRight" in line


def test_price_window_filters_reach_the_scan(spark, data_dir):
    df = trading.price_bar_window(spark, os.path.join(data_dir, "sf0.001"), symbols=["AAAA"],
                                  start="2015-01-01", end="2016-01-01")
    plan = _plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan and "LessThan(date" in plan
    only_symbols = trading.clean_bars(trading.read_table(spark, os.path.join(data_dir, "sf0.001"), "daily_bars")
                                      .where("symbol IN ('AAAA', 'BBBB')"))
    assert "In(symbol" in _plan(only_symbols)
