"""Long-or-cash strategy on daily bars: a direction model for each symbol, tuned by purged
walk-forward Sharpe ratio and judged on the last fifth of its bars after trading costs.

A symbol has one bar for each trading day, so its model is fitted in one task; symbols, folds
and trials run in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.operators import splits
from gradwise.operators import timeseries as ts
from gradwise.operators.many_models import Candidate, bin_edges, fit_in_memory, to_bins
from gradwise.plans.trading import TRADING_FEATURES, trading_feature_table

FOLDS, GAP, TUNING_ROUNDS, FINAL_ROUNDS = 4, 20, 80, 120
DEFAULT = Candidate((), (), depth=3, eta=0.05)


def sample_settings(trials: int, seed: int = 42) -> list[Candidate]:
    """Depth 2..5, eta 0.01..0.1 and L2 penalty 1..10 on a log scale, row and feature shares 0.5..0.9."""
    rng = np.random.default_rng(seed)
    draw = lambda low, high: float(rng.uniform(low, high))
    return [Candidate((), (), int(rng.integers(2, 6)), math.exp(draw(math.log(0.01), math.log(0.1))), draw(0.5, 0.9), draw(0.5, 0.9), math.exp(draw(0, math.log(10))), seed=i)
            for i in range(trials)]


def _up_probability(settings: list[Candidate], rounds: int) -> Callable:
    """Fits the training rows of one group with each of its trials, which gives each test row a probability of a rise by trial."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        role, trials = table.column("role").to_numpy(), table.column("trials")[0].as_py()
        x = np.column_stack([table.column(c).to_numpy() for c in TRADING_FEATURES])
        train, test = role == "train", role == "test"
        up = np.full((len(trials), test.sum()), 0.5)
        if train.any() and test.any():
            edges = bin_edges(x[train])
            up = fit_in_memory(to_bins(x[train].T, edges), table.column("target").to_numpy()[train], to_bins(x[test].T, edges), [settings[t] for t in trials], rounds)
        tested = table.filter(pa.array(test)).select(["symbol", "fold", "date", "ret"])
        return pa.concat_tables([tested.append_column("trial", pa.array(np.full(len(tested), t, np.int32))).append_column("up", pa.array(p)) for t, p in zip(trials, up)])

    return run


def _net_returns(rows: DataFrame, settings: list[Candidate], rounds: int, first_row: str) -> DataFrame:
    """Test rows of every (symbol, trial, fold) with position, turnover and return after costs; ``trials`` lists those of a row's symbol."""
    rows = rows.select("symbol", "trials", "fold", "date", "role", "ret", "target", *TRADING_FEATURES)
    # the rows are few for the work that they take, so by their size alone too few tasks would share it
    rows = rows.repartition(8 * rows.sparkSession.sparkContext.defaultParallelism, "symbol", "fold")
    scored = rows.groupBy("symbol", "fold").applyInArrow(_up_probability(settings, rounds), "symbol string, fold int, date date, ret double, trial int, up double")
    return ts.with_net_returns(scored.withColumn("position", ts.position_size(F.col("up"))), by=["symbol", "trial", "fold"], first_row=first_row)


def fold_sharpes(rows: DataFrame, settings: list[Candidate]) -> DataFrame:
    """Sharpe ratio of each (symbol, trial, fold) of purged walk-forward validation; the first test row is left out."""
    folds = splits.purged_walk_forward(rows, FOLDS, GAP).withColumn("fold", F.col("fold").cast("int"))
    tried = folds.withColumn("trials", F.sequence(F.lit(0), F.lit(len(settings) - 1)))
    net = _net_returns(tried, settings, TUNING_ROUNDS, "drop")
    return net.groupBy("symbol", "trial", "fold").agg(ts.sharpe("net_ret").alias("sharpe"), F.count("*").alias("test_rows"))


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    return splits.purged_holdout(trading_feature_table(spark, root), 0.8, GAP)


def walk_forward_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """Sharpe ratio after costs for each symbol and fold before the hold-out; fold 0 has the mean and all test rows."""
    rows = _split_rows(spark, root).filter("role = 'train'").drop("role")
    found = fold_sharpes(rows, [DEFAULT]).select("symbol", F.explode(F.array("fold", F.lit(0))).alias("fold"), "sharpe", "test_rows")
    return found.groupBy("symbol", "fold").agg(F.avg("sharpe").alias("sharpe"), F.sum("test_rows").alias("test_rows"))


def strategy_equity(spark: SparkSession, root: str, trials: int = 10) -> DataFrame:
    """Equity curve of each symbol's hold-out: position, return after costs, equity and drawdown by day.

    The settings with the best mean Sharpe ratio over the folds before the hold-out are fitted again.
    """
    rows, settings = _split_rows(spark, root), sample_settings(trials)
    tried = fold_sharpes(rows.filter("role = 'train'").drop("role"), settings).groupBy("symbol", "trial").agg(F.avg("sharpe").alias("sharpe"))
    best = tried.groupBy("symbol").agg(F.max_by("trial", F.struct("sharpe", -F.col("trial"))).alias("trial"))
    chosen = rows.join(best, "symbol", "left").withColumn("trials", F.array(F.coalesce("trial", F.lit(0)))).withColumn("fold", F.lit(0))
    net = _net_returns(chosen, settings, FINAL_ROUNDS, "zero")
    return ts.with_equity_drawdown(net, "net_ret").select("symbol", "date", "ret", "position", "turnover", "net_ret", "equity", "drawdown", "max_drawdown")


def trading_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Return, largest drawdown and Sharpe ratio of the strategy on each symbol's hold-out, and the return of holding it."""
    return strategy_equity(spark, root).groupBy("symbol").agg(
        F.count("*").alias("rows"), (F.max_by("equity", "date") - 1).alias("total_return"), F.min("drawdown").alias("max_drawdown"),
        ts.sharpe("net_ret").alias("sharpe"), (F.product(1 + F.col("ret")) - 1).alias("benchmark_return"))
