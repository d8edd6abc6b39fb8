"""Models fitted together against the same models fitted one by one, and the strategy built on them."""

import datetime as dt

import numpy as np
import pytest

from gradwise.functions.blocks import narrowed
from gradwise.operators import timeseries as ts
from gradwise.operators.many_models import BINS, Candidate, Score, bin_edges, descend, fit_in_memory, fit_many, histograms, step_down, to_bins, with_siblings
from gradwise.plans import fraud, strategy


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (600, 3)).astype(float)
    y = (rng.random(600) < 1 / (1 + np.exp(4 - x[:, 0] + 0.5 * x[:, 1] * (x[:, 2] > 4)))).astype(float)
    x[rng.random((600, 3)) < 0.1] = np.nan
    return x, y, np.arange(600) % 3


def test_models_of_one_pass_equal_single_models(spark, rows):
    x, y, part = rows
    table = [(i, int(p), float(t), *(None if np.isnan(v) else float(v) for v in r)) for i, (r, t, p) in enumerate(zip(x, y, part))]
    table += [(1000, None, 1.0, 1.0, 1.0, 1.0), (1001, 0, None, 1.0, 1.0, 1.0)]  # neither may count
    df = spark.createDataFrame(table, "id long, part int, y double, a double, b double, c double").repartition(3)
    models = [Candidate((1, 2), (0,), depth=3, eta=0.3), Candidate((0, 2), (1,), depth=2, eta=0.1), Candidate((0, 1), (2,), depth=1)]
    seen = {0: {}, 1: {}, 2: {}}

    def watch(round_, scores):
        for m, s in scores.items():
            seen[m][round_] = s
        return {2} if round_ == 2 else set()

    fit_many(df, ["a", "b", "c"], "y", models, 12, watch, key="id")
    assert [list(seen[m]) for m in seen] == [list(range(1, 13)), list(range(1, 13)), [1, 2]]
    edges = bin_edges(np.nan_to_num(x, nan=0.0))
    bins = to_bins(x.T, edges)
    for m, c in enumerate(models[:2]):
        train, test = np.isin(part, c.train), np.isin(part, c.test)
        for n in (1, 12):  # the margins are written once in between
            p = fit_in_memory(bins[train], y[train], bins[test], [c], n)[0]
            loss = -np.mean(y[test] * np.log(p) + (1 - y[test]) * np.log(1 - p))
            assert seen[m][n].log_loss == pytest.approx(loss, abs=1e-9)
            assert seen[m][n].accuracy == pytest.approx(np.mean((p > 0.5) == (y[test] > 0)))


def test_models_of_a_series_grow_together_as_they_would_alone(rows):
    x, y, part = rows
    bins = to_bins(x.T, bin_edges(np.nan_to_num(x, nan=0.0)))
    train, test = part > 0, part == 0
    models = [Candidate((), (), depth=2, eta=0.3), Candidate((), (), 4, 0.1, 0.7, 0.7, reg_lambda=5.0, seed=3), Candidate((), (), 3, subsample=0.5, min_child_weight=4.0, seed=8)]
    together = fit_in_memory(bins[train], y[train], bins[test], models, 9)
    alone = [fit_in_memory(bins[train], y[train], bins[test], [c], 9)[0] for c in models]
    assert (together == np.stack(alone)).all()
    assert len({p.tobytes() for p in together}) == 3


def test_rows_take_the_same_way_by_columns_as_one_by_one():
    rng = np.random.default_rng(3)
    bins, node = rng.integers(0, BINS, (5, 4000)).astype(np.uint8), np.zeros(4000, np.int64)
    levels = [(rng.integers(0, 5, 2**d), rng.integers(1, BINS + 1, 2**d), rng.random(2**d) < 0.5) for d in range(9)]
    for depth, level in enumerate(levels, 1):
        node = step_down(bins, node, level)
        found = descend(bins, levels[:depth])
        assert (found == node).all() and found.itemsize == (1 if depth < 9 else 2)


def test_blocks_hold_numbers_in_few_bytes_but_exactly():
    for x, size in (([0.0, 1.0], 1), ([200.0, 2000.0], 2), ([0.5, -3.0], 4), ([0.1], 8), ([1.0, float("nan")], 8)):
        small = narrowed(np.array(x))
        assert small.itemsize == size and np.array_equal(small.astype(float), x, equal_nan=True)


def test_one_child_of_each_split_gives_both():
    rng = np.random.default_rng(2)
    bins, node, g, h = rng.integers(0, BINS, (3, 500)), rng.integers(0, 8, 500), rng.normal(size=500), rng.random(500)
    side = np.array([1, 0, 0, 1])
    own = node % 2 == side[node // 2]
    parents, small = histograms(bins, node // 2, g, h, 4), histograms(bins[:, own], node[own] // 2, g[own], h[own], 4)
    both, direct = with_siblings(small, parents, side), histograms(bins, node, g, h, 8)
    assert both == pytest.approx(direct, abs=1e-12)
    assert (both[:, direct[1] == 0] == 0).all()  # no traces of rows that are not there


def test_area_starts_at_precision_one():
    score = Score(0, 0, np.array([2.0, 1.0]), np.array([1.0, 1.0]))  # the highest scores: one hit, one miss
    assert score.pr_auc() == pytest.approx(1 / 3 * (1 + 0.5) / 2 + 2 / 3 * (0.5 + 0.6) / 2)
    assert score.best_profit(100, 5) == 300 - 5 * 5


def test_categories_of_folds_do_not_learn_test_labels(spark):
    rows = [(i, i % 2, float(i % 3 == 0), "abc"[i % 3] if i % 5 else "d") for i in range(200)]

    def scores(label):
        seen = {}
        frame = spark.createDataFrame([(i, p, label(p, y), c) for i, p, y, c in rows], "id long, part int, y double, c string")
        fit_many(frame, ["c"], "y", [Candidate((0,), (1,), 2), Candidate((1,), (0,), 2)], 2, lambda r, s: seen.update(s) or set(), key="id", categorical=["c"])
        return seen[0].positives + seen[0].negatives  # margins of part 1 under the model of part 0

    assert (scores(lambda p, y: y) == scores(lambda p, y: 1 - y if p else y)).all()


def test_positive_weight_equals_repeated_positives(spark, rows):
    x, y, part = rows
    seen = {}
    for name, weights, c in (("weighted", 1.0, Candidate((1, 2), (0,), 2, 0.5, positive_weight=3.0)), ("repeated", 3.0, Candidate((1, 2), (0,), 2, 0.5))):
        table = [(i, int(p), float(t), weights if t and p else 1.0, float(np.nan_to_num(r[0]))) for i, (r, t, p) in enumerate(zip(x, y, part))]
        frame = spark.createDataFrame(table, "id long, part int, y double, w double, a double")
        fit_many(frame, ["a"], "y", [c], 12, lambda r, s, name=name: seen.update({name: s[0]}) or set(), key="id", weight="w")
    assert seen["weighted"].log_loss == pytest.approx(seen["repeated"].log_loss, rel=0.02)  # they start from other means


def test_trials_cover_their_ranges():
    trials = fraud.sample_trials(15, 42)
    assert {t["max_depth"] for t in trials} == {3.0, 4.0, 5.0, 6.0, 7.0}
    assert all(0.05 <= t["eta"] <= 0.2 and 0.6 <= t["subsample"] <= 1 and 0.6 <= t["colsample_bytree"] <= 1 for t in trials)


def test_net_returns_by_hand(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([("A", d, p, r) for d, p, r in zip(days, (0.0, 1.0, 0.5), (0.01, 0.02, -0.01))], "symbol string, date date, position double, ret double")
    out = ts.with_equity_drawdown(ts.with_net_returns(df, cost=0.001), "net_ret").orderBy("date").collect()
    assert [r.net_ret for r in out] == pytest.approx([0.0, -0.001, -0.0105])
    assert out[-1].equity == pytest.approx(0.999 * 0.9895)
    assert out[-1].max_drawdown == pytest.approx(0.999 * 0.9895 - 1)


def test_strategy_by_symbol_and_fold(spark, tiny):
    found = {(r.symbol, r.fold): r for r in strategy.walk_forward_sharpe(spark, tiny).collect()}
    for symbol in {s for s, _ in found}:
        folds = [found[symbol, f] for f in range(1, 5)]
        assert found[symbol, 0].sharpe == pytest.approx(np.mean([r.sharpe for r in folds]))
        assert found[symbol, 0].test_rows == sum(r.test_rows for r in folds)
    curve = strategy.strategy_equity(spark, tiny, trials=2).collect()
    assert curve and all(0 <= r.position <= 1 and -1 <= r.drawdown <= 0 for r in curve)
