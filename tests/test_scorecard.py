"""Scorecard regression against Newton's method, and champion-challenger against SQL."""

import os

import numpy as np
import pytest

from gradwise.operators import binning
from gradwise.plans import credit
from gradwise.plans.common import credit_rows
from oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_champion_challenger(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(credit.champion_challenger(spark, root), root, credit.CHAMPION_CHALLENGER_SQL, digits=9)


def test_scorecard_matches_newton(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["term"]: r["coefficient"] for r in credit.scorecard_logistic(spark, root).collect()}
    rows, _ = credit_rows(spark, root)
    kept = [t for t in got if t != "intercept"]
    edges = binning.quantile_edges(rows, credit.BINNED_FEATURES, 10)
    woe = binning.woe_maps(binning.woe_table(rows, credit.BINNED_FEATURES, "default_flag", edges=edges))
    pdf = rows.select("default_flag", *[binning.woe_value(c, edges[c], woe[c]).alias(c) for c in kept]).toPandas()
    X = np.column_stack([pdf[kept].to_numpy(float), np.ones(len(pdf))])
    y = pdf["default_flag"].to_numpy(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    beta = np.zeros(X.shape[1])
    reg = np.ones(X.shape[1])
    reg[-1] = 0.0  # the intercept is not penalised
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + reg * beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + np.diag(reg)
        beta -= np.linalg.solve(hess, grad)
    want = dict(zip(kept + ["intercept"], beta))
    for t, v in want.items():
        assert got[t] == pytest.approx(v, abs=1e-4)
