"""The history of a fit agrees with the fit that stops on it."""

import os

import pytest

from gradwise.plans import fraud


def test_history_and_early_stopping_agree(spark, data_dir, monkeypatch):
    monkeypatch.setattr(fraud, "FRAUD_PARAMS", fraud.FRAUD_PARAMS.replace(rounds=7, max_depth=2))
    monkeypatch.setattr(fraud, "PATIENCE", 2)
    root = os.path.join(data_dir, "sf0.001")
    history = {(r.dataset, r.metric, r["round"]): r.value for r in fraud.eval_history(spark, root, block=3).collect()}
    losses = [history["train", "logloss", i] for i in range(1, 8)]
    assert all(b <= a for a, b in zip(losses, losses[1:]))
    values = [history.get(("validation", "aucpr", i)) for i in range(1, 8)]
    best, run = 1, 1
    for i, v in enumerate(values, 1):
        run = i
        best = i if v > values[best - 1] else best
        if i - best >= 2:
            break
    got = fraud.early_stopping(spark, root).first()
    assert (got.best_round, got.rounds_run) == (best, run) and got.best_value == pytest.approx(values[best - 1])
