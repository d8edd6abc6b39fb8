"""Model selection jobs: a parameter search for the fraud model with what a study tells about
it, cross-validation of the response model and a parameter grid for the default model.

All trials and folds of a job are fitted together, one pass over the rows for each tree level.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradwise.operators import splits, tuning
from gradwise.operators.many_models import Candidate, Score, fit_many
from gradwise.plans import fraud
from gradwise.plans.common import credit_rows
from gradwise.plans.credit_models import CLASSIFIER_FEATURES
from gradwise.plans.marketing import CONTACT_CATEGORIES, CONTACT_NUMERIC, labelled_contacts

def parameter_search(spark: SparkSession, root: str) -> DataFrame:
    """Every trial of the fraud study with its parameters, best value and the round that gave it."""
    return fraud.study(spark, root)[0]


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """The trial of the fraud study with the highest value, ties to the lowest trial_id."""
    return tuning.best_trial(fraud.study(spark, root)[0])


def median_pruning(spark: SparkSession, root: str) -> DataFrame:
    """For each trial of the fraud study, the round at which the median of earlier trials stopped it."""
    return tuning.median_pruning(fraud.study(spark, root)[1])


def parameter_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of the fraud study's variance in value that each parameter explains."""
    return tuning.parameter_importance(fraud.study(spark, root)[0])


def cross_validate(spark: SparkSession, root: str, folds: int = 3, rounds: int = 200, patience: int = 10) -> DataFrame:
    """Mean and spread over the folds of the response model's test log loss after each round.

    Stops after ``patience`` rounds without a better mean; the round with the least mean is marked.
    """
    rows = labelled_contacts(spark, root).filter("dataset = 'train'").withColumn("part", splits.kfold_assign("contact_id", folds))
    models = [Candidate(tuple(p for p in range(folds) if p != f), (f,)) for f in range(folds)]
    history: list[tuple[int, float, float]] = []

    def watch(round_: int, scores: dict[int, Score]) -> set[int]:
        losses = [s.log_loss for s in scores.values()]
        history.append((round_, float(np.mean(losses)), float(np.std(losses))))
        return set(scores) if round_ - min(history, key=lambda h: h[1])[0] >= patience else set()

    fit_many(rows, [*CONTACT_CATEGORIES, *CONTACT_NUMERIC], "label", models, rounds, watch, key="contact_id", categorical=CONTACT_CATEGORIES)
    least = min(history, key=lambda h: h[1])[0] if history else None
    return spark.createDataFrame([(*h, h[0] == least) for h in history], "round int, test_mean double, test_std double, best boolean")


def grid_search(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Mean accuracy over the folds for every combination of depth, eta, rounds and row share, ranked.

    Models that differ only in their number of rounds are one model, read at both rounds.
    """
    lengths = (100, 200)
    settings = list(itertools.product((3, 5, 7), (0.01, 0.1), (0.8, 1.0)))
    models = [Candidate(tuple(p for p in range(folds) if p != f), (f,), depth, eta, share) for depth, eta, share in settings for f in range(folds)]
    reached: dict[tuple[int, int], list[float]] = {}

    def watch(round_: int, scores: dict[int, Score]) -> set[int]:
        if round_ in lengths:
            for m, score in scores.items():
                reached.setdefault((m // folds, round_), []).append(score.accuracy)
        return set()

    rows = credit_rows(spark, root)[0].withColumn("part", splits.kfold_assign("customer_id", folds))
    fit_many(rows, CLASSIFIER_FEATURES, "default_flag", models, max(lengths), watch, key="customer_id")
    grid = itertools.product((3, 5, 7), (0.01, 0.1), lengths, (0.8, 1.0))
    table = [(i, depth, eta, n, share, float(np.mean(reached[settings.index((depth, eta, share)), n]))) for i, (depth, eta, n, share) in enumerate(grid) if reached]
    out = spark.createDataFrame(table, "trial_id int, max_depth int, eta double, rounds int, subsample double, accuracy double")
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("accuracy"), "trial_id")).cast("int"))  # 24 rows
