"""Invariants of the histogram booster on small fits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwise.functions.columns import count_below_search, count_below_sql
from gradwise.operators import boosting
from gradwise.operators.boosting import BoostedModel, BoostParams, History
from gradwise.plans import credit_models as cm
from gradwise.plans.common import credit_rows, fraud_rows
from gradwise.sources.tables import APPLICATION_CATEGORIES, APPLICATION_FEATURES


def test_binary_search_bins_match_case_tree(spark):
    edges = sorted(np.random.default_rng(3).normal(size=300).round(2).tolist())
    df = spark.range(2000).select((F.rand(7) * 8 - 4).alias("x")).union(spark.createDataFrame([(None,)], "x double"))
    got = df.select(count_below_search(F.col("x"), edges).alias("a"),
                    F.expr(count_below_sql("x", edges)).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)


def test_regressor_beats_the_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows, model = cm.boosted_regressor(spark, root, rounds=5)
    pdf = rows.select("utilization", model.margin().alias("p")).toPandas()
    y = pdf["utilization"].to_numpy()
    assert ((y - pdf["p"]) ** 2).mean() < ((y - y.mean()) ** 2).mean()


def test_weight_two_equals_duplicated_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows, _ = credit_rows(spark, root)
    p = BoostParams(objective="logistic", rounds=3, max_depth=2, min_child_weight=0.0)
    bins = boosting.fit_bins(rows, cm.CLASSIFIER_FEATURES, [], 256)
    a = boosting.fit(rows, cm.CLASSIFIER_FEATURES, "default_flag", p, weight=F.lit(2.0), bins=bins)
    b = boosting.fit(rows.unionByName(rows), cm.CLASSIFIER_FEATURES, "default_flag", p, bins=bins)
    ma = rows.select(a.margin().alias("m")).toPandas()["m"]
    mb = rows.select(b.margin().alias("m")).toPandas()["m"]
    assert np.allclose(ma, mb, atol=1e-9)


def test_a_users_metric_ends_the_fit(spark):
    rows = spark.createDataFrame([(i, float(i % 10), float(i % 10 > 6), "ab"[i % 2]) for i in range(200)], "id long, x double, y double, part string")
    gain = [0.1, 0.5, 0.2, 0.5, None, 0.4, 0.9]  # made up for the test: nothing better for three rounds after the second
    seen = []

    def measure(scored):
        seen.append({r.id: (r.part, r.margin) for r in scored.collect()})
        return {"gain": gain[len(seen) - 1]}

    history = History(measure, "gain", patience=3)
    model = boosting.fit(rows.where("part = 'a'"), ["x"], "y", BoostParams(rounds=50, max_depth=2), watched=rows, after_round=history)
    assert (len(model.trees), history.best_round, history.best_value, len(history.rounds)) == (5, 2, 0.5, 5)
    for n in (1, 5):
        margins = {r.id: r.m for r in rows.select("id", model.margin(n).alias("m")).collect()}
        assert {i: m for i, (_, m) in seen[n - 1].items()} == pytest.approx(margins)


def test_monotone_constraints_hold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = cm.monotone_rows(spark, root)
    mono = boosting.monotone_by_name(cm.MONOTONE_FEATURES)
    model = boosting.fit(rows, cm.MONOTONE_FEATURES, "default_flag",
                         BoostParams(objective="logistic", rounds=8, max_depth=3, eta=0.3, monotone=mono))
    grid = [300.0 + 25 * i for i in range(25)]
    swept = rows.drop("cibil_score").withColumn("cibil_score", F.explode(F.array(*[F.lit(v) for v in grid])))
    pdf = swept.select("customer_id", "cibil_score", model.margin().alias("m")).toPandas()
    for _, g in pdf.groupby("customer_id"):
        m = g.sort_values("cibil_score")["m"].to_numpy()
        assert (np.diff(m) <= 1e-12).all()


def test_save_and_load_score_the_same(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    rows = fraud_rows(spark, root)
    model = boosting.fit(rows, APPLICATION_FEATURES, "fraud_bool", BoostParams(rounds=3, max_depth=3),
                         categorical=APPLICATION_CATEGORIES)
    model.save(spark, str(tmp_path / "m"))
    back = BoostedModel.load(spark, str(tmp_path / "m"))
    got = rows.select(model.margin().alias("a"), back.margin().alias("b")).toPandas()
    assert (got["a"] == got["b"]).all()
