"""Boosted credit models: regression of utilization, default classifiers (plain,
subsampled, monotone), the asymmetric-loss comparison and response curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.operators import boosting, explain
from gradwise.operators.boosting import BoostParams
from gradwise.plans.common import credit_rows
from gradwise.sources.tables import latest_bureau, read_table

REGRESSOR_FEATURES = ["income", "debt_ratio", "months_on_book", "paid_installments"]
CLASSIFIER_FEATURES = ["income", "debt_ratio", "months_on_book", "paid_installments", "utilization"]
MONOTONE_FEATURES = [*CLASSIFIER_FEATURES, "cibil_score"]


def regression_rows(spark: SparkSession, root: str) -> DataFrame:
    """Credit customers with raw income and debt_ratio (nulls stay missing)."""
    return read_table(spark, root, "credit_internal").select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in [*REGRESSOR_FEATURES, "utilization"]])


def boosted_regressor(spark: SparkSession, root: str, objective: str = "squared", rounds: int = 20,
                      max_depth: int = 3):
    rows = regression_rows(spark, root)
    params = BoostParams(objective=objective, rounds=rounds, max_depth=max_depth, eta=0.3)
    return rows, boosting.fit(rows, REGRESSOR_FEATURES, "utilization", params)


def fit_boosted_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Second-order boosted regression trees (squared error) predicting utilization."""
    rows, model = boosted_regressor(spark, root)
    return rows.select("customer_id", model.margin().alias("prediction"))


def fit_boosted_classifier(spark: SparkSession, root: str, rounds: int = 30, max_depth: int = 3) -> DataFrame:
    """Logistic boosted trees for the default probability."""
    rows, _ = credit_rows(spark, root)
    params = BoostParams(objective="logistic", rounds=rounds, max_depth=max_depth, eta=0.3)
    model = boosting.fit(rows, CLASSIFIER_FEATURES, "default_flag", params)
    return rows.select("customer_id", F.expr(f"1 / (1 + exp(-{model.margin_sql()}))").alias("probability"))


def subsampled_boosting(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Default classifier with a fresh seeded 80% row and feature sample per tree."""
    rows, _ = credit_rows(spark, root)
    params = BoostParams(objective="logistic", rounds=50, max_depth=3, eta=0.1, subsample=0.8,
                         colsample_bytree=0.8, seed=seed)
    model = boosting.fit(rows, CLASSIFIER_FEATURES, "default_flag", params, key="customer_id")
    return rows.select("customer_id", model.link(model.margin()).alias("probability"))


def monotone_rows(spark: SparkSession, root: str) -> DataFrame:
    """Credit customers with the cibil score of their latest bureau pull (null if none)."""
    rows, _ = credit_rows(spark, root)
    bureau = latest_bureau(read_table(spark, root, "credit_bureau")).select(
        "customer_id", F.col("cibil_score").cast("double").alias("cibil_score"))
    return rows.join(bureau, "customer_id", "left")


def monotone_model(spark: SparkSession, root: str, constrained: bool = True, rows: DataFrame | None = None, bins=None):
    rows = monotone_rows(spark, root) if rows is None else rows
    mono = boosting.monotone_by_name(MONOTONE_FEATURES) if constrained else {}
    params = BoostParams(objective="logistic", rounds=50, max_depth=3, eta=0.1, monotone=mono)
    return rows, boosting.fit(rows, MONOTONE_FEATURES, "default_flag", params, bins=bins)


def monotone_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Default classifier monotone in cibil_score, income (falling) and debt_ratio, utilization (rising)."""
    rows, model = monotone_model(spark, root)
    return rows.select("customer_id", model.link(model.margin()).alias("probability"))


def asymmetric_regression_loss(spark: SparkSession, root: str, penalty: float = 10.0) -> DataFrame:
    """Squared and asymmetric losses of utilization models trained without and with
    the tenfold under-prediction penalty."""
    rows, plain = boosted_regressor(spark, root, "squared")
    _, asym = boosted_regressor(spark, root, "asymmetric")
    scored = rows.select(
        "utilization", plain.margin().alias("squared"), asym.margin().alias("asymmetric"))
    items = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pred")) for m in ("squared", "asymmetric")])
    long = scored.select("utilization", F.explode(items).alias("s")).select("utilization", "s.*")
    r = F.col("utilization") - F.col("pred")
    half = F.lit(0.5) * r * r
    return long.groupBy("model").agg(
        F.avg(half).alias("mse_half"),
        F.avg(F.when(r > 0, F.lit(penalty) * half).otherwise(half)).alias("asym_loss"),
        F.avg((r > 0).cast("double")).alias("under_share"))


def response_curve(spark: SparkSession, root: str, points: int = 50, lo: float = 300.0, hi: float = 900.0) -> DataFrame:
    """Mean probability of the constrained and unconstrained monotone models with
    cibil_score set to each of 50 even grid values, and the count of rises."""
    rows = monotone_rows(spark, root).persist()
    bins = boosting.fit_bins(rows.where(F.col("default_flag").isNotNull()), MONOTONE_FEATURES, [])
    models = [monotone_model(spark, root, constrained, rows, bins)[1] for constrained in (True, False)]
    grid = [lo + i * (hi - lo) / (points - 1) for i in range(points)]
    curves = explain.mean_along(rows, models, "cibil_score", grid)
    rows.unpersist(blocking=False)
    table = []
    for name, means in zip(("constrained", "unconstrained"), curves):
        breaks = sum(b > a for a, b in zip(means, means[1:]))
        table += [(name, value, mean, breaks) for value, mean in zip(grid, means)]
    return spark.createDataFrame(table, "model string, value double, mean_probability double, breaks int")
