"""Marketing campaign jobs over the contact list: labels, splits and the
evaluation of a propensity score on the test contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.functions.columns import norm_lower
from gradwise.operators import binning, boosting, explain, metrics, prepare, splits
from gradwise.operators.boosting import BoostedModel, BoostParams, History
from gradwise.operators.many_models import Candidate, Score, fit_many
from gradwise.plans.common import TEST_CONTACTS_SQL, test_contacts
from gradwise.session import shared_dir
from gradwise.sources.tables import distinct_contacts, read_table, response_label, table_version


def _gains(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cumulative_gains(test_contacts(spark, root), "label", "score", "contact_id")


def cumulative_gains(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative gains of the prior propensity score on the test contacts."""
    return _gains(spark, root).select("contact_id", "rank", "population_pct", "gain_pct")


def gain_at_budget(spark: SparkSession, root: str, pct: float = 30.0) -> DataFrame:
    """Share of responders reached when calling ``pct`` % of test contacts by score."""
    return metrics.gain_at_budget(_gains(spark, root), pct)


def decile_lift(spark: SparkSession, root: str) -> DataFrame:
    """Responders, capture and lift over random per score decile."""
    return metrics.decile_lift(_gains(spark, root), "label")


def confusion_matrix(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    return metrics.confusion_matrix(test_contacts(spark, root), "label", "score", t)


def accuracy_recall(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    df = test_contacts(spark, root)
    return metrics.accuracy_recall(df, "label", prepare.binarize("score", t))


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return metrics.log_loss(test_contacts(spark, root), "label", "score")


def campaign_profit(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    return metrics.campaign_profit(test_contacts(spark, root), "label", "score", t)


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.profit_by_threshold(test_contacts(spark, root), "label", "score", metrics.even_grid())


def map_response_label(spark: SparkSession, root: str) -> DataFrame:
    """yes/no response mapped to 1/0, anything else null."""
    c = distinct_contacts(read_table(spark, root, "contacts"))
    return c.select("contact_id", prepare.map_label("y", {"yes": 1, "no": 0}).alias("label"))


def random_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    c = distinct_contacts(read_table(spark, root, "contacts"))
    return c.select("contact_id", splits.random_split(c, "contact_id", test, seed).alias("role"))


def kfold_assign(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    c = distinct_contacts(read_table(spark, root, "contacts")).where(norm_lower("dataset") == "train")
    return c.select("contact_id", splits.kfold_assign("contact_id", k, seed).alias("fold"))


CUMULATIVE_GAINS_SQL = "WITH " + TEST_CONTACTS_SQL + """,
r AS (SELECT contact_id, label,
             row_number() OVER (ORDER BY score DESC, contact_id) AS rank,
             sum(label) OVER (ORDER BY score DESC, contact_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
             count(*) OVER () AS n, sum(label) OVER () AS p
      FROM test_contacts)
SELECT contact_id, rank, 100.0 * rank / n AS population_pct, 100.0 * cp / p AS gain_pct FROM r"""

GAIN_AT_BUDGET_SQL = "WITH g AS (" + CUMULATIVE_GAINS_SQL + """)
SELECT 30.0::DOUBLE AS pct, rank, gain_pct FROM g WHERE population_pct >= 30 ORDER BY rank LIMIT 1"""

DECILE_LIFT_SQL = "WITH " + TEST_CONTACTS_SQL + """,
r AS (SELECT label, row_number() OVER (ORDER BY score DESC, contact_id) AS rank,
             count(*) OVER () AS n, sum(label) OVER () AS p FROM test_contacts)
SELECT ceil(10.0 * rank / n)::INTEGER AS decile, count(*) AS rows, sum(label)::BIGINT AS positives,
       100.0 * sum(label) / any_value(p) AS capture_pct,
       (sum(label) / count(*)) / (any_value(p) / any_value(n)) AS lift
FROM r GROUP BY 1"""

CONFUSION_MATRIX_SQL = "WITH " + TEST_CONTACTS_SQL + """
SELECT 0.5::DOUBLE AS t, count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
       count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp
FROM test_contacts"""

ACCURACY_RECALL_SQL = "WITH " + TEST_CONTACTS_SQL + """
SELECT avg(CASE WHEN (score > 0.5)::INTEGER = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN (count(*) FILTER (WHERE score > 0.5 AND label = 1)) / (count(*) FILTER (WHERE label = 1)) END AS recall
FROM test_contacts"""

LOG_LOSS_SQL = "WITH " + TEST_CONTACTS_SQL + """
SELECT count(*) AS rows,
       avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM test_contacts"""

CAMPAIGN_PROFIT_SQL = "WITH " + TEST_CONTACTS_SQL + """
SELECT 0.5::DOUBLE AS t, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
       (100 * count(*) FILTER (WHERE score > 0.5 AND label = 1) - 5 * count(*) FILTER (WHERE score > 0.5))::DOUBLE AS profit
FROM test_contacts"""

BEST_THRESHOLD_SQL = "WITH " + TEST_CONTACTS_SQL + """,
grid AS (SELECT 0.05 + i * 0.45 / 19 AS t FROM range(20) r(i)),
p AS (SELECT t, (100 * count(*) FILTER (WHERE score > t AND label = 1) - 5 * count(*) FILTER (WHERE score > t))::DOUBLE AS profit
      FROM grid, test_contacts GROUP BY t)
SELECT t, profit, t = (SELECT t FROM p ORDER BY profit DESC, t LIMIT 1) AS best FROM p"""

MAP_RESPONSE_LABEL_SQL = """
SELECT DISTINCT contact_id, CASE lower(trim(y)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END::INTEGER AS label FROM contacts"""


# Category columns of the contact list (compared trimmed and lower-cased) and its numeric features;
# duration is known only after the call, so it is never a feature.
CONTACT_CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month",
                      "poutcome"]
CONTACT_NUMERIC = ["age", "balance", "day", "campaign", "pdays", "previous", "prior_score"]
_MODELS: dict = {}


def labelled_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts once, categories trimmed and lower-cased, label 1/0 (other labels dropped)."""
    c = distinct_contacts(read_table(spark, root, "contacts"))
    c = c.select("contact_id", norm_lower("dataset").alias("dataset"), response_label().alias("label"),
                 *[norm_lower(x).alias(x) for x in CONTACT_CATEGORIES],
                 *[F.col(x).cast("double").alias(x) for x in CONTACT_NUMERIC])
    return c.where(F.col("label").isNotNull())


FACTORS = tuple(range(1, 11))  # weights of a positive that are tried
RESPONSE_PARAMS = BoostParams(objective="logistic", rounds=30, max_depth=3, eta=0.1)
RESPONSE_FEATURES = [*CONTACT_CATEGORIES, *CONTACT_NUMERIC]


def response_model(spark: SparkSession, root: str, seed: int = 42) -> tuple[BoostedModel, float, DataFrame]:
    """Class-weighted response booster, the threshold for calls, and profit by threshold.

    Ten models that weight positives 1 to 10 times are fitted together. The weight whose calls
    bring the highest profit on the validation part of training is fitted again with full bins;
    its threshold is the most profitable one there.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), seed, table_version(spark, root, "contacts"))
    if key in _MODELS:
        return _MODELS[key]
    rows = labelled_contacts(spark, root).where(F.col("dataset") == "train")
    rows = rows.withColumn("part", F.when(splits.random_split(rows, "contact_id", 0.2, seed) == "train", 0).otherwise(1)).persist()
    rounds, profit = RESPONSE_PARAMS.rounds, {}

    def watch(round_: int, scores: dict[int, Score]) -> set[int]:
        if round_ == rounds:
            profit.update({m: score.best_profit(100.0, 5.0) for m, score in scores.items()})
        return set()

    models = [Candidate((0,), (1,), RESPONSE_PARAMS.max_depth, RESPONSE_PARAMS.eta, positive_weight=float(f)) for f in FACTORS]
    fit_many(rows, RESPONSE_FEATURES, "label", models, rounds, watch, key="contact_id", categorical=CONTACT_CATEGORIES)
    factor = FACTORS[max(profit, key=lambda m: (profit[m], -m))] if profit else 1
    weight = F.when(F.col("label") == 1, F.lit(float(factor))).otherwise(F.lit(1.0))
    model = boosting.fit(rows.where("part = 0"), RESPONSE_FEATURES, "label", RESPONSE_PARAMS, categorical=CONTACT_CATEGORIES, weight=weight)
    table = metrics.profit_by_threshold(model.predict(rows.where("part = 1")), "label", "probability", metrics.even_grid())
    table = spark.createDataFrame(table.collect(), table.schema)  # one row per threshold
    rows.unpersist(blocking=False)
    _MODELS[key] = model, table.where("best").first()["t"], table
    return _MODELS[key]


def marketing_call_list(spark: SparkSession, root: str) -> DataFrame:
    """Test contacts with the response probability and whether to call them.

    Profit by threshold, the cumulative gains of the test contacts and the drivers of their
    segments are saved to shared storage beside the list."""
    model, threshold, profit = response_model(spark, root)
    scored = model.predict(labelled_contacts(spark, root).where(F.col("dataset") == "test"))
    calls = scored.select("contact_id", "probability", (F.col("probability") > threshold).alias("call"))
    folder = shared_dir(spark, "marketing")
    gains = metrics.cumulative_gains(scored.select("contact_id", "label", "probability"), "label", "probability", "contact_id")
    tables = {"profit_by_threshold": profit, "segment_drivers": segment_drivers(spark, root), "calls": calls,
              "cumulative_gains": gains.select("contact_id", "rank", "population_pct", "gain_pct")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/calls")


def stop_on_profit(spark: SparkSession, root: str, seed: int = 42, patience: int = 10) -> DataFrame:
    """Trains the response model until campaign profit stops growing: what every trained round brought.

    Profit is measured after each round on a fifth of the training contacts, split by label, at
    the best of twenty thresholds. Ten rounds without a better one end the fit."""
    rows = labelled_contacts(spark, root).where(F.col("dataset") == "train")
    rows = splits.stratified_split(rows, "contact_id", "label", 0.2, seed).persist()
    grid = metrics.even_grid()

    def measure(scored: DataFrame) -> dict:
        train, called, hit = F.col("role") == "train", [F.col("probability") > t for t in grid], F.col("label") == 1
        profits = [F.count_if(~train & c & hit) * 100 - F.count_if(~train & c) * 5 for c in called]
        row = scored.agg(F.avg(F.when(train, metrics.log_loss_of("label", "probability"))).alias("loss"), F.array(*profits).alias("profits")).first()
        return {"train_logloss": row.loss, "profit": float(max(row.profits)), "threshold": grid[row.profits.index(max(row.profits))]}

    history = History(measure, "profit", patience)
    boosting.fit(rows.where("role = 'train'"), RESPONSE_FEATURES, "label", RESPONSE_PARAMS.replace(rounds=100),
                 categorical=CONTACT_CATEGORIES, watched=rows, after_round=history)
    rows.unpersist(blocking=False)
    table = [(i, v["train_logloss"], v["profit"], v["threshold"], i == history.best_round) for i, v in enumerate(history.rounds, 1)]
    return spark.createDataFrame(table, "round int, train_logloss double, profit double, threshold double, best boolean")


def segment_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Mean attribution of the response model per category value or numeric decile
    over the test contacts."""
    model, _, _ = response_model(spark, root)
    test = labelled_contacts(spark, root).where(F.col("dataset") == "test").select("contact_id", *model.features)
    edges = binning.quantile_edges(test, CONTACT_NUMERIC, 10)
    phi = explain.attributions(test, model, "contact_id")
    segment = F.lit(None).cast("string")
    for c in CONTACT_NUMERIC:
        segment = F.when(F.col("feature") == c, binning.bin_of("value", edges[c]).cast("string")).otherwise(segment)
    segment = F.when(F.col("feature").isin(CONTACT_CATEGORIES), F.col("value")).otherwise(segment)
    return phi.withColumn("segment", F.coalesce(segment, F.lit("missing"))).groupBy("feature", "segment").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("phi").alias("mean_phi"))
