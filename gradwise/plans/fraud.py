"""Fraud jobs over the application table: the anomaly forest, the boosted fraud
model and what is built on it (scores, importance, attributions, reason codes,
persistence), the weighted variants and the training history.

The fraud booster is fitted once per session and tables folder and shared by
the jobs that score or explain it.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradwise.operators import boosting, explain, metrics
from gradwise.operators.boosting import BoostedModel, BoostParams, History
from gradwise.operators.isolation import Forest, fit_forest
from gradwise.operators.many_models import Candidate, Score, fit_many
from gradwise.operators.staged_metrics import pr_auc_by_series
from gradwise.operators.tuning import best_trial
from gradwise.plans.common import fraud_rows
from gradwise.session import shared_dir
from gradwise.sources.tables import APPLICATION_CATEGORIES, APPLICATION_FEATURES, APPLICATION_NUMERIC, table_version

# The booster sees the 30 application features and the forest's anomaly score.
MODEL_FEATURES = [*APPLICATION_FEATURES, "anomaly_score"]
BLOCK_THRESHOLD = 0.35
ANOMALY_THRESHOLD = 0.8

_FITTED: dict = {}


def _memo(spark: SparkSession, root: str, name: str, build):
    k = (spark.sparkContext.applicationId, root.rstrip("/"), name, table_version(spark, root, "applications"))
    if k not in _FITTED:
        _FITTED[k] = build()
    return _FITTED[k]


def role_of(month: str = "month"):
    m = F.col(month)
    return F.when(m <= 5, "train").when(m == 6, "validation").when(m == 7, "test")


def _fit_forest(rows: DataFrame) -> Forest:
    filled = rows.where(F.col("month") <= 5).select(
        "application_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in APPLICATION_NUMERIC])
    return Forest(APPLICATION_NUMERIC, fit_forest(filled, "application_id", APPLICATION_NUMERIC))


def forest(spark: SparkSession, root: str) -> Forest:
    """Isolation forest on zero-filled numeric features of training months 0..5."""
    return _memo(spark, root, "forest", lambda: _fit_forest(fraud_rows(spark, root)))


def with_anomaly(spark: SparkSession, root: str, df: DataFrame, f: Forest | None = None) -> DataFrame:
    f = forest(spark, root) if f is None else f
    return f.score_frame(df, "application_id", keep=True)


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current applications with normalised categories, the anomaly score and the role.

    The latest versions are looked up once, for the forest and for the rows that it scores."""
    def build():
        current = fraud_rows(spark, root).persist()
        fitted = _memo(spark, root, "forest", lambda: _fit_forest(current))
        rows = with_anomaly(spark, root, current, fitted).withColumn("role", role_of()).persist()
        rows.count()
        current.unpersist()
        return rows
    return _memo(spark, root, "rows", build)


FRAUD_PARAMS = BoostParams(objective="logistic", rounds=100, max_depth=4, eta=0.1)
TRIALS, PATIENCE, WARMUP = 15, 20, 5
TRIAL_SCHEMA = "trial_id int, params map<string,double>, state string, value double, n_rounds int"


def sample_trials(trials: int, seed: int) -> list[dict[str, float]]:
    """Depth 3..7, eta 0.05..0.2 on a log scale, row and feature shares 0.6..1.

    Each range is cut into as many strata as there are trials and every stratum is drawn from
    once, so few trials still cover the ranges.
    """
    rng = np.random.default_rng(seed)
    depth, eta, rows, features = (((rng.permutation(trials) + rng.random(trials)) / trials).tolist() for _ in range(4))
    return [{"max_depth": float(3 + int(5 * d)), "eta": math.exp(math.log(0.05) + e * math.log(4)), "subsample": 0.6 + 0.4 * s, "colsample_bytree": 0.6 + 0.4 * c}
            for d, e, s, c in zip(depth, eta, rows, features, strict=True)]


def study(spark: SparkSession, root: str, trials: int = TRIALS, rounds: int = FRAUD_PARAMS.rounds, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The trials and the history (trial_id, round, value) of a search for the fraud model.

    Trained on months 0 to 5 with the credit limit as weight; the value is the weighted area
    under precision and recall in month 6. A trial ends after 20 rounds without a better value.
    From the sixth round on it is pruned once its best value is below the median of those of
    the earlier trials still running. The jobs of one session share the study.
    """
    params = sample_trials(trials, seed)

    def build():
        models = [Candidate((0,), (1,), int(p["max_depth"]), p["eta"], p["subsample"], p["colsample_bytree"], seed=i) for i, p in enumerate(params)]
        history: list[tuple[int, int, float]] = []
        best: dict[int, tuple[float, int]] = {}
        pruned: set[int] = set()

        def watch(round_: int, scores: dict[int, Score]) -> set[int]:
            for m, score in scores.items():
                value = score.pr_auc()
                history.append((m, round_, value))
                if m not in best or value > best[m][0]:
                    best[m] = value, round_
            if round_ > WARMUP:
                earlier = lambda m: [best[u][0] for u in scores if u < m]
                pruned.update(m for m in scores if earlier(m) and best[m][0] < np.median(earlier(m)))
            return {m for m in scores if m in pruned or round_ - best[m][1] >= PATIENCE}

        rows = scored_rows(spark, root).withColumn("part", F.when(F.col("role") == "train", 0).when(F.col("role") == "validation", 1))
        fit_many(rows, MODEL_FEATURES, "fraud_bool", models, rounds, watch, key="application_id",
                 categorical=APPLICATION_CATEGORIES, weight="proposed_credit_limit")
        table = [(i, p, "pruned" if i in pruned else "complete", *best[i]) for i, p in enumerate(params) if i in best]
        return spark.createDataFrame(table, TRIAL_SCHEMA), spark.createDataFrame(history, "trial_id int, round int, value double")

    return _memo(spark, root, ("study", trials, rounds, seed), build)


def booster(spark: SparkSession, root: str) -> BoostedModel:
    """The exposure-weighted fraud booster with the anomaly feature: the best trial of the
    study, fitted again on months 0..5 with as many rounds as served month 6 best."""
    def build():
        best = best_trial(study(spark, root)[0]).first()
        chosen = FRAUD_PARAMS if best is None else FRAUD_PARAMS.replace(
            max_depth=int(best.params["max_depth"]), eta=best.params["eta"], subsample=best.params["subsample"],
            colsample_bytree=best.params["colsample_bytree"], rounds=best.n_rounds, seed=best.trial_id)
        train = scored_rows(spark, root).where(F.col("role") == "train")
        model = boosting.fit(train, MODEL_FEATURES, "fraud_bool", chosen, categorical=APPLICATION_CATEGORIES,
                             weight="proposed_credit_limit", key="application_id")
        model.best_iteration = chosen.rounds
        return model
    return _memo(spark, root, "booster", build)


def month7(spark: SparkSession, root: str) -> DataFrame:
    return scored_rows(spark, root).where(F.col("month") == 7)


def predict_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Month-7 applications scored by the fraud booster: margin, probability and class."""
    model = booster(spark, root)
    return model.predict(month7(spark, root)).select("application_id", "margin", "probability", "prediction")


def top_risk_applications(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest-scoring month-7 applications with their exposure."""
    scored = booster(spark, root).predict(month7(spark, root))
    return metrics.top_k(scored, "probability", "application_id", k).select(
        "rank", "application_id", "probability", "proposed_credit_limit")


def split_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split count, mean gain and mean cover per feature of the fraud booster."""
    nodes = booster(spark, root).nodes_frame(spark)
    return nodes.where(F.col("feature").isNotNull()).groupBy("feature").agg(
        F.count(F.lit(1)).alias("weight"), F.avg("gain").alias("gain"), F.avg("cover").alias("cover"))


def save_models(spark: SparkSession, root: str, path: str) -> None:
    booster(spark, root).save(spark, f"{path}/booster")
    forest(spark, root).save(spark, f"{path}/forest")


def load_models(spark: SparkSession, path: str) -> tuple[BoostedModel, Forest | None]:
    """The saved booster (required) and forest (optional)."""
    model = BoostedModel.load(spark, f"{path}/booster")
    try:
        return model, Forest.load(spark, f"{path}/forest")
    except AnalysisException as error:  # an absent forest is allowed: anomaly scores fall back to 0.5
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return model, None


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Month-7 scores of the booster and forest in memory and after a save and reload."""
    path = shared_dir(spark, "fraud_models")
    save_models(spark, root, path)
    model2, forest2 = load_models(spark, path)
    model = booster(spark, root)
    base = fraud_rows(spark, root).where(F.col("month") == 7)
    a1 = forest(spark, root).score_frame(base, "application_id", "anomaly_score")
    a2 = (forest2.score_frame(base, "application_id", "anomaly_score_reloaded") if forest2 is not None
          else base.select("application_id", F.lit(0.5).alias("anomaly_score_reloaded")))
    rows = base.join(a1, "application_id").join(a2, "application_id")
    return rows.select(
        "application_id",
        model.link(model.margin()).alias("probability"),
        model2.link(F.expr(model2.margin_sql().replace("`anomaly_score`", "`anomaly_score_reloaded`"))).alias(
            "probability_reloaded"),
        "anomaly_score", "anomaly_score_reloaded")


def isolation_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score of every current application from the forest of months 0..5, which is saved and scores as loaded."""
    path = f"{shared_dir(spark, 'anomaly_forest')}/forest"
    forest(spark, root).save(spark, path)
    return Forest.load(spark, path).score_frame(fraud_rows(spark, root), "application_id")


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent Shapley values of the booster's margin per month-7 application and feature."""
    model = booster(spark, root)
    return explain.attributions(month7(spark, root), model, "application_id")


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean |phi| and direction of each feature's effect over month-7 applications."""
    phi = shapley_values(spark, root)
    numeric = set(MODEL_FEATURES) - set(APPLICATION_CATEGORIES)
    x = F.when(F.col("feature").isin(list(numeric)), F.col("value").cast("double"))
    per = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"),
                                     F.covar_pop(x, F.col("phi")).alias("__cov"))
    direction = F.when(F.col("__cov") > 0, 1).when(F.col("__cov") < 0, -1).otherwise(0).cast("int")
    # one row per feature: a window over a few dozen rows
    w = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))
    return per.select("feature", "mean_abs_phi", direction.alias("direction"),
                      F.row_number().over(w).cast("int").alias("rank"))


def _top_reasons(spark: SparkSession, root: str, chosen: DataFrame, k: int) -> DataFrame:
    """The k features with the largest |phi| for each month-7 application in ``chosen``."""
    rows = month7(spark, root).join(chosen, "application_id", "left_semi")
    w = Window.partitionBy("application_id").orderBy(F.abs("phi").desc(), F.col("feature"))
    phi = explain.attributions(rows, booster(spark, root), "application_id")
    return phi.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k).select(
        "application_id", "position", "feature", "value", "phi")


def reason_codes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k largest |phi| features of every blocked month-7 application."""
    return _top_reasons(spark, root, predict_ensemble(spark, root).where(F.col("probability") > BLOCK_THRESHOLD), k)


def _plain_fit(spark: SparkSession, root: str, until=None) -> tuple[BoostedModel, DataFrame]:
    """The fraud model without anomaly feature and weights on months 0..5, and the rows up to month 6 by dataset.

    ``until(model, rows)`` may end the fit after any round."""
    rows = fraud_rows(spark, root).where(F.col("month") <= 6).withColumn("dataset", role_of()).persist()
    model = boosting.fit(rows.where(F.col("dataset") == "train"), APPLICATION_FEATURES, "fraud_bool", FRAUD_PARAMS,
                         categorical=APPLICATION_CATEGORIES, until=until and (lambda model: until(model, rows)))
    return model, rows


def _by_round(rows: DataFrame, model: BoostedModel, low: int, high: int) -> DataFrame:
    """Each row with its probability ``p`` after each of the rounds above ``low`` up to ``high``."""
    names = [f"tree{t}" for t in range(low, min(high, len(model.trees)))]
    # the trees are columns of their own, as inside a function over arrays Spark would not compile them
    scored = rows.select("dataset", "fraud_bool", "proposed_credit_limit", model.margin(low).alias("before"),
                         *[F.expr(model.tree_sql(t)).alias(name) for t, name in enumerate(names, low)])
    since = list(accumulate((F.col(name) for name in names), initial=F.lit(0.0)))[1:]
    margins = F.array(*[F.col("before") + total for total in since])
    scored = scored.select("dataset", "fraud_bool", "proposed_credit_limit", F.posexplode(margins).alias("at", "margin"))
    return scored.select("*", (F.col("at") + low + 1).cast("int").alias("round"), model.link(F.col("margin")).alias("p"))


def _area_by_round(scored: DataFrame) -> dict[tuple[str, int], float]:
    """Area under precision and recall by dataset and round."""
    names = ("train", "validation")
    series = scored.withColumn("series", 2 * F.col("round") + (F.col("dataset") == names[1]).cast("int"))
    return {(names[s % 2], s // 2): area for s, area in pr_auc_by_series(series, "series", "fraud_bool", "p", "proposed_credit_limit").items()}


def eval_history(spark: SparkSession, root: str, block: int = 10) -> DataFrame:
    """Logloss and weighted PR-AUC after every round on the training and validation months.

    The rounds are rated ``block`` at a time, which bounds what a job sorts."""
    model, rows = _plain_fit(spark, root)
    found = []
    for low in range(0, len(model.trees), block):
        scored = _by_round(rows, model, low, low + block)
        loss = scored.groupBy("dataset", "round").agg(F.avg(metrics.log_loss_of("fraud_bool", "p")).alias("value")).collect()
        areas = _area_by_round(scored)
        for r in loss:
            at = r["dataset"], r["round"]
            found += [(*at, "logloss", r["value"]), (*at, "aucpr", areas.get(at))]
    rows.unpersist(blocking=False)
    return spark.createDataFrame(found, "dataset string, round int, metric string, value double")


def early_stopping(spark: SparkSession, root: str, block: int = 10) -> DataFrame:
    """Ends the fit after 20 rounds without a better validation PR-AUC: best round, its value and the rounds run.

    The rounds are rated ``block`` at a time; those past the stop do not count."""
    history = History(lambda value: {"aucpr": value}, "aucpr", PATIENCE)

    def stop(model: BoostedModel, rows: DataFrame) -> bool:
        low, high = len(history.rounds), len(model.trees)
        if high - low < block and high < FRAUD_PARAMS.rounds:
            return False
        areas = _area_by_round(_by_round(rows.where(F.col("dataset") == "validation"), model, low, high))
        return any(history(r, areas.get(("validation", r))) for r in range(low + 1, high + 1))

    _plain_fit(spark, root, stop)[1].unpersist(blocking=False)
    return spark.createDataFrame([(history.best_round, history.best_value, len(history.rounds))],
                                 "best_round int, best_value double, rounds_run int")


def _months_0_6(spark: SparkSession, root: str):
    rows = fraud_rows(spark, root)
    return rows.where(F.col("month") <= 6), rows.where(F.col("month") == 7)


def cost_weighted_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Fraud classifier with rows weighted by proposed credit limit; month 7 scored."""
    train, test = _months_0_6(spark, root)
    model = boosting.fit(train, APPLICATION_FEATURES, "fraud_bool", FRAUD_PARAMS, categorical=APPLICATION_CATEGORIES,
                         weight="proposed_credit_limit")
    return test.select("application_id", model.link(model.margin()).alias("probability"))


def class_weighted_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Fraud classifier with positives weighted by negatives / positives of months 0..6."""
    train, test = _months_0_6(spark, root)
    c = train.agg(F.count_if(F.col("fraud_bool") == 1).alias("p"), F.count(F.lit(1)).alias("n")).collect()[0]
    spw = (c["n"] - c["p"]) / c["p"] if c["p"] else 1.0
    w = F.when(F.col("fraud_bool") == 1, F.lit(float(spw))).otherwise(F.lit(1.0))
    model = boosting.fit(train, APPLICATION_FEATURES, "fraud_bool", FRAUD_PARAMS, categorical=APPLICATION_CATEGORIES,
                         weight=w)
    return test.select("application_id", model.link(model.margin()).alias("probability"),
                       F.lit(float(spw)).alias("scale_pos_weight"))


def fraud_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, exposure and weighted ROC-AUC and PR-AUC of the final
    fraud model per month role. The models, the trials they were chosen from and the reason
    codes of the riskiest test application are saved to shared storage."""
    model = booster(spark, root)
    folder = shared_dir(spark, "fraud_models")
    save_models(spark, root, folder)
    study(spark, root)[0].write.parquet(f"{folder}/trials")
    top = top_risk_applications(spark, root, 1).select("application_id")
    _top_reasons(spark, root, top, 3).write.parquet(f"{folder}/reasons_of_top_risk")
    scored = model.predict(scored_rows(spark, root).where(F.col("role").isNotNull()))
    w = F.col("proposed_credit_limit").cast("double")
    summary = scored.groupBy("role").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("fraud_bool") == 1).alias("positives"),
                                         F.sum(w).alias("exposure"))
    s = scored.withColumn("__w", w)
    auc = metrics.roc_auc(s, "fraud_bool", "probability", "__w", ["role"])
    pr = metrics.pr_auc(s, "fraud_bool", "probability", "__w", ["role"])
    return summary.join(auc, "role", "left").join(pr, "role", "left").select(
        "role", "rows", "positives", "exposure", "roc_auc", "pr_auc")


def fitted_model_transform(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Assembler plus boosted classifier fitted as one pipeline on a seeded 80% of
    current applications and applied to the other 20%."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from gradwise.operators.pipeline import BoostedClassifier
    from gradwise.operators.splits import random_split

    rows = fraud_rows(spark, root)
    rows = rows.withColumn("role", random_split(rows, "application_id", 0.2, seed)).withColumn(
        "label", F.col("fraud_bool").cast("double"))
    assembler = VectorAssembler(inputCols=APPLICATION_NUMERIC, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, BoostedClassifier(rounds=10, maxDepth=4)]).fit(rows.where("role = 'train'"))
    return model.transform(rows.where("role = 'test'")).select(
        "application_id", "raw_prediction", "probability", "prediction")


def score_payloads(spark: SparkSession, payloads: DataFrame, model: BoostedModel, forest_: Forest | None) -> DataFrame:
    """Decision and anomaly flag per parsed request; features the request lacks or
    that do not convert are missing values, unseen categories count as missing."""
    from gradwise.sources.ingest import parse_payloads
    from gradwise.sources.tables import normalize_categories

    parsed, _ = parse_payloads(payloads)
    parsed = normalize_categories(parsed)
    for c, values in model.categories.items():
        parsed = parsed.withColumn(c, F.when(F.col(c).isin(values), F.col(c)))
    if forest_ is not None:
        scored = forest_.score_frame(parsed, "request_id", keep=True)
    else:
        scored = parsed.withColumn("anomaly_score", F.lit(0.5))
    p = model.link(model.margin())
    return scored.select(
        "request_id", "transaction_id", p.alias("fraud_probability"),
        F.when(p > BLOCK_THRESHOLD, "BLOCK").otherwise("APPROVE").alias("decision"),
        (F.col("anomaly_score") > ANOMALY_THRESHOLD).alias("anomaly_flag"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    from gradwise.sources.ingest import parse_payloads

    return parse_payloads(payloads)[1]


def score_transactions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Scores the payload table with the saved fraud booster and forest (loaded once)."""
    from gradwise.sources.tables import read_table

    path = shared_dir(spark, "fraud_models")
    save_models(spark, root, path)
    model, forest_ = load_models(spark, path)
    return score_payloads(spark, read_table(spark, root, "payloads"), model, forest_)


def score_transactions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Scores the payloads as a stream into an append-only decision sink.

    The saved models are loaded once when the query starts. Decisions and
    quarantined bodies go to Parquet sinks whose checkpoints record every
    committed batch, so a stopped query resumes where it left off and never
    writes a batch twice. No watermark is set: late requests are scored like
    any other. The result is the decision sink as written.
    """
    from gradwise.streaming.scoring import run_scoring_stream

    models = shared_dir(spark, "fraud_models")
    save_models(spark, root, models)
    out = shared_dir(spark, "decision_stream")
    return run_scoring_stream(spark, f"{root.rstrip('/')}/payloads.parquet", models, out)
