"""Application (fraud) table jobs that need no model: balance, impurity,
stability, score curves, samples, splits and feature preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradwise.functions.columns import norm_lower, safe_div, with_single_row
from gradwise.operators import binning, metrics, prepare, splits
from gradwise.plans.common import CURRENT_APPLICATIONS_SQL, applications
from gradwise.sources.tables import APPLICATION_CATEGORIES, APPLICATION_NUMERIC, read_table

# Numeric application columns that are not features of a stability report.
PSI_EXCLUDED = ["application_id", "device_id", "month", "fraud_bool"]


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows, frauds, base rate and negatives per positive."""
    cur = applications(spark, root, "month", "fraud_bool")
    per = cur.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fraud_bool") == 1).alias("positives"))
    return per.select(
        "month", "rows", "positives", (F.col("positives") / F.col("rows")).alias("base_rate"),
        safe_div(F.col("rows") - F.col("positives"), F.col("positives")).alias("neg_pos_ratio"),
    )


def node_impurity(spark: SparkSession, root: str) -> DataFrame:
    """Fraud Gini impurity, majority class and exposure variance per device OS group."""
    cur = applications(spark, root, "device_os", "fraud_bool", "proposed_credit_limit").withColumn("device_os", norm_lower("device_os"))
    per = cur.groupBy("device_os").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("fraud_bool").cast("double")).alias("fraud_rate"),
        F.count_if(F.col("fraud_bool") == 1).alias("__pos"),
        F.avg(F.col("proposed_credit_limit").cast("double")).alias("limit_mean"),
        F.var_pop(F.col("proposed_credit_limit").cast("double")).alias("limit_variance"),
    )
    p1 = F.col("fraud_rate")
    return per.select(
        "device_os", "rows", "fraud_rate", (1 - (1 - p1) * (1 - p1) - p1 * p1).alias("gini"),
        F.when(F.col("__pos") * 2 > F.col("rows"), 1).otherwise(0).alias("majority"),
        "limit_mean", "limit_variance",
    )


def psi_features(df: DataFrame) -> list[str]:
    return [n for n, _, _ in prepare.select_by_type(df, "numeric", PSI_EXCLUDED)]


def population_stability(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each numeric application feature between months 0..5 and month 7."""
    cur = applications(spark, root)
    cols = psi_features(cur)
    return binning.population_stability(cur.where(F.col("month") <= 5), cur.where(F.col("month") == 7), cols, 10)


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return applications(spark, root, "month", "credit_risk_score", "fraud_bool", "proposed_credit_limit").select(
        "month", F.col("credit_risk_score").alias("score"), "fraud_bool",
        F.col("proposed_credit_limit").cast("double").alias("w"))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the credit risk score against fraud per distinct score."""
    return metrics.roc_curve(_scores(spark, root), "fraud_bool", "score")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Plain and exposure-weighted ROC-AUC per month, and over all rows as month -1."""
    s = _scores(spark, root)
    both = s.unionByName(s.withColumn("month", F.lit(-1)))
    plain = metrics.roc_auc(both, "fraud_bool", "score", None, ["month"])
    weighted = metrics.roc_auc(both, "fraud_bool", "score", "w", ["month"]).withColumnRenamed("roc_auc", "weighted_roc_auc")
    return plain.join(weighted, "month").select(F.col("month").cast("int"), "roc_auc", "weighted_roc_auc")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exposure-weighted precision and recall per distinct credit risk score."""
    return metrics.pr_curve(_scores(spark, root), "fraud_bool", "score", "w")


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid PR-AUC of the credit risk score, plain and exposure-weighted."""
    s = _scores(spark, root)
    plain = metrics.pr_auc(s, "fraud_bool", "score")
    weighted = metrics.pr_auc(s, "fraud_bool", "score", "w").withColumnRenamed("pr_auc", "weighted_pr_auc")
    return with_single_row(plain, weighted)


def sample_fraction(spark: SparkSession, root: str, frac: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded 25% sample of current applications, the same under any partitioning."""
    cur = applications(spark, root, "month", "fraud_bool")
    return splits.sample_fraction(cur, "application_id", frac, seed).select("application_id", "month", "fraud_bool")


def out_of_time_split(spark: SparkSession, root: str, train_end: int = 5, validation: int = 6, test: int = 7) -> DataFrame:
    """Rows and frauds per out-of-time role (train, validation, test)."""
    cur = applications(spark, root, "month", "fraud_bool").withColumn("role", splits.out_of_time_role("month", train_end, validation, test))
    return cur.where(F.col("role").isNotNull()).groupBy("role").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fraud_bool") == 1).alias("positives"))


def select_numeric_features(spark: SparkSession, root: str,
                            exclude=("application_id", "device_id", "fraud_bool", "month")) -> DataFrame:
    """Numeric columns of the application table usable as features, with type and position."""
    apps = read_table(spark, root, "applications")
    rows = prepare.select_by_type(apps, "numeric", exclude)
    # the rows describe the application table's schema
    return prepare.schema_table(spark, rows, ["column_name", "data_type", "position"], ["string", "string", "int"])


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """One category dictionary for the application string columns (codes by code point)."""
    apps = prepare.normalized(read_table(spark, root, "applications"), APPLICATION_CATEGORIES, lower=["device_os"])
    return prepare.category_dictionary(apps, APPLICATION_CATEGORIES)


def fill_missing_zero(spark: SparkSession, root: str) -> DataFrame:
    """Missing numeric application values (null or NaN) replaced by zero."""
    cur = applications(spark, root, *APPLICATION_NUMERIC)
    filled = prepare.fill_constant(cur, APPLICATION_NUMERIC, 0)
    return filled.select("application_id", "income", "session_length_in_minutes", "prev_address_months_count")


def drop_leakage_columns(spark: SparkSession, root: str) -> DataFrame:
    """Key, label, split, leakage, weight and feature roles of the contact and application columns."""
    contacts = read_table(spark, root, "contacts")
    apps = read_table(spark, root, "applications")
    rows = [("contacts", c, r) for c, r in prepare.column_roles(
        contacts.columns, key="contact_id", label="y", split="dataset", leakage=["duration"])]
    rows += [("applications", c, r) for c, r in prepare.column_roles(
        apps.columns, key="application_id", label="fraud_bool", split="month",
        other=["applied_at", "ingested_at", "device_id"], weight="proposed_credit_limit")]
    # the rows describe the two tables' schemas
    return prepare.schema_table(spark, rows, ["table_name", "column_name", "role"], ["string"] * 3)


CLASS_BALANCE_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """
SELECT month, count(*) AS rows, count(*) FILTER (WHERE fraud_bool = 1) AS positives,
       count(*) FILTER (WHERE fraud_bool = 1) / count(*) AS base_rate,
       CASE WHEN count(*) FILTER (WHERE fraud_bool = 1) > 0
            THEN (count(*) - count(*) FILTER (WHERE fraud_bool = 1)) / count(*) FILTER (WHERE fraud_bool = 1) END AS neg_pos_ratio
FROM current_apps GROUP BY month"""

NODE_IMPURITY_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """
SELECT lower(trim(device_os)) AS device_os, count(*) AS rows, avg(fraud_bool::DOUBLE) AS fraud_rate,
       1 - power(1 - avg(fraud_bool::DOUBLE), 2) - power(avg(fraud_bool::DOUBLE), 2) AS gini,
       CASE WHEN 2 * count(*) FILTER (WHERE fraud_bool = 1) > count(*) THEN 1 ELSE 0 END AS majority,
       avg(proposed_credit_limit::DOUBLE) AS limit_mean, var_pop(proposed_credit_limit::DOUBLE) AS limit_variance
FROM current_apps GROUP BY 1"""

_SCORES_SQL = CURRENT_APPLICATIONS_SQL + """,
s AS (SELECT month, credit_risk_score AS score, fraud_bool AS y, proposed_credit_limit::DOUBLE AS w FROM current_apps)"""

ROC_CURVE_SQL = "WITH " + _SCORES_SQL + """,
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM g)
SELECT score, CASE WHEN n > 0 THEN cn / n END AS fpr, CASE WHEN p > 0 THEN cp / p END AS tpr FROM c"""

ROC_AUC_SQL = "WITH " + _SCORES_SQL + """,
s2 AS (SELECT * FROM s UNION ALL SELECT -1 AS month, score, y, w FROM s),
g AS (SELECT month, score, sum(CASE WHEN y = 1 THEN 1.0 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1.0 END) AS neg,
             sum(CASE WHEN y = 1 THEN w ELSE 0 END) AS posw, sum(CASE WHEN y = 1 THEN 0 ELSE w END) AS negw
      FROM s2 GROUP BY month, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY month ORDER BY score DESC) - pos AS above,
             sum(posw) OVER (PARTITION BY month ORDER BY score DESC) - posw AS abovew FROM g)
SELECT month::INTEGER AS month,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (above + pos / 2)) / (sum(pos) * sum(neg)) END AS roc_auc,
       CASE WHEN sum(posw) > 0 AND sum(negw) > 0 THEN sum(negw * (abovew + posw / 2)) / (sum(posw) * sum(negw)) END AS weighted_roc_auc
FROM c GROUP BY month"""

PR_CURVE_SQL = "WITH " + _SCORES_SQL + """,
g AS (SELECT score, sum(CASE WHEN y = 1 THEN w ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE w END) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
             sum(pos) OVER () AS p FROM g)
SELECT score, CASE WHEN cp + cn > 0 THEN cp / (cp + cn) END AS precision, CASE WHEN p > 0 THEN cp / p END AS recall FROM c"""

PR_AUC_SQL = "WITH " + _SCORES_SQL + """,
g AS (SELECT score, sum(CASE WHEN y = 1 THEN 1.0 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1.0 END) AS neg,
             sum(CASE WHEN y = 1 THEN w ELSE 0 END) AS posw, sum(CASE WHEN y = 1 THEN 0 ELSE w END) AS negw
      FROM s GROUP BY score),
c AS (SELECT *, sum(pos) OVER o AS cp, sum(neg) OVER o AS cn, sum(posw) OVER o AS cpw, sum(negw) OVER o AS cnw,
             sum(pos) OVER () AS p, sum(posw) OVER () AS pw FROM g WINDOW o AS (ORDER BY score DESC)),
pts AS (SELECT score, cp / p AS r, cp / (cp + cn) AS pr, cpw / pw AS rw, CASE WHEN cpw + cnw > 0 THEN cpw / (cpw + cnw) END AS prw
        FROM c),
a AS (SELECT (r - coalesce(lag(r) OVER (ORDER BY score DESC), 0)) * (pr + coalesce(lag(pr) OVER (ORDER BY score DESC), 1)) / 2 AS part
      FROM pts),
b AS (SELECT (rw - coalesce(lag(rw) OVER (ORDER BY score DESC), 0)) * (prw + coalesce(lag(prw) OVER (ORDER BY score DESC), 1)) / 2 AS part
      FROM pts WHERE prw IS NOT NULL)
SELECT (SELECT sum(part) FROM a) AS pr_auc, (SELECT sum(part) FROM b) AS weighted_pr_auc"""

OUT_OF_TIME_SPLIT_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """
SELECT CASE WHEN month <= 5 THEN 'train' WHEN month = 6 THEN 'validation' ELSE 'test' END AS role,
       count(*) AS rows, count(*) FILTER (WHERE fraud_bool = 1) AS positives
FROM current_apps WHERE month <= 7 GROUP BY 1"""

ENCODE_CATEGORIES_SQL = """
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'payment_type' AS column_name, upper(trim(payment_type)) AS value FROM applications
    UNION ALL SELECT 'employment_status', upper(trim(employment_status)) FROM applications
    UNION ALL SELECT 'housing_status', upper(trim(housing_status)) FROM applications
    UNION ALL SELECT 'source', upper(trim(source)) FROM applications
    UNION ALL SELECT 'device_os', lower(trim(device_os)) FROM applications) WHERE value IS NOT NULL)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code FROM v"""

FILL_MISSING_ZERO_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """
SELECT application_id, CASE WHEN income IS NULL OR isnan(income) THEN 0 ELSE income END AS income,
       CASE WHEN session_length_in_minutes IS NULL OR isnan(session_length_in_minutes) THEN 0
            ELSE session_length_in_minutes END AS session_length_in_minutes,
       coalesce(prev_address_months_count, 0) AS prev_address_months_count
FROM current_apps"""
