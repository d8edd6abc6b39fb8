"""Shared inputs of the named jobs: each takes the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.operators.prepare import impute_median
from gradwise.sources.tables import (
    CREDIT_FEATURES,
    CREDIT_IMPUTED,
    clean_bars,
    current_applications,
    model_applications,
    read_table,
    scored_contacts,
)


def applications(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current applications; only the named columns are read, by default all."""
    raw = read_table(spark, root, "applications")
    if columns:
        raw = raw.select(*dict.fromkeys(["application_id", "ingested_at", *columns]))
    return current_applications(raw)


def fraud_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_applications(read_table(spark, root, "applications"))


def bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "daily_bars"))


def test_contacts(spark: SparkSession, root: str) -> DataFrame:
    return scored_contacts(read_table(spark, root, "contacts"), "test")


def credit_rows(spark: SparkSession, root: str):
    """Credit customers with income and debt_ratio nulls filled by the exact median.
    Returns (frame, medians)."""
    internal = read_table(spark, root, "credit_internal")
    filled, med = impute_median(internal, CREDIT_IMPUTED)
    cols = ["customer_id", "default_flag", *[F.col(c).cast("double").alias(c) for c in CREDIT_FEATURES]]
    return filled.select(*cols), med


# DuckDB fragments shared by the reference SQL of the credit jobs.
CREDIT_ROWS_SQL = """
credit_rows AS (
  SELECT customer_id, default_flag,
         coalesce(income, (SELECT quantile_cont(income, 0.5) FROM credit_internal)) AS income,
         coalesce(debt_ratio, (SELECT quantile_cont(debt_ratio, 0.5) FROM credit_internal)) AS debt_ratio,
         months_on_book::DOUBLE AS months_on_book, paid_installments::DOUBLE AS paid_installments,
         utilization::DOUBLE AS utilization
  FROM credit_internal)"""

CURRENT_APPLICATIONS_SQL = """
current_apps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) AS rn
    FROM applications) WHERE rn = 1)"""

TEST_CONTACTS_SQL = """
test_contacts AS (
  SELECT contact_id, prior_score AS score,
         CASE lower(trim(y)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
  FROM (SELECT DISTINCT * FROM contacts)
  WHERE lower(trim(dataset)) = 'test' AND lower(trim(y)) IN ('yes', 'no') AND prior_score IS NOT NULL)"""

CLEAN_BARS_SQL = """
clean_bars AS (
  SELECT symbol, date, avg(DISTINCT close) AS close, max(volume) AS volume
  FROM daily_bars GROUP BY symbol, date HAVING avg(DISTINCT close) IS NOT NULL)"""
