"""Intake jobs: the clean, month-partitioned application table, month-range
scans of it, and parsing of JSON scoring requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gradwise.session import shared_dir, storage_root
from gradwise.sources import ingest
from gradwise.sources.tables import read_table

INGEST_COLUMNS = ["application_id", "applied_at", "ingested_at", "month", "device_id", "fraud_bool", "income",
                  "payment_type", "device_os", "session_length_in_minutes", "prev_address_months_count",
                  "proposed_credit_limit", "credit_risk_score"]


def application_table(spark: SparkSession, root: str) -> str:
    """Folder of the clean table that belongs to the raw tables in ``root``, brought up to date."""
    source = f"{root.rstrip('/')}/applications.parquet"
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    target = f"{storage_root(spark)}/applications/{name}"
    ingest.refresh_applications(spark, source, target)
    return target


def ingest_applications(spark: SparkSession, root: str) -> DataFrame:
    """Validated current applications, kept partitioned by month in shared storage."""
    return ingest.read_months(spark, application_table(spark, root), 0, 7).select(*INGEST_COLUMNS)


def scan_application_months(spark: SparkSession, root: str, start: int = 5, end: int = 7) -> DataFrame:
    """Current applications of months start..end read from the partitioned table.

    Nothing is written unless the raw table has changed since the last load."""
    return ingest.read_months(spark, application_table(spark, root), start, end).select(
        "application_id", "month", "fraud_bool", "proposed_credit_limit")


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed feature rows of the scoring requests; unparseable bodies are written to quarantine."""
    parsed, bad = ingest.parse_payloads(read_table(spark, root, "payloads"))
    bad.write.mode("overwrite").parquet(shared_dir(spark, "payload_quarantine"))
    return parsed.select("request_id", "received_at", "transaction_id", "income", "credit_risk_score",
                         "velocity_6h", "device_os", "proposed_credit_limit")


_CURRENT_SQL = """
current_apps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC) AS rn FROM applications)
  WHERE rn = 1)"""

INGEST_APPLICATIONS_SQL = "WITH " + _CURRENT_SQL + """
SELECT application_id, applied_at, ingested_at, month, device_id, fraud_bool,
       CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
       upper(trim(payment_type)) AS payment_type, lower(trim(device_os)) AS device_os,
       CASE WHEN isnan(session_length_in_minutes) OR session_length_in_minutes = -1 THEN NULL
            ELSE session_length_in_minutes END AS session_length_in_minutes,
       CASE WHEN prev_address_months_count = -1 THEN NULL ELSE prev_address_months_count END AS prev_address_months_count,
       proposed_credit_limit, credit_risk_score
FROM current_apps
WHERE applied_at IS NOT NULL AND fraud_bool IN (0, 1) AND month BETWEEN 0 AND 7"""

SCAN_APPLICATION_MONTHS_SQL = "WITH " + _CURRENT_SQL + """
SELECT application_id, month, fraud_bool, proposed_credit_limit FROM current_apps
WHERE month BETWEEN 5 AND 7 AND applied_at IS NOT NULL AND fraud_bool IN (0, 1)"""
