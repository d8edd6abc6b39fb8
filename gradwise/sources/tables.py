"""Table readers and the shared cleaning rules of the raw inputs.

Every job starts from one of these views:

* current applications: the latest delivered version of each application;
* clean bars: one row per symbol-day, revised closes averaged;
* contacts: exact copies once, the response label mapped to 1/0;
* credit customers: the internal book, optionally with the latest bureau pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.functions.columns import nan_to_null, norm_lower, norm_upper

# The 30 application features a scoring request carries, in table order.
APPLICATION_FEATURES = [
    "income", "name_email_similarity", "prev_address_months_count", "current_address_months_count",
    "customer_age", "days_since_request", "intended_balcon_amount", "payment_type", "zip_count_4w",
    "velocity_6h", "velocity_24h", "velocity_4w", "bank_branch_count_8w",
    "date_of_birth_distinct_emails_4w", "employment_status", "credit_risk_score", "email_is_free",
    "housing_status", "phone_home_valid", "phone_mobile_valid", "bank_months_count", "has_other_cards",
    "proposed_credit_limit", "foreign_request", "source", "session_length_in_minutes", "device_os",
    "keep_alive_session", "device_distinct_emails_8w", "device_fraud_count",
]
# Category columns of the applications; device_os is compared lower-cased, the others upper-cased.
APPLICATION_CATEGORIES = ["payment_type", "employment_status", "housing_status", "source", "device_os"]
APPLICATION_NUMERIC = [c for c in APPLICATION_FEATURES if c not in APPLICATION_CATEGORIES]

# Numeric credit features of the internal book; income and debt_ratio may be null.
CREDIT_FEATURES = ["income", "debt_ratio", "months_on_book", "paid_installments", "utilization"]
CREDIT_IMPUTED = ["income", "debt_ratio"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def file_version(table: DataFrame) -> tuple:
    """Changes when the files of a table do."""
    files = table.select("_metadata.file_path", "_metadata.file_modification_time")
    seen = files.agg(F.count("*"), F.max("file_modification_time"), F.min("file_path"), F.max("file_path"))
    return tuple(seen.first())


def table_version(spark: SparkSession, root: str, name: str) -> tuple:
    """Version of a table's files; models kept for a session are tied to it."""
    return file_version(read_table(spark, root, name))


def latest_by(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest ``version``; rows equal in both are copies.

    A hash aggregation with map-side partial ``max_by``: the shuffle carries at most
    one row per key and partition, whatever the number of versions.
    """
    cols = [c for c in df.columns]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("__r"))
        .select("__r.*")
    )


def current_applications(raw: DataFrame) -> DataFrame:
    """Per application_id the latest ingested_at; exact copies count once."""
    return latest_by(raw, "application_id", "ingested_at")


def normalize_categories(df: DataFrame, categories=APPLICATION_CATEGORIES) -> DataFrame:
    """Trim and upper-case category codes; device_os is trimmed and lower-cased."""
    out = df
    for c in categories:
        if c in df.columns:
            out = out.withColumn(c, norm_lower(c) if c == "device_os" else norm_upper(c))
    return out


def model_applications(raw: DataFrame) -> DataFrame:
    """Current applications with normalised categories and NaN as null: the rows
    every fraud model trains and scores on."""
    cur = normalize_categories(current_applications(raw))
    for c in ("income", "name_email_similarity", "session_length_in_minutes", "days_since_request",
              "velocity_6h", "velocity_24h", "velocity_4w"):
        cur = cur.withColumn(c, nan_to_null(c))
    return cur


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, date): distinct non-null closes averaged, all-null closes dropped."""
    return (
        raw.groupBy("symbol", "date")
        .agg(F.expr("avg(DISTINCT close)").alias("close"), F.max("volume").alias("volume"))
        .where(F.col("close").isNotNull())
    )


def distinct_contacts(raw: DataFrame) -> DataFrame:
    """Contacts with exact copies once (rows equal in contact_id are copies)."""
    return raw.dropDuplicates(["contact_id"])


def response_label(y: str = "y"):
    """1 for yes, 0 for no (trimmed, lower-cased), null otherwise."""
    v = norm_lower(y)
    return F.when(v == "yes", F.lit(1)).when(v == "no", F.lit(0)).otherwise(F.lit(None).cast("int"))


def scored_contacts(raw: DataFrame, dataset: str = "test") -> DataFrame:
    """Contacts of one dataset with a known label and a prior score."""
    return (
        distinct_contacts(raw)
        .where(norm_lower("dataset") == dataset)
        .withColumn("label", response_label())
        .where(F.col("label").isNotNull() & F.col("prior_score").isNotNull())
        .select("contact_id", F.col("prior_score").alias("score"), "label")
    )


def latest_bureau(bureau: DataFrame) -> DataFrame:
    """Per customer the bureau pull with the greatest pulled_at."""
    return latest_by(bureau, "customer_id", "pulled_at")


def credit_with_bureau(internal: DataFrame, bureau: DataFrame, how: str = "left") -> DataFrame:
    """Internal book joined to each customer's latest bureau pull."""
    b = latest_bureau(bureau).select("customer_id", "cibil_score", "enquiries_6m", "delinquencies_24m",
                                     "bureau_name", "pulled_at")
    return internal.join(b, "customer_id", how)
