"""Delimited text files with a declared schema, broken records set aside.

Every field is read with its declared name and type; nothing is inferred. A record with
too few or too many fields, or with a value that does not fit its type, is quarantined
with its raw text and file, and never as a row with holes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTACTS_SCHEMA = (
    "contact_id bigint, dataset string, age bigint, job string, marital string, education string, "
    "credit_default string, balance bigint, housing string, loan string, contact string, day bigint, month string, "
    "duration bigint, campaign bigint, pdays bigint, previous bigint, poutcome string, prior_score double, y string"
)
_RAW = "_raw_record"
_EMPTY = "\0"  # stands for a quoted empty text while null and empty are told apart


def load_delimited(spark: SparkSession, path: str, schema: str, target: str, separator: str = ";") -> tuple[DataFrame, DataFrame]:
    """Loads all text files under ``path``, each with a header line, and returns (rows, broken).

    Rows, exact copies once, are written to ``target``/clean and broken records to
    ``target``/quarantine as raw ``record`` and ``file``, copies included.

    Text may be quoted with ``"``, doubled inside a field, and then holds separators, quotes
    and line breaks as they are. An empty field is null, ``""`` is an empty text. A header whose
    names or order differ from the schema stops the job. Records may span lines, so one task
    reads a file as a whole: large exports should come as many files.
    """
    fields = T.StructType.fromDDL(schema)
    parsed = (
        spark.read.schema(T.StructType([*fields, T.StructField(_RAW, T.StringType())]))
        .option("columnNameOfCorruptRecord", _RAW).option("mode", "PERMISSIVE")
        .option("header", True).option("enforceSchema", False).option("sep", separator)
        .option("quote", '"').option("escape", '"').option("emptyValue", _EMPTY).option("multiLine", True).csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    columns = [F.when(F.col(f.name) != _EMPTY, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name) if f.dataType == T.StringType() else f.name for f in fields]
    # a record is only known to be broken where all its fields are parsed, so both tables come from one full parse
    parsed.persist()
    try:
        parsed.where(F.col(_RAW).isNull()).select(*columns).distinct().write.mode("error").parquet(f"{target}/clean")
        broken = parsed.where(F.col(_RAW).isNotNull()).select(F.col(_RAW).alias("record"), F.col("_file").alias("file"))
        broken.write.mode("error").parquet(f"{target}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{target}/clean"), spark.read.parquet(f"{target}/quarantine")


def load_contact_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The clean contact table of semicolon-separated campaign files, written under ``target``."""
    return load_delimited(spark, path, CONTACTS_SCHEMA, target)[0]
