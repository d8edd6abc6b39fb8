"""Removal of byte strings that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.spans import remove_repeats

WINDOW_BYTES = 100
ANCHORS = (20, 70, 92)  # lengths of the k-mers that divide repeated stretches


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Cuts every byte that lies in a string of `window` bytes already seen earlier; see remove_repeats."""
    return remove_repeats(docs, "byte", window, [min(k, window) for k in ANCHORS])


def repeated_byte_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its bytes, how many were repeats of an earlier string, and a digest of the rest."""
    out = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
