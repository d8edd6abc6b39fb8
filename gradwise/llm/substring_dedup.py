"""Removal of word passages that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.spans import remove_repeats

WINDOW_WORDS = 20


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cuts every word that lies in a passage of `window` words already seen earlier; see remove_repeats."""
    return remove_repeats(docs, "word", window, [min(6, window)])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its words, how many were repeats of an earlier passage, and a digest of the rest."""
    out = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")
