"""Cleans a document corpus for language-model training and packs it into sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read again as the docs of the next one. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.decontamination import without_leaks
from gradwise.llm.ngram_join import one_of_each
from gradwise.llm.packing import pack_documents
from gradwise.llm.quality import keep_good_texts
from gradwise.llm.secrets import find_secrets, fit_ratio, labelled_samples, masked
from gradwise.llm.storage import shared_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that a model of the trusted ones finds too perplexing, and texts without words."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good_texts(docs, labels.filter("quality = 1"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one text of each group of near copies (five-word n-grams, 80 % Jaccard similarity)."""
    return one_of_each(docs, size=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks credentials in the texts."""
    names = docs.columns
    found = find_secrets(docs.select(F.struct(*names).alias("row"), "text"), fit_ratio(labelled_samples(docs)))
    text = masked(F.col("text"), F.col("secrets"))
    changed = {"text": text, "n_chars": F.when(F.size("secrets") > 0, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in names))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every text in training sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is kept in the session's shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
