"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, by default that of spark.checkpoint.dir.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as a reliable checkpoint: lineage ends there and lost executors do no harm.

    `purpose` describes the job in Spark's logs.
    """
    context = df.sparkSession.sparkContext
    shared_folder(df.sparkSession)
    context.setJobDescription(purpose)
    try:
        return df.checkpoint(eager=True)
    finally:
        context.setJobDescription(None)
