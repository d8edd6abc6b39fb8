"""Session-level helpers: shared storage locations and lineage cutting."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, by default that of spark.checkpoint.dir, which all executors share.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="gradwise-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Where lasting tables lie: the folder named by spark.checkpoint.dir, the same for every
    session, or else this session's checkpoint folder."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/gradwise"


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the cluster's shared storage; each call gets a new one."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gradwise/{purpose}/{uuid.uuid4().hex}"


def remove_own(spark: SparkSession, folders: Iterable[str]) -> None:
    """Deletes folders that the caller itself got from ``shared_dir`` in this run."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as a reliable checkpoint: later jobs, and retries after a lost executor, read the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
