"""Rows as blocks of NumPy arrays, for jobs that pass over the same rows hundreds of times.

A block holds some ten thousand rows as a few arrays, so a job reads it with one copy instead
of converting row by row. Blocks are written once to shared storage, dealt evenly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

ROWS = 32_768


def _packed(convert: Callable[[pa.Table], dict[str, np.ndarray]], rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            data = pickle.dumps(convert(pa.Table.from_batches(waiting).combine_chunks()), 5)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for batch in batches:
            waiting += [batch] if len(batch) else []
            if sum(map(len, waiting)) >= rows:
                yield block()
        if waiting:
            yield block()

    return run


def narrowed(x: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds each of them exactly, as blocks are read again for each job."""
    for kind in (np.uint8, np.uint16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            small = x.astype(kind)
        if np.array_equal(small, x):
            return small
    return x


def write_blocks(df: DataFrame, convert: Callable[[pa.Table], dict[str, np.ndarray]], folder: str, rows: int = ROWS) -> RDD:
    """The blocks of ``df``, written to ``folder``; ``convert`` turns about ``rows`` rows into named arrays."""
    spark = df.sparkSession
    blocks = df.mapInArrow(_packed(convert, rows), "block binary").repartition(spark.sparkContext.defaultParallelism)
    blocks.write.parquet(folder)
    return spark.read.parquet(folder).rdd.map(lambda row: pickle.loads(row.block))


def added_up(blocks: RDD, sums: Callable[[Iterator[dict[str, np.ndarray]]], Iterator[np.ndarray]], add: Callable = np.add) -> np.ndarray:
    """One array from those of all partitions: few meet on the driver, many on the executors first."""
    return blocks.mapPartitions(sums).treeReduce(add, 1 if blocks.getNumPartitions() <= 32 else 2)
