"""What was known at a point in time: totals of earlier events, and versions of corrected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwise.functions.columns import norm_lower
from gradwise.functions.prefix import running_totals


def sums_before(events: DataFrame, asked: DataFrame, at: str, sums: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """For each row of ``asked``, the total of each column in ``sums`` over the events of its
    group ``by`` strictly before its time ``at``; 0 without any.

    Events and questions are sorted together and added up in one pass, so nothing is paired and
    a group of any size is spread over tasks. An interval of validity is two events: plus at its
    start, minus at its end.
    """
    rows = asked.withColumn("__event", F.lit(False)).unionByName(events.select(*by, at, *sums).withColumn("__event", F.lit(True)), allowMissingColumns=True)
    totals = {f"__sum_{s}": F.when(F.col("__event"), F.col(s)).otherwise(0) for s in sums}
    added = running_totals(rows, [(at, True), ("__event", True)], totals, by)  # at equal times questions come first
    return added.where(~F.col("__event")).select(*asked.columns, *[F.col(f"__sum_{s}").alias(s) for s in sums])


def with_valid_to(records: DataFrame, key: str, since: str) -> DataFrame:
    """Each record once, with the time ``valid_to`` at which the key's next one replaced it (null on the last)."""
    return records.dropDuplicates([key, since]).withColumn("valid_to", F.lead(since).over(Window.partitionBy(key).orderBy(since)))


def versions(records: DataFrame, key: str, since: str) -> DataFrame:
    """The records that changed something, with version (from 1), valid_from, valid_to and the names of the changed columns.

    A record that repeats the one before it in all columns but ``since`` is none. Null equals null,
    NaN equals NaN, and strings are compared trimmed and lower-cased. The result depends only on
    the set of records, so a later or late delivery is taken in by running it on all of them.
    """
    order = Window.partitionBy(key).orderBy(since)
    kinds = dict(records.dtypes)
    compared = {c: norm_lower(c) if kinds[c] == "string" else F.col(c) for c in sorted(records.columns) if c not in (key, since)}
    first = F.row_number().over(order) == 1
    changed = F.array_compact(F.array(*[F.when(~first & ~x.eqNullSafe(F.lag(x).over(order)), F.lit(c)) for c, x in compared.items()]))
    kept = records.dropDuplicates([key, since]).select("*", changed.alias("changed"), first.alias("__first")).where(F.col("__first") | (F.size("changed") > 0))
    return kept.drop("__first").withColumns({"version": F.row_number().over(order), "valid_to": F.lead(since).over(order)}).withColumnRenamed(since, "valid_from")


def known_at(history: DataFrame, time: str) -> DataFrame:
    """The versions that were the known ones at a time, one for each key known by then."""
    t = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
