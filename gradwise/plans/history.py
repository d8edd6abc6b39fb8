"""Jobs on the application log as it was known at the time: device history, velocity and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.operators.history import sums_before, versions, with_valid_to
from gradwise.plans.common import CURRENT_APPLICATIONS_SQL, applications
from gradwise.session import shared_dir
from gradwise.sources.tables import read_table

SPANS = {"velocity_6h": "6 HOURS", "velocity_24h": "24 HOURS", "velocity_4w": "28 DAYS"}


def device_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each application's device when it was made: other applications, those of
    the last day, frauds and exposure, each in the version that had arrived by then.

    A version counts from its arrival until the next one arrives. Both ends are events on its
    device, so corrections act from their own arrival on and the future never leaks.
    """
    columns = ["application_id", "ingested_at", "applied_at", "device_id", "fraud_bool", "proposed_credit_limit"]
    records = with_valid_to(read_table(spark, root, "applications").select(*columns), "application_id", "ingested_at")
    asked = applications(spark, root, "applied_at", "device_id").select("application_id", "device_id", F.col("applied_at").alias("at"))

    day = F.expr("INTERVAL 24 HOURS")
    start, end = F.col("ingested_at"), F.col("valid_to")
    # at t a version is of the last day if applied_at <= t <= applied_at + 24 hours; events act on all later times
    day_start, day_end = F.greatest(start, F.col("applied_at") - F.expr("INTERVAL 1 MICROSECOND")), F.least(end, F.col("applied_at") + day)
    change = lambda at, sign, whole: F.struct(at.alias("at"), *[(F.lit(sign) * v).cast("long").alias(n) for n, v in {
        "prior_applications": F.lit(int(whole)), "applications_24h": F.lit(int(not whole)),
        "prior_frauds": F.col("fraud_bool") * int(whole), "prior_exposure": F.col("proposed_credit_limit") * int(whole)}.items()])
    changes = F.array(change(start, 1, True), F.when(end.isNotNull(), change(end, -1, True)),
                      F.when(day_start < day_end, change(day_start, 1, False)), F.when(day_start < day_end, change(day_end, -1, False)))
    events = records.select("application_id", "device_id", F.inline(F.array_compact(changes)))
    sums = ["prior_applications", "applications_24h", "prior_frauds", "prior_exposure"]
    found = sums_before(events, asked, "at", sums, ["device_id"])
    # versions of the application itself never count
    own = events.join(asked.withColumnRenamed("at", "__t"), ["application_id", "device_id"]).where(F.col("at") < F.col("__t"))
    own = own.groupBy("application_id").agg(*[F.sum(s).alias(f"__own_{s}") for s in sums])
    return found.join(own, "application_id", "left").select(
        "application_id", "device_id", *[(F.col(s) - F.coalesce(F.col(f"__own_{s}"), F.lit(0))).alias(s) for s in sums])


def application_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Applications of the whole bank in the 6 hours, 24 hours and 28 days before each one."""
    current = applications(spark, root, "applied_at").select("application_id", "applied_at")
    ends = {"now": F.col("applied_at"), **{n: F.col("applied_at") - F.expr(f"INTERVAL {s}") for n, s in SPANS.items()}}
    asked = current.select("application_id", "applied_at", F.inline(F.array(*[F.struct(F.lit(n).alias("end"), t.alias("at")) for n, t in ends.items()])))
    events = current.select(F.col("applied_at").alias("at"), F.lit(1).cast("long").alias("n"))
    before = lambda end: F.max(F.when(F.col("end") == end, F.col("n")))
    return sums_before(events, asked, "at", ["n"]).groupBy("application_id", "applied_at").agg(
        *[(before("now") - before(n)).alias(n) for n in SPANS])


def application_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each application with the time in which it was the known one.

    The history with all source columns is written to shared storage; ``known_at`` gives the table of any past time."""
    folder = f"{shared_dir(spark, 'application_history')}/versions"
    versions(read_table(spark, root, "applications"), "application_id", "ingested_at").write.parquet(folder)
    return spark.read.parquet(folder).select("application_id", "version", "valid_from", "valid_to", "changed", "month", "fraud_bool", "proposed_credit_limit")


DEVICE_HISTORY_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """,
records AS (SELECT DISTINCT ON (application_id, ingested_at) * FROM applications),
asked AS (SELECT application_id, device_id, applied_at AS t FROM current_apps),
known AS (  -- of every other application the last version that had arrived before t
  SELECT a.application_id AS asked_id, a.device_id AS asked_device, a.t, r.*,
         row_number() OVER (PARTITION BY a.application_id, r.application_id ORDER BY r.ingested_at DESC) AS rn
  FROM asked a JOIN records r ON r.application_id <> a.application_id AND r.ingested_at < a.t),
counted AS (SELECT * FROM known WHERE rn = 1 AND device_id = asked_device)
SELECT a.application_id, a.device_id, count(c.application_id) AS prior_applications,
       count(c.application_id) FILTER (WHERE c.applied_at BETWEEN a.t - INTERVAL 24 HOURS AND a.t) AS applications_24h,
       coalesce(sum(c.fraud_bool), 0)::BIGINT AS prior_frauds, coalesce(sum(c.proposed_credit_limit), 0)::BIGINT AS prior_exposure
FROM asked a LEFT JOIN counted c ON c.asked_id = a.application_id GROUP BY ALL"""

APPLICATION_VELOCITY_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """
SELECT a.application_id, a.applied_at,
       count(b.applied_at) FILTER (WHERE b.applied_at >= a.applied_at - INTERVAL 6 HOURS) AS velocity_6h,
       count(b.applied_at) FILTER (WHERE b.applied_at >= a.applied_at - INTERVAL 24 HOURS) AS velocity_24h,
       count(b.applied_at) AS velocity_4w
FROM current_apps a LEFT JOIN current_apps b ON b.applied_at < a.applied_at AND b.applied_at >= a.applied_at - INTERVAL 28 DAYS
GROUP BY ALL"""
