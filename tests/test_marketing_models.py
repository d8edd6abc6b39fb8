"""Call list and segment drivers: coverage and row-count invariants."""

import glob
import os

from pyspark.sql import functions as F

from gradwise.plans import marketing


def test_call_list_and_drivers_cover_every_test_contact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    test = marketing.labelled_contacts(spark, root).where(F.col("dataset") == "test")
    n = test.count()
    calls = marketing.marketing_call_list(spark, root)
    assert calls.count() == n
    assert calls.select("contact_id").distinct().count() == n
    probs = [r["probability"] for r in calls.collect()]
    assert all(0.0 < p < 1.0 for p in probs)
    folder = max((p for p in glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/gradwise/marketing/*")), key=os.path.getmtime)
    profit = spark.read.parquet(f"{folder}/profit_by_threshold").collect()
    assert len(profit) == 20 and sum(r.best for r in profit) == 1
    assert spark.read.parquet(f"{folder}/cumulative_gains").count() == n
    drivers = spark.read.parquet(f"{folder}/segment_drivers")
    per_feature = {r["feature"]: r["rows"] for r in drivers.groupBy("feature").agg(F.sum("rows").alias("rows")).collect()}
    assert set(per_feature) == set(marketing.CONTACT_CATEGORIES + marketing.CONTACT_NUMERIC)
    assert all(v == n for v in per_feature.values())


def test_training_ends_when_profit_stops_growing(spark, data_dir):
    rounds = marketing.stop_on_profit(spark, os.path.join(data_dir, "sf0.001"), patience=3).orderBy("round").collect()
    assert [r["round"] for r in rounds] == list(range(1, len(rounds) + 1))
    best = [r["round"] for r in rounds if r.best]
    top = max(r.profit for r in rounds)
    assert best == [min(r["round"] for r in rounds if r.profit == top)]
    assert len(rounds) == min(best[0] + 3, 100)
    assert all(b.train_logloss <= a.train_logloss for a, b in zip(rounds, rounds[1:]))
