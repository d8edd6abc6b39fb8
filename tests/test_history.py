"""Point-in-time jobs against SQL that looks up every pair, and versions against a plain loop."""

import os
from datetime import datetime, timedelta

import pytest

from gradwise.operators.history import known_at, versions
from gradwise.plans import history
from oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [(history.device_history, history.DEVICE_HISTORY_SQL), (history.application_velocity, history.APPLICATION_VELOCITY_SQL)], ids=["device", "velocity"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql)


def test_late_corrections_act_from_their_arrival(spark, tmp_path):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    # made up for the test: application 1 moves to another device, 2 turns out to be a fraud, 3 arrives late
    rows = [(1, day(0), day(0), 7, 0, 100), (1, day(0), day(5), 8, 0, 100), (2, day(1), day(1), 7, 0, 50), (2, day(1), day(7), 7, 1, 60),
            (3, day(2), day(20), 7, 1, 1000), (4, day(4), day(4), 7, 0, 1), (5, day(6), day(6), 7, 0, 1), (6, day(8), day(8), 7, 0, 1), (6, day(8), day(8), 7, 0, 1)]
    names = "application_id long, applied_at timestamp_ntz, ingested_at timestamp_ntz, device_id long, fraud_bool int, proposed_credit_limit long"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "applications.parquet"))
    got = {r[0]: tuple(r)[1:] for r in history.device_history(spark, str(tmp_path)).collect()}
    assert got == {1: (8, 0, 0, 0, 0), 2: (7, 1, 1, 0, 100), 3: (7, 2, 1, 0, 150), 4: (7, 2, 0, 0, 150), 5: (7, 2, 0, 0, 51), 6: (7, 3, 0, 1, 62)}


def test_versions_and_the_table_of_a_past_time(spark):
    day = lambda n: datetime(2024, 1, n)
    # made up for the test
    rows = [(1, day(1), " AA", 1.0), (1, day(2), "aa", 1.0), (1, day(3), "AB", float("nan")), (1, day(4), "AB", float("nan")), (1, day(5), "AB", None), (2, day(3), None, None), (1, day(3), "AB", float("nan"))]
    frame = spark.createDataFrame(rows, "id long, seen timestamp_ntz, code string, x double")
    table = versions(frame, "id", "seen")
    got = {(r.id, r.version): (r.valid_from, r.valid_to, r.changed) for r in table.collect()}
    assert got == {(1, 1): (day(1), day(3), []), (1, 2): (day(3), day(5), ["code", "x"]), (1, 3): (day(5), None, ["x"]), (2, 1): (day(3), None, [])}
    assert sorted((r.id, r.version) for r in known_at(table, "2024-01-04").collect()) == [(1, 2), (2, 1)]
    assert [r.id for r in known_at(table, "2024-01-01").collect()] == [1]
