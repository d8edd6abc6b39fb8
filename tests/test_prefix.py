"""Running totals over a global order against a plain loop, with null and descending keys."""

import random

import pytest

from gradwise.functions.prefix import running_totals
from pyspark.sql import functions as F


@pytest.mark.parametrize("current", [True, False])
@pytest.mark.parametrize("up", [True, False])
def test_totals_in_any_order(spark, up, current):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, "x", "yy", "z"]), rng.choice([None, 0.5, 1.0, 2.5]), rng.choice([None, 1, 3])) for i in range(500)]
    frame = spark.createDataFrame(rows, "id long, part string, name string, x double, v long")
    order = [("name", up), ("x", not up), ("id", True)]
    got = running_totals(frame, order, {"total": F.col("v"), "rank": F.lit(1)}, ["part"], current)
    assert got.columns == ["id", "part", "name", "x", "v", "total", "rank"]
    want, totals = {}, {}
    for i, part, name, x, v in sorted(sorted(rows, key=lambda r: (r[3] is not None, r[3] or 0), reverse=up), key=lambda r: (r[2] is not None, r[2] or ""), reverse=not up):
        want.setdefault(part, []).append((name, x, i, v))
    for part, members in want.items():
        # within equal (name, x) the id decides
        runs, last = [], object()
        for m in members:
            if m[:2] != last:
                runs.append([])
                last = m[:2]
            runs[-1].append(m)
        total = rank = 0
        for m in (m for run in runs for m in sorted(run, key=lambda m: m[2])):
            before = (total, rank)
            total, rank = total + (m[3] or 0), rank + 1
            totals[m[2]] = (total, rank) if current else before
    assert {r.id: (r.total, r.rank) for r in got.collect()} == totals


def test_no_rows_and_one_group(spark):
    frame = spark.createDataFrame([(3,), (None,), (1,)], "x long")
    assert sorted((r.x or 0, r.n) for r in running_totals(frame, [("x", False)], {"n": F.lit(1)}).collect()) == [(0, 3), (1, 2), (3, 1)]
    assert running_totals(frame.limit(0), [("x", True)], {"n": F.lit(1)}).count() == 0
