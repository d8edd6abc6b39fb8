"""Exact percentiles whose bands hold more distinct values than are ranked at once, and odd columns."""

import numpy as np
import pytest

from gradwise.functions.quantiles import exact_percentiles
from gradwise.operators.binning import population_stability
from gradwise.plans import applications


@pytest.mark.parametrize("probs", [[0.5], [0.01, 0.99], [k / 10 for k in range(11)]])
def test_bands_narrow_until_every_rank_is_found(spark, probs):
    rng = np.random.default_rng(3)
    columns = {"even": np.arange(3000.0), "skewed": rng.lognormal(0, 3, 3000), "repeated": np.repeat([1.0, 2.0, 7.0], 1000)}
    df = spark.createDataFrame(list(zip(*(map(float, c) for c in columns.values()))), list(columns))
    got = exact_percentiles(df, {c: probs for c in columns}, accuracy=50, max_band=20)
    for c, values in columns.items():
        assert got[c] == pytest.approx(np.quantile(values, probs).tolist())


def test_stability_ignores_nan_and_null(spark):
    rows = [(float(i % 10),) for i in range(200)]
    clean = spark.createDataFrame(rows, "x double")
    odd = spark.createDataFrame(rows + [(float("nan"),)] * 50 + [(None,)] * 50, "x double")
    assert population_stability(clean, odd, ["x"]).first().psi == pytest.approx(0.0)


def test_class_balance_reads_four_columns(spark, tiny):
    plan = applications.class_balance(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"application_id", "ingested_at", "month", "fraud_bool"}
