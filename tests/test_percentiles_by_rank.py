"""Percentiles from sorted blocks: exact on any column, whatever its blocks."""

import numpy as np
import pyarrow as pa
import pytest

from gradwise.functions import quantiles


@pytest.mark.parametrize("fetched", [0, 60, 1_000_000])
def test_many_percentiles_equal_those_of_the_whole_column(spark, monkeypatch, fetched):
    monkeypatch.setattr(quantiles, "_FETCHED", fetched)  # rows fetched by the last pass: none, some or all
    monkeypatch.setattr(quantiles, "_SORTED", 100)
    monkeypatch.setattr(quantiles, "_CUTS", 40)  # so few that spans are cut several times
    rng = np.random.default_rng(5)
    columns = {"wide": rng.normal(0, 1, 1000) * 10.0 ** rng.integers(-200, 200, 1000), "few": rng.integers(-2, 3, 1000) * 1.0, "one": np.full(1000, 7.0)}
    table = [(*map(float, r), None) for r in zip(*columns.values())] + [(None, float("nan"), None, None)] * 9
    df = spark.createDataFrame(table, "wide double, few double, one double, none double").repartition(3)
    probs = [k / 50 for k in range(51)]
    got = quantiles.exact_percentiles(df, dict.fromkeys(df.columns, probs))
    assert got.pop("none") == [None] * 51
    assert got == {c: pytest.approx(np.quantile(x, probs).tolist(), rel=1e-12) for c, x in columns.items()}
    assert quantiles.exact_percentiles(df.where("false"), {"few": probs}) == {"few": [None] * 51}


def test_few_passes_and_no_repeated_values(spark, monkeypatch):
    passes, added_up = [], quantiles.added_up
    monkeypatch.setattr(quantiles, "added_up", lambda *args: passes.append(1) or added_up(*args))
    x = np.random.default_rng(6).lognormal(0, 2, 20_000)
    df = spark.createDataFrame(pa.table({"x": x}))
    probs = [k / 256 for k in range(257)]
    assert quantiles.exact_percentiles(df, {"x": probs})["x"] == pytest.approx(np.quantile(x, probs).tolist(), rel=1e-12)
    assert len(passes) <= 2
    stored = quantiles._sorted_columns(pa.table({"c0": np.arange(9000) % 3.0}))
    assert len(stored["c0"]) == 3 and stored["upto_c0"].tolist() == [0, 3000, 6000, 9000]
