"""Boosting-step jobs against reference SQL."""

import os

import pytest

from gradwise.plans import gradients as gr
from oracle import assert_same

CASES = [
    (gr.gradient_pairs, gr.GRADIENT_PAIRS_SQL),
    (gr.asymmetric_gradients, gr.ASYMMETRIC_GRADIENTS_SQL),
    (gr.gradient_histogram, gr.GRADIENT_HISTOGRAM_SQL),
    (gr.split_gain, gr.SPLIT_GAIN_SQL),
    (gr.leaf_weights, gr.LEAF_WEIGHTS_SQL),
    (gr.missing_direction, gr.MISSING_DIRECTION_SQL),
    (gr.categorical_split, gr.CATEGORICAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql, digits=6)
