"""Quantile binning against NumPy on tied scores, and independence from partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retry_analytics.functions.ordering import with_quantile_bins
from retry_analytics.operators import metrics as mt

scores = st.lists(st.sampled_from([0.01, 0.02, 0.02, 0.05, 0.1, 0.1, 0.1, 0.3, 0.5, 0.9]), min_size=2, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores, parts=st.integers(min_value=1, max_value=6))
def test_deciles_match_exact_percentiles(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, p double").repartition(parts)
    got = {r["id"]: r["d"] for r in with_quantile_bins(df, "p", "d", closed="right").collect()}
    if len(set(values)) == 1:
        assert all(v is None for v in got.values())
        return
    edges = np.unique(np.percentile(np.array(values), range(0, 101, 10)))
    assert [got[i] for i in range(len(values))] == np.searchsorted(edges[1:-1], values, side="left").tolist()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=scores)
def test_calibration_bins_match_numpy_digitize(spark, values):
    ys = [i % 2 for i in range(len(values))]
    df = spark.createDataFrame([(y, v) for y, v in zip(ys, values)], "recovered long, suggested_max_prob double")
    got = sorted(r["bin"] for r in mt.calibration_bins(df).collect())
    edges = np.unique(np.percentile(np.array(values), np.linspace(0, 100, 11)))
    expected = sorted(int(b) for b in np.digitize(np.array(values), edges[1:-1])) if len(edges) > 1 else [0] * len(values)
    assert got == expected
