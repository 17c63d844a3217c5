"""Time-zone and training-feature queries against their reference SQL."""

from __future__ import annotations

import pytest

from retry_analytics import entrypoints as ep
from retry_analytics.operators import features_sql as q
from tests.oracle import assert_same, duck

CASES = [
    ("local_time_features", ep.local_time_features, q.LOCAL_TIME_FEATURES_SQL),
    ("training_features", ep.training_features, q.TRAINING_FEATURES_SQL),
    ("serving_features", ep.serving_features, q.SERVING_FEATURES_SQL),
    ("candidate_slots", ep.candidate_slots, q.CANDIDATE_SLOTS_SQL),
    ("model_input_sanitize", ep.model_input_sanitize, q.MODEL_INPUT_SANITIZE_SQL),
    ("temporal_split", ep.temporal_split, q.TEMPORAL_SPLIT_SQL),
    ("rolling_split", ep.rolling_split, q.ROLLING_SPLIT_SQL),
    ("trailing_holdout_split", ep.trailing_holdout_split, q.TRAILING_HOLDOUT_SPLIT_SQL),
    ("quantile_time_split", ep.quantile_time_split, q.QUANTILE_TIME_SPLIT_SQL),
    ("balanced_class_weights", ep.balanced_class_weights, q.BALANCED_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
