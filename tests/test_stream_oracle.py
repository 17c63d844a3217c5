"""Stream results and sink round trips against their reference SQL."""

from __future__ import annotations

import pytest

from retry_analytics import entrypoints as ep
from retry_analytics.operators.enrich_sql import ENRICHED_ATTEMPTS_SQL
from retry_analytics.sources.sinks_sql import SHADOW_LOG_CSV_ROUNDTRIP_SQL
from retry_analytics.streaming import streams_sql as q
from tests.oracle import assert_same, duck

CASES = [
    ("due_retries_stream", ep.due_retries_stream, q.DUE_RETRIES_STREAM_SQL),
    ("retry_velocity_stream", ep.retry_velocity_stream, q.RETRY_VELOCITY_STREAM_SQL),
    ("attempts_stream_latest_state", ep.attempts_stream_latest_state, q.ATTEMPTS_STREAM_LATEST_STATE_SQL),
    ("dunning_expiry_stream", ep.dunning_expiry_stream, q.DUNNING_EXPIRY_STREAM_SQL),
    ("raw_snapshot_cache", ep.raw_snapshot_cache, ENRICHED_ATTEMPTS_SQL),
    ("shadow_log_csv_roundtrip", ep.shadow_log_csv_roundtrip, SHADOW_LOG_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
