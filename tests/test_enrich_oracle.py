"""Enrichment queries against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from retry_analytics import entrypoints as ep
from retry_analytics.operators import enrich_sql as q
from tests.oracle import assert_same, duck

CASES = [
    ("source_scan", ep.source_scan, q.SOURCE_SCAN_SQL),
    ("best_subscription", ep.best_subscription, q.BEST_SUBSCRIPTION_SQL),
    ("invoice_link_extract", ep.invoice_link_extract, q.INVOICE_LINK_EXTRACT_SQL),
    ("card_attributes_norm", ep.card_attributes_norm, q.CARD_ATTRIBUTES_NORM_SQL),
    ("email_domain_category", ep.email_domain_category, q.EMAIL_DOMAIN_CATEGORY_SQL),
    ("decline_code_norm", ep.decline_code_norm, q.DECLINE_CODE_NORM_SQL),
    ("decline_type", ep.decline_type, q.DECLINE_TYPE_SQL),
    ("enriched_attempts", ep.enriched_attempts, q.ENRICHED_ATTEMPTS_SQL),
    ("previous_attempt_lags", ep.previous_attempt_lags, q.PREVIOUS_ATTEMPT_LAGS_SQL),
    ("active_invoices", ep.active_invoices, q.ACTIVE_INVOICES_SQL),
    ("active_invoices_shadow", ep.active_invoices_shadow, q.ACTIVE_INVOICES_SHADOW_SQL),
    ("previous_state", ep.previous_state_rows, q.PREVIOUS_STATE_SQL),
    ("attempt_timezone", ep.attempt_timezone, q.ATTEMPT_TIMEZONE_SQL),
    ("invoice_outcomes", ep.invoice_outcomes, q.INVOICE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
