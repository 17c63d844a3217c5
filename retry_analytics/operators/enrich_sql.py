"""Reference SQL (DuckDB dialect) for the enrichment queries.

Each constant is a standalone query over the input tables registered as
views under their names; the tests run them and compare with the Spark jobs.
Shared pieces are CTE fragments. Times are returned as UTC wall-clock
``TIMESTAMP`` values, the form the Spark jobs produce under a UTC session.
"""

from __future__ import annotations

from retry_analytics.functions.lookups import CARD_BRAND_ALIASES, DECLINE_CODE_MAP, EMAIL_PROVIDERS, HARD_DECLINE_CODES

WS = r"[\s\p{Z}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _case_map(expr: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {default} END"


def json_text(doc: str, path: str) -> str:
    """Scalar at ``path`` as text; null for objects, arrays, JSON null and bad JSON."""
    return (
        f"CASE WHEN json_valid({doc}) AND json_type({doc}, '{path}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
        f"THEN json_extract_string({doc}, '{path}') END"
    )


def json_string(doc: str, path: str) -> str:
    """Value at ``path`` only when it is a JSON string."""
    return f"CASE WHEN json_valid({doc}) AND json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def json_epoch(doc: str, path: str) -> str:
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    return (
        f"CASE WHEN NOT json_valid({doc}) THEN NULL "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN timezone('UTC', to_timestamp(CAST({s} AS BIGINT))) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN timezone('UTC', to_timestamp(CAST({s} AS BIGINT))) END"
    )


def unicode_lower(x: str) -> str:
    """lower() with the full Unicode mapping of U+0130 (capital I with dot: 'i' + combining dot)."""
    return f"lower(replace({x}, chr(304), 'i' || chr(775)))"


def domain_category_sql(email: str) -> str:
    dom = f"CASE WHEN strpos({email}, '@') > 0 THEN {unicode_lower(f'substr({email}, strpos({email}, {chr(39)}@{chr(39)}) + 1)')} END"
    whens = " ".join(f"WHEN coalesce(contains({dom}, {_quote(n)}), false) THEN {_quote(lbl)}" for n, lbl in EMAIL_PROVIDERS)
    return f"CASE {whens} ELSE 'Work' END"


def decline_code_sql(gateway: str, code: str, error_json: str) -> str:
    msg = json_text(error_json, "$.decline_message")
    raw = f"lower(CASE WHEN lower({gateway}) = 'adyen' THEN {msg} ELSE {code} END)"
    return f"coalesce({_case_map(raw, DECLINE_CODE_MAP, 'NULL')}, {raw}, 'unknown')"


def decline_type_sql(code: str) -> str:
    hard = ", ".join(_quote(c) for c in HARD_DECLINE_CODES)
    return f"CASE WHEN {code} IN ({hard}) THEN 'Hard decline' ELSE 'Soft decline' END"


def advice_sql(x: str) -> str:
    return f"coalesce(lower({strip_sql(x)}), 'unknown')"


def card_sql(pmd: str, gateway_name: str) -> dict[str, str]:
    funding = json_text(pmd, "$.card.funding_type")
    brand = json_text(pmd, "$.card.brand")
    zip_ = json_text(pmd, "$.card.billing_zip")
    b = f"lower({strip_sql(brand)})"
    return {
        "funding_type_norm": (
            f"CASE WHEN coalesce(contains(lower({gateway_name}), 'adyen'), false) AND {funding} IS NOT NULL "
            f"AND lower({funding}) NOT IN ('credit', 'debit') THEN 'prepaid' ELSE {funding} END"
        ),
        "card_brand": _case_map(b, CARD_BRAND_ALIASES, b),
        "billing_zip": zip_,
        "fill_zip_code": f"CASE WHEN {zip_} IS NOT NULL AND {zip_} <> '' THEN 'Zip Filled' ELSE 'Zip not filled' END",
    }


def scan_cte(start: str = "2025-01-01") -> str:
    return (
        "scan AS (SELECT * REPLACE (timezone('UTC', \"date\") AS \"date\", timezone('UTC', updated_at) AS updated_at) "
        f"FROM payment_transactions WHERE timezone('UTC', \"date\") >= TIMESTAMP '{start}' + INTERVAL 1 DAY)"
    )


BEST_SUBSCRIPTION_CTE = """best_sub AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (timezone('UTC', create_ts) AS create_ts, timezone('UTC', current_term_end) AS current_term_end),
      row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(lower(status) = 'active', false) DESC,
        create_ts DESC NULLS LAST, create_date DESC NULLS LAST, current_term_end DESC NULLS LAST,
        subscription_id DESC NULLS LAST) AS rn
    FROM subscriptions WHERE customer_id IS NOT NULL)
  WHERE rn = 1)"""


def enriched_cte(start: str = "2025-01-01", extra_where: str = "") -> str:
    """CTEs ``scan``, ``best_sub``, ``attempts_raw`` and ``enriched``."""
    card = card_sql("payment_method_details", "gateway_name")
    code = decline_code_sql("gateway", "decline_code", "error_detail_json")
    inv = json_text("raw_json", "$.linked_invoices[0].invoice_id")
    applied = json_epoch("raw_json", "$.linked_invoices[0].applied_at")
    return f"""{scan_cte(start)},
{BEST_SUBSCRIPTION_CTE},
attempts_raw AS (
  SELECT s.id AS txn_id, {inv} AS linked_invoice_id, {applied} AS applied_at, s.customer_id, s.updated_at, s.status,
    s.amount, s.gateway, {card['funding_type_norm']} AS funding_type_norm, {card['card_brand']} AS card_brand,
    {card['billing_zip']} AS billing_zip, {card['fill_zip_code']} AS fill_zip_code, {code} AS Decline_code_norm,
    {advice_sql('s.advice_code_group')} AS advice_code_group
  FROM scan s {extra_where}),
joined AS (
  SELECT a.*, {decline_type_sql('a.Decline_code_norm')} AS Decline_type_for_retry, b.card_status,
    b.billing_region AS billing_country, {domain_category_sql('b.email')} AS Domain_category
  FROM attempts_raw a LEFT JOIN best_sub b ON a.customer_id = b.customer_id
  WHERE a.linked_invoice_id IS NOT NULL),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY linked_invoice_id ORDER BY applied_at ASC NULLS LAST,
    updated_at ASC NULLS LAST, txn_id ASC NULLS LAST, status ASC NULLS LAST, amount ASC NULLS LAST,
    gateway ASC NULLS LAST, customer_id ASC NULLS LAST, Decline_code_norm ASC NULLS LAST, advice_code_group ASC NULLS LAST, card_brand ASC NULLS LAST,
    funding_type_norm ASC NULLS LAST, billing_zip ASC NULLS LAST) AS BIGINT) AS invoice_attempt_no
  FROM joined),
enriched AS (
  SELECT txn_id, linked_invoice_id, customer_id, updated_at, status, amount, gateway, card_status, billing_country,
    billing_zip, fill_zip_code, Domain_category, funding_type_norm, card_brand, Decline_code_norm, advice_code_group,
    Decline_type_for_retry, invoice_attempt_no,
    CAST(count(*) OVER (PARTITION BY linked_invoice_id) AS BIGINT) AS invoice_attempt_count,
    CAST(min(CASE WHEN lower(status) = 'success' THEN invoice_attempt_no END) OVER (PARTITION BY linked_invoice_id) AS BIGINT)
      AS invoice_success_attempt_no
  FROM numbered)"""


SOURCE_SCAN_SQL = f"WITH {scan_cte()} SELECT * FROM scan"

BEST_SUBSCRIPTION_SQL = f"""WITH {BEST_SUBSCRIPTION_CTE}
SELECT customer_id, subscription_id, status, create_ts, create_date, current_term_end, card_status, billing_region, email
FROM best_sub"""

INVOICE_LINK_EXTRACT_SQL = f"""SELECT id,
  {json_text('raw_json', '$.linked_invoices[0].invoice_id')} AS linked_invoice_id,
  {json_text('raw_json', '$.linked_invoices[0].invoice_status')} AS linked_invoice_status,
  {json_epoch('raw_json', '$.linked_invoices[0].applied_at')} AS linked_invoice_applied_at,
  {json_epoch('raw_json', '$.linked_invoices[0].invoice_date')} AS linked_invoice_date
FROM payment_transactions"""

_CARD = card_sql("payment_method_details", "gateway_name")
CARD_ATTRIBUTES_NORM_SQL = f"""SELECT id, {_CARD['funding_type_norm']} AS funding_type_norm, {_CARD['card_brand']} AS card_brand,
  {_CARD['billing_zip']} AS billing_zip, {_CARD['fill_zip_code']} AS fill_zip_code
FROM payment_transactions"""

EMAIL_DOMAIN_CATEGORY_SQL = f"""SELECT subscription_id, customer_id, {domain_category_sql('email')} AS Domain_category
FROM subscriptions"""

DECLINE_CODE_NORM_SQL = f"""SELECT id, {decline_code_sql('gateway', 'decline_code', 'error_detail_json')} AS Decline_code_norm
FROM payment_transactions"""

DECLINE_TYPE_SQL = f"""SELECT id, code AS Decline_code_norm, {decline_type_sql('code')} AS Decline_type_for_retry,
  {advice_sql('advice_code_group')} AS advice_code_group
FROM (SELECT *, {decline_code_sql('gateway', 'decline_code', 'error_detail_json')} AS code FROM payment_transactions)"""

ENRICHED_ATTEMPTS_SQL = f"WITH {enriched_cte()} SELECT * FROM enriched"

PREVIOUS_ATTEMPT_LAGS_SQL = f"""WITH {enriched_cte()},
lagged AS (
  SELECT linked_invoice_id, invoice_attempt_no, updated_at,
    lag(Decline_code_norm) OVER w AS prev_decline_code,
    lag(advice_code_group) OVER w AS prev_advice_code_group,
    lag(card_status) OVER w AS prev_card_status,
    lag(Decline_type_for_retry) OVER w AS prev_decline_type,
    lag(updated_at) OVER w AS prev_updated_at,
    min(updated_at) OVER (PARTITION BY linked_invoice_id) AS first_attempt_at
  FROM enriched
  WINDOW w AS (PARTITION BY linked_invoice_id ORDER BY updated_at ASC NULLS LAST, txn_id ASC NULLS LAST,
    invoice_attempt_no ASC))
SELECT linked_invoice_id, invoice_attempt_no, prev_decline_code, prev_advice_code_group, prev_card_status,
  prev_decline_type, prev_updated_at,
  (epoch_us(updated_at) - epoch_us(prev_updated_at)) / 3.6e9 AS time_since_prev_attempt,
  first_attempt_at,
  (epoch_us(updated_at) - epoch_us(first_attempt_at)) / 3.6e9 AS cumulative_delay_hours
FROM lagged"""


def active_sql(as_of: str = "2026-02-27 06:10:00", soft_only: bool = True, columns: str = "*") -> str:
    known = f"WHERE s.updated_at IS NOT NULL AND s.updated_at <= TIMESTAMP '{as_of}'"
    soft = "AND Decline_type_for_retry = 'Soft decline'" if soft_only else ""
    return f"""WITH {enriched_cte(extra_where=known)},
kept AS (
  SELECT * FROM enriched
  WHERE invoice_success_attempt_no IS NULL AND invoice_attempt_count < 12
    AND updated_at >= TIMESTAMP '{as_of}' - INTERVAL 5 DAY {soft}),
ranked AS (
  SELECT *, min(updated_at) OVER (PARTITION BY linked_invoice_id) AS first_attempt_at,
    row_number() OVER (PARTITION BY linked_invoice_id ORDER BY updated_at DESC NULLS LAST, txn_id DESC NULLS LAST,
      invoice_attempt_no DESC) AS rn
  FROM kept)
SELECT {columns} FROM ranked WHERE rn = 1"""


ACTIVE_INVOICES_SQL = active_sql(columns=(
    "linked_invoice_id, txn_id, updated_at, first_attempt_at, invoice_success_attempt_no, invoice_attempt_count, "
    "Decline_type_for_retry, Decline_code_norm, advice_code_group, card_status, invoice_attempt_no, amount, "
    "billing_country, gateway, funding_type_norm, card_brand, Domain_category, fill_zip_code, billing_zip"
))

ACTIVE_INVOICES_SHADOW_SQL = active_sql(soft_only=False, columns=(
    "linked_invoice_id, txn_id, customer_id, updated_at, first_attempt_at, status, amount, gateway, card_status, "
    "billing_country, billing_zip, fill_zip_code, Domain_category, funding_type_norm, card_brand, Decline_code_norm, "
    "advice_code_group, Decline_type_for_retry, invoice_attempt_no, invoice_attempt_count"
))


def _clean_unknown(x: str) -> str:
    return f"CASE WHEN {strip_sql(x)} IS NULL OR {strip_sql(x)} = '' THEN 'UNKNOWN' ELSE {strip_sql(x)} END"


PREVIOUS_STATE_SQL = active_sql(columns=(
    f"linked_invoice_id, {_clean_unknown('Decline_code_norm')} AS prev_decline_code, "
    f"{_clean_unknown('advice_code_group')} AS prev_advice_code_group, card_status AS prev_card_status, "
    f"{_clean_unknown('billing_country')} AS billing_country"
))

ATTEMPT_TIMEZONE_SQL = f"""WITH {enriched_cte()},
czone AS (
  SELECT country, coalesce(max(CASE WHEN kind = 'override' THEN timezone END),
                           max(CASE WHEN kind = 'base' THEN timezone END)) AS zone
  FROM country_zones GROUP BY country)
SELECT e.linked_invoice_id, e.invoice_attempt_no, e.billing_country, e.billing_zip,
  coalesce(CASE WHEN e.fill_zip_code = 'Zip Filled' THEN p.timezone END, c.zone, 'UTC') AS timezone
FROM enriched e
LEFT JOIN czone c ON upper(e.billing_country) = c.country
LEFT JOIN postal_zones p ON upper(e.billing_country) = p.country AND {strip_sql('e.billing_zip')} = p.postal
  AND e.fill_zip_code = 'Zip Filled'"""

INVOICE_OUTCOMES_SQL = f"""WITH {enriched_cte()}
SELECT linked_invoice_id AS invoice_id,
  CAST(max(CASE WHEN lower({strip_sql("coalesce(status, '')")}) = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS recovered,
  min(CASE WHEN lower({strip_sql("coalesce(status, '')")}) = 'success' THEN updated_at END) AS recovered_at,
  max(updated_at) AS last_attempt_at
FROM enriched WHERE updated_at >= TIMESTAMP '2026-02-10 00:00:00'
GROUP BY linked_invoice_id"""
