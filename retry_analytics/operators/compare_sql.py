"""Reference SQL (DuckDB dialect) for the shadow-versus-actual queries (see :mod:`compare`)."""

from __future__ import annotations

from retry_analytics.operators.enrich_sql import enriched_cte, json_text, strip_sql

START = "2026-02-10 00:00:00"
SHADOW_COLUMNS = [
    "inference_run_id", "customer_id", "inference_run_at", "model_version_id", "current_attempt_no", "snapshot_hour",
    "days_into_dunning", "suggested_optimal_retry_at", "suggested_max_prob", "raw_features_snapshot",
]
PREV = {"prev_decline_code": "Decline_code_norm", "prev_advice_code_group": "advice_code_group", "prev_card_status": "card_status"}


def _view(fn: str) -> str:
    sign = "-" if fn == "arg_min" else ""
    cols = ",\n    ".join(
        f"arg_max({c}, struct_pack(t := {sign}epoch_us(inference_run_at), v := {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in SHADOW_COLUMNS
    )
    return f"SELECT invoice_id,\n    {cols}\n  FROM sl GROUP BY invoice_id"


SHADOW_CTE = f"""sl AS (
  SELECT * REPLACE (timezone('UTC', inference_run_at) AS inference_run_at,
    timezone('UTC', suggested_optimal_retry_at) AS suggested_optimal_retry_at)
  FROM shadow_log WHERE invoice_id IS NOT NULL),
first_view AS ({_view('arg_min')}),
latest_view AS ({_view('arg_max')})"""


def outcome_ctes() -> str:
    status = "coalesce(status, '')"
    ok = f"lower({strip_sql(status)}) = 'success'"
    return f"""{enriched_cte()},
orows AS (SELECT * FROM enriched WHERE updated_at >= TIMESTAMP '{START}'),
outcomes AS (
  SELECT linked_invoice_id AS invoice_id, CAST(max(CASE WHEN {ok} THEN 1 ELSE 0 END) AS BIGINT) AS recovered,
    min(CASE WHEN {ok} THEN updated_at END) AS recovered_at, max(updated_at) AS last_attempt_at
  FROM orows GROUP BY linked_invoice_id),
pre_ranked AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.linked_invoice_id
    ORDER BY o.updated_at DESC, o.txn_id DESC, o.invoice_attempt_no DESC) AS rn
  FROM orows o JOIN outcomes c ON o.linked_invoice_id = c.invoice_id
  WHERE o.updated_at IS NOT NULL AND (c.recovered_at IS NULL OR o.updated_at < c.recovered_at)),
pre AS (
  SELECT c.invoice_id,
    {', '.join(f"coalesce(p.{src}, 'unknown') AS {dst}" for dst, src in PREV.items())}
  FROM outcomes c LEFT JOIN (SELECT * FROM pre_ranked WHERE rn = 1) p ON c.invoice_id = p.linked_invoice_id)"""


def _backfill(col: str) -> str:
    joined = f"pre.{col}"
    snap = json_text("v.raw_features_snapshot", f"$.{col}")
    picked = f"coalesce(CASE WHEN {joined} IS NULL OR {strip_sql(joined)} = '' THEN {snap} ELSE {joined} END, 'unknown')"
    v = strip_sql(picked)
    return f"CASE WHEN {v} = '' THEN 'unknown' ELSE {v} END"


def _amount(doc: str) -> str:
    t = f"json_type({doc}, '$.log_charge_amount')"
    return (
        f"CASE WHEN json_valid({doc}) AND {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN exp(CAST(json_extract({doc}, '$.log_charge_amount') AS DOUBLE)) - 1 END"
    )


def comparison_cte(view: str = "latest_view", deciles: bool = True) -> str:
    """CTEs up to ``cmp``: one row per shadowed invoice of ``view`` with every comparison column."""
    dec = (
        """edges AS (
  SELECT list_sort(list_distinct(quantile_cont(suggested_max_prob, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
    AS e FROM base WHERE suggested_max_prob IS NOT NULL),
cmp AS (
  SELECT b.*, CASE WHEN b.suggested_max_prob IS NOT NULL AND len(edges.e) > 1
    THEN CAST(len(list_filter(edges.e[2:len(edges.e) - 1], lambda x: x < b.suggested_max_prob)) AS INTEGER) END AS decile
  FROM base b, edges)"""
        if deciles
        else "cmp AS (SELECT b.*, CAST(NULL AS INTEGER) AS decile FROM base b)"
    )
    return f"""{outcome_ctes()},
{SHADOW_CTE},
view_joined AS (
  SELECT v.invoice_id, v.inference_run_at, v.suggested_optimal_retry_at, v.suggested_max_prob,
    CAST(coalesce(o.recovered, 0) AS BIGINT) AS recovered, o.recovered_at, o.last_attempt_at,
    {_backfill('prev_decline_code')} AS prev_decline_code,
    {_backfill('prev_advice_code_group')} AS prev_advice_code_group,
    {_backfill('prev_card_status')} AS prev_card_status,
    {_amount('v.raw_features_snapshot')} AS invoice_amount
  FROM {view} v LEFT JOIN outcomes o ON v.invoice_id = o.invoice_id LEFT JOIN pre ON v.invoice_id = pre.invoice_id),
rated AS (SELECT j.*, avg(CAST(recovered AS DOUBLE)) OVER () AS rate FROM view_joined j),
base AS (
  SELECT *,
    CASE WHEN recovered = 1 AND recovered_at >= inference_run_at
      THEN (epoch_us(recovered_at) - epoch_us(suggested_optimal_retry_at)) / 3.6e9 END AS hours_suggested_to_recovered
  FROM rated),
{dec}"""


COMPARISON_SELECT = """SELECT invoice_id, inference_run_at, suggested_optimal_retry_at, suggested_max_prob, recovered, recovered_at,
  last_attempt_at, prev_decline_code, prev_advice_code_group, prev_card_status, hours_suggested_to_recovered,
  3.0 * rate AS high_prob_threshold_used,
  coalesce(recovered = 0 AND suggested_max_prob IS NOT NULL AND suggested_max_prob > 3.0 * rate, false) AS high_prob_missed,
  decile,
  coalesce(recovered = 1 AND abs(hours_suggested_to_recovered) <= 6, false) AS recovered_within_top1_window,
  coalesce(recovered = 1 AND abs(hours_suggested_to_recovered) <= 6, false) AS recovered_within_6h,
  coalesce(recovered = 1 AND abs(hours_suggested_to_recovered) <= 12, false) AS recovered_within_12h,
  coalesce(recovered = 1 AND abs(hours_suggested_to_recovered) <= 24, false) AS recovered_within_24h,
  invoice_amount,
  coalesce(invoice_amount, 0.0) * (coalesce(suggested_max_prob, 0.0) - rate) AS ev_lift
FROM cmp"""

SHADOW_COMPARISON_SQL = f"WITH {comparison_cte()} {COMPARISON_SELECT}"


def over_comparison(select: str) -> str:
    """A query over the comparison table, available as ``c``."""
    return f"WITH {comparison_cte()}, c AS ({COMPARISON_SELECT}) {select}"


SHADOW_FIRST_LAST_SQL = f"""WITH {SHADOW_CTE}
SELECT invoice_id, 'first' AS view, {', '.join(SHADOW_COLUMNS)} FROM first_view
UNION ALL
SELECT invoice_id, 'latest' AS view, {', '.join(SHADOW_COLUMNS)} FROM latest_view"""

PRE_RECOVERY_ATTEMPT_SQL = f"WITH {outcome_ctes()} SELECT * FROM pre"

SNAPSHOT_BACKFILL_SQL = f"""WITH {comparison_cte(deciles=False)}
SELECT invoice_id, prev_decline_code, prev_advice_code_group, prev_card_status, invoice_amount FROM view_joined"""

SCORE_DECILES_SQL = over_comparison("SELECT invoice_id, suggested_max_prob, decile FROM c WHERE suggested_max_prob IS NOT NULL")

DECILE_STATS_SQL = over_comparison(
    """SELECT decile, count(*) AS count, CAST(sum(recovered) AS BIGINT) AS recovered, avg(suggested_max_prob) AS mean_predicted,
  sum(recovered) / count(*) AS actual_rate, abs(avg(suggested_max_prob) - sum(recovered) / count(*)) AS abs_gap
FROM c WHERE decile IS NOT NULL GROUP BY decile"""
)

TOP_DECILE_LIFT_SQL = over_comparison(
    """SELECT avg(CASE WHEN decile = 9 THEN CAST(recovered AS DOUBLE) END) AS top_rate, avg(CAST(recovered AS DOUBLE)) AS rate,
  avg(CASE WHEN decile = 9 THEN CAST(recovered AS DOUBLE) END) / nullif(avg(CAST(recovered AS DOUBLE)), 0) AS lift
FROM c"""
)

DECLINE_CODE_MATRIX_SQL = over_comparison(
    """SELECT prev_decline_code, count(*) AS n, CAST(sum(recovered) AS BIGINT) AS recovered, sum(recovered) / count(*) AS recovery_rate,
  avg(CASE WHEN recovered = 1 THEN hours_suggested_to_recovered END) AS mean_ttr_h
FROM c GROUP BY prev_decline_code"""
)

TEMPORAL_PROXIMITY_SQL = over_comparison(
    """SELECT w AS window_hours, CAST(count_if(abs(r.hours_suggested_to_recovered) <= w) AS BIGINT) AS within,
  CAST(count(r.invoice_id) AS BIGINT) AS total,
  CASE WHEN count(r.invoice_id) > 0 THEN 100.0 * count_if(abs(r.hours_suggested_to_recovered) <= w) / count(r.invoice_id)
    ELSE 0.0 END AS pct
FROM (SELECT unnest([6, 12, 24]) AS w) ws LEFT JOIN (SELECT * FROM c WHERE recovered = 1) r ON true
GROUP BY w"""
)

HIGH_VALUE_MISSED_SQL = over_comparison(
    """SELECT 3.0 AS factor, 3.0 * avg(CAST(recovered AS DOUBLE)) AS threshold,
  CAST(count_if(recovered = 0 AND suggested_max_prob IS NOT NULL AND suggested_max_prob > high_prob_threshold_used) AS BIGINT) AS missed
FROM c"""
)

EV_LIFT_SQL = over_comparison(
    """SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(suggested_max_prob IS NOT NULL) AS BIGINT) AS n_scored,
  coalesce(sum(coalesce(ev_lift, 0.0)), 0.0) AS total_ev_lift,
  coalesce(sum(CASE WHEN suggested_max_prob IS NOT NULL THEN coalesce(ev_lift, 0.0) END), 0.0) AS scored_ev_lift
FROM c"""
)

SHADOW_COVERAGE_SQL = over_comparison(
    """SELECT l.*, s.* FROM
  (SELECT CAST(count(*) AS BIGINT) AS n_log_rows, CAST(count(DISTINCT invoice_id) AS BIGINT) AS n_invoices,
     CAST(count(DISTINCT inference_run_at) AS BIGINT) AS n_runs, timezone('UTC', min(inference_run_at)) AS first_run_at,
     timezone('UTC', max(inference_run_at)) AS last_run_at FROM shadow_log) l,
  (SELECT CAST(count_if(suggested_max_prob IS NOT NULL) AS BIGINT) AS n_scored, CAST(coalesce(sum(recovered), 0) AS BIGINT) AS n_recovered,
     CAST(count_if(recovered = 1 AND hours_suggested_to_recovered IS NOT NULL) AS BIGINT) AS n_valid_ttr FROM c) s"""
)


def _dual(view: str, name: str) -> str:
    return f"""SELECT '{name}' AS view, CAST(count(*) AS BIGINT) AS n, avg(CAST(recovered AS DOUBLE)) AS recovery_rate,
  avg(CASE WHEN recovered = 1 THEN hours_suggested_to_recovered END) AS mean_ttr_hours
FROM (WITH {comparison_cte(view, deciles=False)} SELECT * FROM cmp)"""


DUAL_PATH_SUMMARY_SQL = f"{_dual('first_view', 'first')}\nUNION ALL\n{_dual('latest_view', 'latest')}"

RETRY_TIMING_EFFECT_SQL = f"""WITH {enriched_cte()}, tried AS (
    SELECT linked_invoice_id AS invoice_id, txn_id, max(updated_at) AS at,
           max((lower(trim(coalesce(status, ''))) = 'success')::int) AS ok
    FROM enriched GROUP BY ALL
),
near AS (
    SELECT t.ok, abs(epoch_us(t.at) - epoch_us(s.suggested_optimal_retry_at)) / 3.6e9 AS hours, s.suggested_max_prob AS score,
           row_number() OVER (PARTITION BY t.invoice_id, t.txn_id ORDER BY
               abs(epoch_us(t.at) - epoch_us(s.suggested_optimal_retry_at)), s.suggested_max_prob DESC NULLS LAST) AS place
    FROM tried t JOIN shadow_log s ON s.invoice_id = t.invoice_id AND s.inference_run_at < t.at AND s.suggested_optimal_retry_at IS NOT NULL
),
bands(distance_band, low, high) AS (VALUES ('0-6h', -1, 6), ('6-12h', 6, 12), ('12-24h', 12, 24), ('over 24h', 24, 1e12))
SELECT distance_band, count(ok) AS attempts, coalesce(sum(ok), 0)::bigint AS succeeded, avg(ok) AS success_rate, avg(score) AS mean_predicted
FROM bands LEFT JOIN near ON place = 1 AND hours > low AND hours <= high GROUP BY distance_band
"""
