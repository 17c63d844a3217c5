"""Reference SQL (DuckDB dialect) for the time-zone and training-feature queries (see :mod:`features`)."""

from __future__ import annotations

from retry_analytics.operators.enrich_sql import enriched_cte, strip_sql

ZONED_CTE = f"""{enriched_cte()},
czone AS (
  SELECT country, coalesce(max(CASE WHEN kind = 'override' THEN timezone END),
                           max(CASE WHEN kind = 'base' THEN timezone END)) AS zone
  FROM country_zones GROUP BY country),
zoned AS (
  SELECT e.*, coalesce(CASE WHEN e.fill_zip_code = 'Zip Filled' THEN p.timezone END, c.zone, 'UTC') AS found_zone
  FROM enriched e
  LEFT JOIN czone c ON upper(e.billing_country) = c.country
  LEFT JOIN postal_zones p ON upper(e.billing_country) = p.country AND {strip_sql('e.billing_zip')} = p.postal
    AND e.fill_zip_code = 'Zip Filled'),
localized AS (
  SELECT *, timezone(zone, timezone('UTC', updated_at)) AS localized_time
  FROM (SELECT z.*, CASE WHEN found_zone IN (SELECT name FROM pg_timezone_names()) THEN found_zone ELSE 'UTC' END AS zone
        FROM zoned z))"""

LOCAL_TIME_FEATURES_SQL = f"""WITH {ZONED_CTE}
SELECT linked_invoice_id, invoice_attempt_no, zone AS timezone, localized_time,
  CAST(day(localized_time) AS INTEGER) AS local_day_of_month, CAST(hour(localized_time) AS INTEGER) AS local_hour,
  CAST(isodow(localized_time) - 1 AS INTEGER) AS local_day_of_week
FROM localized"""

_TWO_PI = "(2 * pi())"

TRAINING_CTE = f"""{ZONED_CTE},
lagged AS (
  SELECT *, lag(Decline_code_norm) OVER w AS prev_decline_code, lag(advice_code_group) OVER w AS prev_advice_code_group,
    lag(card_status) OVER w AS prev_card_status, lag(Decline_type_for_retry) OVER w AS prev_decline_type,
    lag(updated_at) OVER w AS prev_updated_at, lag(1) OVER w AS has_prev,
    min(updated_at) OVER (PARTITION BY linked_invoice_id) AS first_attempt_at,
    CAST(day(localized_time) AS DOUBLE) AS d, CAST(hour(localized_time) AS DOUBLE) AS h,
    CAST(isodow(localized_time) - 1 AS DOUBLE) AS wd, CAST(day(last_day(localized_time)) AS DOUBLE) AS month_days
  FROM localized
  WINDOW w AS (PARTITION BY linked_invoice_id ORDER BY updated_at ASC NULLS LAST, txn_id ASC NULLS LAST, invoice_attempt_no ASC)),
train_rows AS (
  SELECT linked_invoice_id, prev_decline_code, prev_advice_code_group,
    sin({_TWO_PI} * h / 24) AS hour_sin, cos({_TWO_PI} * h / 24) AS hour_cos,
    sin({_TWO_PI} * wd / 7) AS dow_sin, cos({_TWO_PI} * wd / 7) AS dow_cos,
    sin({_TWO_PI} * (d - 1) / month_days) AS day_sin, cos({_TWO_PI} * (d - 1) / month_days) AS day_cos,
    CAST(least(abs(d - 1), abs(d - 15), abs(d - 30)) AS DOUBLE) AS dist_to_payday,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_charge_amount,
    CAST(CASE WHEN lower(funding_type_norm) = 'debit' THEN 1 ELSE 0 END AS BIGINT) AS is_debit,
    amount / (invoice_attempt_no + 1) AS amt_per_attempt,
    (epoch_us(updated_at) - epoch_us(prev_updated_at)) / 3.6e9 AS time_since_prev_attempt,
    (epoch_us(updated_at) - epoch_us(first_attempt_at)) / 3.6e9 AS cumulative_delay_hours,
    billing_country, gateway, funding_type_norm, card_brand, prev_card_status, Domain_category, invoice_attempt_no,
    CAST(CASE WHEN status = 'success' THEN 1 ELSE 0 END AS INTEGER) AS is_success, updated_at
  FROM lagged WHERE has_prev IS NOT NULL AND prev_decline_type = 'Soft decline')"""

TRAINING_COLUMNS = (
    "linked_invoice_id, prev_decline_code, prev_advice_code_group, hour_sin, hour_cos, dow_sin, dow_cos, day_sin, day_cos, "
    "dist_to_payday, log_charge_amount, is_debit, amt_per_attempt, time_since_prev_attempt, cumulative_delay_hours, "
    "billing_country, gateway, funding_type_norm, card_brand, prev_card_status, Domain_category, invoice_attempt_no, is_success"
)

TRAINING_FEATURES_SQL = f"WITH {TRAINING_CTE} SELECT {TRAINING_COLUMNS} FROM train_rows"

_CATS = ["prev_decline_code", "prev_advice_code_group", "billing_country", "gateway", "funding_type_norm", "card_brand",
         "prev_card_status", "Domain_category"]
_NUMS = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "day_sin", "day_cos", "dist_to_payday", "log_charge_amount",
         "amt_per_attempt", "time_since_prev_attempt", "cumulative_delay_hours"]
_REPLACE = ", ".join(
    [f"CASE WHEN {c} IS NULL OR {c} = 'nan' THEN 'UNKNOWN' ELSE {c} END AS {c}" for c in _CATS]
    + [f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END AS {c}" for c in _NUMS]
    + ["coalesce(is_debit, 0) AS is_debit", "coalesce(invoice_attempt_no, 0) AS invoice_attempt_no"]
)
MODEL_INPUT_SANITIZE_SQL = f"WITH {TRAINING_CTE}, clean AS (SELECT * REPLACE ({_REPLACE}) FROM train_rows) SELECT {TRAINING_COLUMNS} FROM clean"


def _flags(bounds: dict) -> str:
    t = "updated_at"
    m = {k: f"TIMESTAMP '{v} 00:00:00'" for k, v in bounds.items()}
    live = f"({t} >= {m['global_start']} AND {t} < {m['holdout_start']})"
    return (
        f"coalesce({live} AND {t} BETWEEN {m['global_start']} AND {m['train_end']}, false) AS in_train, "
        f"coalesce({live} AND {t} BETWEEN {m['cal_start']} AND {m['cal_end']}, false) AS in_cal, "
        f"coalesce({live} AND {t} BETWEEN {m['val_start']} AND {m['val_end']}, false) AS in_val"
    )


FIXED = {"global_start": "2025-01-02", "train_end": "2026-01-31", "cal_start": "2026-02-01", "cal_end": "2026-02-14",
         "val_start": "2026-02-15", "val_end": "2026-02-28", "holdout_start": "2026-03-01"}
ROLLING = {"global_start": "2025-01-02", "train_end": "2026-02-04", "cal_start": "2026-02-04", "cal_end": "2026-02-18",
           "val_start": "2026-02-19", "val_end": "2026-02-28", "holdout_start": "2026-03-01"}

TEMPORAL_SPLIT_SQL = f"WITH {TRAINING_CTE} SELECT linked_invoice_id, invoice_attempt_no, updated_at, {_flags(FIXED)} FROM train_rows"

ROLLING_SPLIT_SQL = (
    f"WITH {TRAINING_CTE} SELECT linked_invoice_id, invoice_attempt_no, updated_at, {_flags(ROLLING)}, "
    + ", ".join(f"'{v}' AS {k}" for k, v in ROLLING.items())
    + " FROM train_rows"
)

TRAILING_HOLDOUT_SPLIT_SQL = f"""WITH {TRAINING_CTE}, mx AS (SELECT max(updated_at) AS m FROM train_rows)
SELECT linked_invoice_id, invoice_attempt_no, updated_at,
  CASE WHEN updated_at >= m - INTERVAL 30 DAY THEN 'holdout'
       WHEN updated_at >= m - INTERVAL 60 DAY AND updated_at < m - INTERVAL 30 DAY THEN 'validation' ELSE 'train' END AS split
FROM train_rows, mx"""

QUANTILE_TIME_SPLIT_SQL = f"""WITH {TRAINING_CTE}, cut AS (SELECT quantile_cont(epoch_us(updated_at), 0.8) AS c FROM train_rows)
SELECT linked_invoice_id, invoice_attempt_no, updated_at,
  CASE WHEN epoch_us(updated_at) < c THEN 'train' ELSE 'test' END AS split
FROM train_rows, cut"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {TRAINING_CTE},
counts AS (SELECT is_success, count(*) AS n FROM train_rows GROUP BY is_success)
SELECT r.linked_invoice_id, r.invoice_attempt_no, r.is_success, CAST((SELECT max(n) FROM counts) AS DOUBLE) / c.n AS weight
FROM train_rows r JOIN counts c ON r.is_success = c.is_success"""


def _clean(x: str) -> str:
    s = strip_sql(x)
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN 'UNKNOWN' ELSE {s} END"


def serving_sql(as_of: str = "2026-02-27 06:10:00") -> str:
    from retry_analytics.operators.enrich_sql import active_sql

    active = active_sql(as_of=as_of)
    t = f"TIMESTAMP '{as_of}'"
    return f"""WITH active AS ({active}),
czone AS (
  SELECT country, coalesce(max(CASE WHEN kind = 'override' THEN timezone END),
                           max(CASE WHEN kind = 'base' THEN timezone END)) AS zone
  FROM country_zones GROUP BY country),
zoned AS (
  SELECT a.*, coalesce(CASE WHEN a.fill_zip_code = 'Zip Filled' THEN p.timezone END, c.zone, 'UTC') AS found_zone
  FROM active a
  LEFT JOIN czone c ON upper(a.billing_country) = c.country
  LEFT JOIN postal_zones p ON upper(a.billing_country) = p.country AND {strip_sql('a.billing_zip')} = p.postal
    AND a.fill_zip_code = 'Zip Filled'),
local AS (
  SELECT z.*, timezone(CASE WHEN found_zone IN (SELECT name FROM pg_timezone_names()) THEN found_zone ELSE 'UTC' END,
                       timezone('UTC', {t})) AS lt
  FROM zoned z),
parts AS (
  SELECT *, hour(lt) + minute(lt) / 60.0 + second(lt) / 3600.0 AS h, CAST(isodow(lt) - 1 AS DOUBLE) AS wd,
    CAST(day(lt) AS DOUBLE) AS d, CAST(day(last_day(lt)) AS DOUBLE) AS month_days, coalesce(amount, 0.0) AS amt
  FROM local)
SELECT linked_invoice_id AS invoice_id, {_clean('Decline_code_norm')} AS prev_decline_code,
  {_clean('advice_code_group')} AS prev_advice_code_group,
  sin({_TWO_PI} * h / 24) AS hour_sin, cos({_TWO_PI} * h / 24) AS hour_cos,
  sin({_TWO_PI} * wd / 7) AS dow_sin, cos({_TWO_PI} * wd / 7) AS dow_cos,
  sin({_TWO_PI} * (d - 1) / month_days) AS day_sin, cos({_TWO_PI} * (d - 1) / month_days) AS day_cos,
  CAST(least(abs(d - 1), abs(d - 15), abs(d - 30)) AS DOUBLE) AS dist_to_payday,
  CASE WHEN amt > -1 THEN ln(1 + amt) END AS log_charge_amount,
  CAST(CASE WHEN lower(funding_type_norm) = 'debit' THEN 1 ELSE 0 END AS BIGINT) AS is_debit,
  amt / (invoice_attempt_no + 1) AS amt_per_attempt,
  coalesce((epoch_us({t}) - epoch_us(updated_at)) / 3.6e9, 0.0) AS time_since_prev_attempt,
  coalesce((epoch_us({t}) - epoch_us(first_attempt_at)) / 3.6e9, 0.0) AS cumulative_delay_hours,
  {_clean('billing_country')} AS billing_country, {_clean('gateway')} AS gateway,
  {_clean('funding_type_norm')} AS funding_type_norm, {_clean('card_brand')} AS card_brand,
  {_clean('card_status')} AS prev_card_status, {_clean('Domain_category')} AS Domain_category,
  coalesce(invoice_attempt_no, 0) AS invoice_attempt_no
FROM parts"""


SERVING_FEATURES_SQL = serving_sql()


def candidate_slots_sql(as_of: str = "2026-02-27 06:10:00") -> str:
    serving = serving_sql(as_of)
    t = f"TIMESTAMP '{as_of}'"
    head, _, _ = serving.rpartition("SELECT linked_invoice_id AS invoice_id")
    return f"""{head}, slots AS (
  SELECT p.*, s.slot_idx, s.delay_hours, {t} + to_hours(s.delay_hours) AS slot_at
  FROM parts p, (SELECT CAST(i + 1 AS INTEGER) AS slot_idx, CAST(24 + 4 * i AS INTEGER) AS delay_hours FROM range(25) r(i)) s),
slot_local AS (
  SELECT *, timezone(CASE WHEN found_zone IN (SELECT name FROM pg_timezone_names()) THEN found_zone ELSE 'UTC' END,
                     timezone('UTC', slot_at)) AS st
  FROM slots),
slot_parts AS (
  SELECT *, hour(st) + minute(st) / 60.0 + second(st) / 3600.0 AS sh, CAST(isodow(st) - 1 AS DOUBLE) AS swd,
    CAST(day(st) AS DOUBLE) AS sd, CAST(day(last_day(st)) AS DOUBLE) AS smd
  FROM slot_local)
SELECT linked_invoice_id AS invoice_id, slot_idx, delay_hours, slot_at,
  sin({_TWO_PI} * sh / 24) AS hour_sin, cos({_TWO_PI} * sh / 24) AS hour_cos,
  sin({_TWO_PI} * swd / 7) AS dow_sin, cos({_TWO_PI} * swd / 7) AS dow_cos,
  sin({_TWO_PI} * (sd - 1) / smd) AS day_sin, cos({_TWO_PI} * (sd - 1) / smd) AS day_cos,
  CAST(least(abs(sd - 1), abs(sd - 15), abs(sd - 30)) AS DOUBLE) AS dist_to_payday,
  CAST(delay_hours AS DOUBLE) AS time_since_prev_attempt,
  coalesce((epoch_us(slot_at) - epoch_us(first_attempt_at)) / 3.6e9, CAST(delay_hours AS DOUBLE)) AS cumulative_delay_hours
FROM slot_parts"""


CANDIDATE_SLOTS_SQL = candidate_slots_sql()
