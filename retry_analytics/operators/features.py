"""Model features: training matrix, serving rows and candidate retry slots.

One definition of the 21 features serves training (one row per retry after
a soft decline) and scoring (one row per active invoice, then one per
candidate delay). Calendar features come from the local wall clock of the
attempt's zone; all arithmetic is built-in column expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.functions.columns import (
    add_hours,
    clean_category,
    cyclic_features,
    days_in_month,
    fractional_hour,
    hours_between,
    local_wall_clock,
    payday_distance,
)
from retry_analytics.functions.zones import valid_zone

CATEGORICAL_FEATURES = [
    "prev_decline_code", "prev_advice_code_group", "billing_country", "gateway", "funding_type_norm",
    "card_brand", "prev_card_status", "Domain_category",
]
NUMERIC_FEATURES = [
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "day_sin", "day_cos", "dist_to_payday", "log_charge_amount",
    "is_debit", "amt_per_attempt", "time_since_prev_attempt", "cumulative_delay_hours", "invoice_attempt_no",
]
# The 21 model inputs in their stored order.
FEATURES = [
    "prev_decline_code", "prev_advice_code_group", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "day_sin",
    "day_cos", "dist_to_payday", "log_charge_amount", "is_debit", "amt_per_attempt", "time_since_prev_attempt",
    "cumulative_delay_hours", "billing_country", "gateway", "funding_type_norm", "card_brand", "prev_card_status",
    "Domain_category", "invoice_attempt_no",
]
# Delays (hours) of the production slot grid: 24, 28, ..., 120.
DEFAULT_DELAYS = list(range(24, 121, 4))


def _time_ordered():
    return Window.partitionBy("linked_invoice_id").orderBy(
        F.col("updated_at").asc_nulls_last(), F.col("txn_id").asc_nulls_last(), F.col("invoice_attempt_no").asc()
    )


def with_previous_attempt(attempts: DataFrame) -> DataFrame:
    """Previous attempt's decline code, advice group, card status, type and time.

    "Previous" follows ``updated_at`` then ``txn_id`` (nulls last), not the
    attempt number. Adds hours since the previous attempt and since the
    invoice's first attempt.
    """
    w = _time_ordered()
    inv = Window.partitionBy("linked_invoice_id")
    df = attempts.withColumns(
        {
            "prev_decline_code": F.lag("Decline_code_norm").over(w),
            "prev_advice_code_group": F.lag("advice_code_group").over(w),
            "prev_card_status": F.lag("card_status").over(w),
            "prev_decline_type": F.lag("Decline_type_for_retry").over(w),
            "prev_updated_at": F.lag("updated_at").over(w),
            "_has_prev": F.lag(F.lit(True)).over(w),
            "first_attempt_at": F.min("updated_at").over(inv),
        }
    )
    return df.withColumns(
        {
            "time_since_prev_attempt": hours_between("updated_at", "prev_updated_at"),
            "cumulative_delay_hours": hours_between("updated_at", "first_attempt_at"),
        }
    )


def previous_attempt_lags(attempts: DataFrame) -> DataFrame:
    return with_previous_attempt(attempts).select(
        "linked_invoice_id", "invoice_attempt_no", "prev_decline_code", "prev_advice_code_group", "prev_card_status",
        "prev_decline_type", "prev_updated_at", "time_since_prev_attempt", "first_attempt_at", "cumulative_delay_hours",
    )


def amount_features(amount, attempt_no, funding) -> dict:
    return {
        "log_charge_amount": F.log1p(amount),
        "is_debit": F.coalesce((F.lower(funding) == "debit").cast("long"), F.lit(0).cast("long")),
        "amt_per_attempt": amount / (attempt_no + 1),
    }


def training_rows(localized_attempts: DataFrame) -> DataFrame:
    """All training rows with features, label and the columns splits need.

    Input: enriched attempts with ``localized_time`` and local calendar
    fields. Keeps attempts whose previous attempt exists and was a soft
    decline; the label is ``status == 'success'`` exactly.
    """
    df = with_previous_attempt(localized_attempts).where(
        F.col("_has_prev") & (F.col("prev_decline_type") == "Soft decline")
    )
    day = F.col("local_day_of_month")
    feats = cyclic_features(
        F.col("local_hour").cast("double"),
        F.col("local_day_of_week").cast("double"),
        day.cast("double"),
        days_in_month(F.col("localized_time")),
    )
    feats["dist_to_payday"] = payday_distance(day)
    feats.update(amount_features(F.col("amount"), F.col("invoice_attempt_no"), F.col("funding_type_norm")))
    feats["is_success"] = F.coalesce((F.col("status") == "success").cast("int"), F.lit(0))
    return df.withColumns(feats)


TRAINING_COLUMNS = ["linked_invoice_id"] + FEATURES + ["is_success"]


def training_features(localized_attempts: DataFrame) -> DataFrame:
    return training_rows(localized_attempts).select(*TRAINING_COLUMNS)


def sanitize(df: DataFrame) -> DataFrame:
    """Model-input cleaning: categories null or 'nan' → 'UNKNOWN'; numbers null/NaN/±inf → 0."""
    out = {}
    for c in CATEGORICAL_FEATURES:
        out[c] = F.when(F.col(c).isNull() | (F.col(c) == "nan"), F.lit("UNKNOWN")).otherwise(F.col(c))
    for c in NUMERIC_FEATURES:
        dtype = dict(df.dtypes)[c]
        x = F.col(c)
        if dtype in ("double", "float"):
            bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
            out[c] = F.when(bad, F.lit(0.0)).otherwise(x)
        else:
            out[c] = F.coalesce(x, F.lit(0).cast(dtype))
    return df.withColumns(out)


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def serving_features(previous_state_rows: DataFrame, as_of, zone_col: str | None = "timezone") -> DataFrame:
    """The 21 features of each active invoice at ``as_of``.

    Calendar fields come from ``as_of`` on the invoice's local clock (zone
    validated, unknown → UTC; ``zone_col=None`` uses UTC) with a fractional
    hour. Hours since the last and the first attempt are measured to
    ``as_of``; a missing amount counts as 0; categories are trimmed with
    blanks as 'UNKNOWN'. Keeps ``timezone``, ``updated_at`` and
    ``first_attempt_at`` for slot expansion.
    """
    spark = previous_state_rows.sparkSession
    as_of_lit = F.lit(_ts(as_of)).cast("timestamp")
    zone = valid_zone(spark, F.col(zone_col)) if zone_col else F.lit("UTC")
    df = previous_state_rows.withColumn("timezone", zone).withColumn("_as_of", as_of_lit)
    local = local_wall_clock(F.col("_as_of"), F.col("timezone"))
    df = df.withColumn("_local", local)
    feats = calendar_features(F.col("_local"))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    feats.update(amount_features(amount, F.col("invoice_attempt_no"), F.col("funding_type_norm")))
    feats["time_since_prev_attempt"] = F.coalesce(hours_between("_as_of", "updated_at"), F.lit(0.0))
    feats["cumulative_delay_hours"] = F.coalesce(hours_between("_as_of", "first_attempt_at"), F.lit(0.0))
    for c in CATEGORICAL_FEATURES:
        feats[c] = clean_category(F.col(c))
    feats["invoice_attempt_no"] = F.coalesce(F.col("invoice_attempt_no"), F.lit(0).cast("long"))
    df = df.withColumns(feats)
    return df.select(
        F.col("linked_invoice_id").alias("invoice_id"), *FEATURES, "timezone", "updated_at", "first_attempt_at",
        *[c for c in ("customer_id",) if c in df.columns],
    )


def calendar_features(local) -> dict:
    """Cyclic hour (fractional), weekday, day of month and payday distance."""
    day = F.dayofmonth(local)
    feats = cyclic_features(fractional_hour(local), F.weekday(local).cast("double"), day.cast("double"), days_in_month(local))
    feats["dist_to_payday"] = payday_distance(day)
    return feats


def candidate_slots(serving: DataFrame, as_of, delays: Sequence[int] = DEFAULT_DELAYS, zone_col: str | None = "timezone") -> DataFrame:
    """One row per invoice and candidate delay, with the 21 features.

    ``slot_at = as_of + delay`` is added on the UTC time line and then read
    on the invoice's clock, so daylight-saving changes move the local hour.
    ``time_since_prev_attempt`` is the delay itself; hours since the first
    attempt are measured to ``slot_at``; the other 12 features are copied.
    The grid is a literal array exploded per row, so no data moves.
    """
    as_of_lit = F.lit(_ts(as_of)).cast("timestamp")
    grid = F.array(*[F.lit(int(d)) for d in delays])
    df = serving.select("*", F.posexplode(grid).alias("_pos", "delay_hours"))
    df = df.withColumns(
        {
            "slot_idx": (F.col("_pos") + 1).cast("int"),
            "delay_hours": F.col("delay_hours").cast("int"),
            "slot_at": add_hours(as_of_lit, F.col("delay_hours")),
        }
    )
    zone = F.col(zone_col) if zone_col else F.lit("UTC")
    local = local_wall_clock(F.col("slot_at"), zone)
    feats = calendar_features(local)
    feats["time_since_prev_attempt"] = F.col("delay_hours").cast("double")
    feats["cumulative_delay_hours"] = F.coalesce(hours_between("slot_at", "first_attempt_at"), F.col("delay_hours").cast("double"))
    return df.withColumns(feats).drop("_pos")


CANDIDATE_COLUMNS = [
    "invoice_id", "slot_idx", "delay_hours", "slot_at", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "day_sin",
    "day_cos", "dist_to_payday", "time_since_prev_attempt", "cumulative_delay_hours",
]
