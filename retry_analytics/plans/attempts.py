"""Shared plan fragments: localized attempts, training rows and serving rows.

Every fragment is a lazy DataFrame built from the raw tables; jobs compose
them, so a job's whole data work is one plan that Catalyst prunes and
pushes down as a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.operators.active import (
    DEFAULT_AS_OF,
    active_attempts,
    select_active,
    with_previous_state,
)
from retry_analytics.operators.enrich import DEFAULT_START, enriched_attempts
from retry_analytics.operators.features import serving_features, training_rows
from retry_analytics.operators.timezones import with_local_time, with_timezone
from retry_analytics.sources.tables import Tables


def attempts(t: Tables, start=DEFAULT_START) -> DataFrame:
    return enriched_attempts(t.subscriptions, t.payment_transactions, start)


def zoned(df: DataFrame, t: Tables, country_col: str = "billing_country") -> DataFrame:
    return with_timezone(df, t.country_zones, t.postal_zones, country_col=country_col)


def localized_attempts(t: Tables, start=DEFAULT_START) -> DataFrame:
    """Enriched attempts with their zone and local wall-clock fields."""
    return with_local_time(zoned(attempts(t, start), t))


def training_table(t: Tables, start=DEFAULT_START) -> DataFrame:
    """Training rows (features, label) keeping keys, update time, zone and local hour."""
    return training_rows(localized_attempts(t, start))


def active_table(t: Tables, as_of=DEFAULT_AS_OF, soft_only: bool = True) -> DataFrame:
    """Latest kept attempt per invoice at ``as_of`` (see :func:`select_active`)."""
    return select_active(active_attempts(t.subscriptions, t.payment_transactions, as_of), as_of, soft_only=soft_only)


def serving_table(t: Tables, as_of=DEFAULT_AS_OF, soft_only: bool = True, local_clock: bool = True) -> DataFrame:
    """The 21 features of every active invoice at ``as_of``.

    ``local_clock`` reads calendar features on the invoice's zone (found from
    the raw billing country and postal code); otherwise on the UTC clock.
    """
    prev = with_previous_state(active_table(t, as_of, soft_only))
    if local_clock:
        prev = zoned(prev, t, country_col="raw_billing_country")
        return serving_features(prev, as_of, zone_col="timezone")
    return serving_features(prev, as_of, zone_col=None)


def shadow_serving_table(t: Tables, as_of) -> DataFrame:
    """Shadow variant: every kept invoice (hard declines too), UTC clock, with customer id."""
    return serving_table(t, as_of, soft_only=False, local_clock=False)


def holdout_rows(training: DataFrame, holdout_start) -> DataFrame:
    from retry_analytics.operators.splits import _midnight

    return training.where(F.col("updated_at") >= F.lit(_midnight(holdout_start)))
