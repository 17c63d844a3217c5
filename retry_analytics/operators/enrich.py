"""From raw billing tables to the enriched attempt fact table.

Transactions are scanned with a pushed-down date bound, their JSON columns
are parsed once each, customers are joined to their single best
subscription, and every invoice-linked attempt is numbered within its
invoice. All per-invoice work shares one hash partitioning on the invoice id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.functions.columns import (
    strip_ws,
    variant_text,
    variant_string,
    variant_whole_seconds,
)
from retry_analytics.functions.lookups import (
    CARD_BRAND_ALIASES,
    DECLINE_CODE_MAP,
    EMAIL_PROVIDERS,
    HARD_DECLINE_CODES,
    literal_map,
)
from retry_analytics.operators.joins import skew_safe_left_join
from retry_analytics.sources.tables import check_columns

DEFAULT_START = dt.date(2025, 1, 1)


def _day_after(start) -> dt.datetime:
    if isinstance(start, str):
        start = dt.date.fromisoformat(start[:10])
    if isinstance(start, dt.datetime):
        start = start.date()
    return dt.datetime.combine(start + dt.timedelta(days=1), dt.time())


def source_scan(transactions: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Transactions whose UTC calendar date is strictly after ``start``.

    Written as ``date >= start + 1 day`` so the bound reaches the Parquet
    scan as a pushed filter; null dates drop out. Repeated rows stay.
    """
    check_columns(transactions, ("id", "customer_id", "date", "updated_at", "status"), "payment_transactions")
    return transactions.where(F.col("date") >= F.lit(_day_after(start)))


SUBSCRIPTION_COLUMNS = [
    "customer_id", "subscription_id", "status", "create_ts", "create_date", "current_term_end", "card_status",
    "billing_region", "email",
]


def best_subscription(subscriptions: DataFrame) -> DataFrame:
    """One subscription per customer: active first, then the newest.

    Order: lower-cased status equal to 'active' first, then ``create_ts``,
    ``create_date``, ``current_term_end`` and ``subscription_id``, all
    descending with nulls last. ``row_number() == 1`` lets Spark plan a
    group limit before the shuffle, so each customer ships one row per task.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.coalesce(F.lower("status") == "active", F.lit(False)).desc(),
        F.col("create_ts").desc_nulls_last(),
        F.col("create_date").desc_nulls_last(),
        F.col("current_term_end").desc_nulls_last(),
        F.col("subscription_id").desc_nulls_last(),
    )
    return (
        subscriptions.where(F.col("customer_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(*SUBSCRIPTION_COLUMNS)
    )


def domain_category(email: Column) -> Column:
    """E-mail domain category: first provider substring found, else 'Work'."""
    at = F.instr(email, "@")
    domain = F.when(at > 0, F.lower(email.substr(at + 1, F.length(email))))
    out = None
    for needle, label in EMAIL_PROVIDERS:
        cond = F.coalesce(domain.contains(needle), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("Work"))


def email_domain_category(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", "customer_id", domain_category(F.col("email")).alias("Domain_category"))


def invoice_link_columns(raw_json: Column) -> dict[str, Column]:
    """The first linked invoice of a transaction's raw JSON.

    The JSON is parsed once into a variant; fields are read by path and their
    JSON type is checked, so objects or arrays where text is expected, and
    fractional or textual epoch values, give null instead of odd text.
    """
    v = F.try_parse_json(raw_json)
    base = "$.linked_invoices[0]"
    return {
        "linked_invoice_id": variant_text(v, f"{base}.invoice_id"),
        "linked_invoice_status": variant_text(v, f"{base}.invoice_status"),
        "linked_invoice_applied_at": variant_whole_seconds(v, f"{base}.applied_at"),
        "linked_invoice_date": variant_whole_seconds(v, f"{base}.invoice_date"),
    }


def invoice_link_extract(transactions: DataFrame) -> DataFrame:
    return transactions.select("id", *[c.alias(n) for n, c in invoice_link_columns(F.col("raw_json")).items()])


def card_columns(payment_method_details: Column, gateway_name: Column) -> dict[str, Column]:
    """Funding type, brand and postal code from the payment-method JSON."""
    v = F.try_parse_json(payment_method_details)
    funding = variant_text(v, "$.card.funding_type")
    brand = variant_text(v, "$.card.brand")
    zip_ = variant_text(v, "$.card.billing_zip")
    lf = F.lower(funding)
    is_prepaid = (
        F.coalesce(F.lower(gateway_name).contains("adyen"), F.lit(False))
        & lf.isNotNull()
        & ~lf.isin("credit", "debit")
    )
    b = F.lower(strip_ws(brand))
    return {
        "funding_type_norm": F.when(is_prepaid, F.lit("prepaid")).otherwise(funding),
        "card_brand": F.coalesce(F.try_element_at(literal_map(CARD_BRAND_ALIASES), b), b),
        "billing_zip": zip_,
        "fill_zip_code": F.when(zip_.isNotNull() & (zip_ != ""), F.lit("Zip Filled")).otherwise(F.lit("Zip not filled")),
    }


def card_attributes_norm(transactions: DataFrame) -> DataFrame:
    cols = card_columns(F.col("payment_method_details"), F.col("gateway_name"))
    return transactions.select("id", *[c.alias(n) for n, c in cols.items()])


def decline_code_column(gateway: Column, decline_code: Column, error_detail_json: Column) -> Column:
    """Canonical decline code: mapped gateway text, passed through, or 'unknown'."""
    message = variant_text(F.try_parse_json(error_detail_json), "$.decline_message")
    raw = F.lower(F.when(F.lower(gateway) == "adyen", message).otherwise(decline_code))
    return F.coalesce(F.try_element_at(literal_map(DECLINE_CODE_MAP), raw), raw, F.lit("unknown"))


def decline_type_column(code: Column) -> Column:
    return F.when(code.isin(*HARD_DECLINE_CODES), F.lit("Hard decline")).otherwise(F.lit("Soft decline"))


def advice_group_column(advice: Column) -> Column:
    return F.coalesce(F.lower(strip_ws(advice)), F.lit("unknown"))


def decline_code_norm(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "id",
        decline_code_column(F.col("gateway"), F.col("decline_code"), F.col("error_detail_json")).alias("Decline_code_norm"),
    )


def decline_type(transactions: DataFrame) -> DataFrame:
    code = decline_code_column(F.col("gateway"), F.col("decline_code"), F.col("error_detail_json"))
    return transactions.select(
        "id",
        code.alias("Decline_code_norm"),
        decline_type_column(code).alias("Decline_type_for_retry"),
        advice_group_column(F.col("advice_code_group")).alias("advice_code_group"),
    )


# Columns that order two versions of one transaction recorded at the same instant.
VERSION_TIEBREAK = [
    "status", "amount", "gateway", "customer_id", "Decline_code_norm", "advice_code_group", "card_brand",
    "funding_type_norm", "billing_zip",
]

ENRICHED_COLUMNS = [
    "txn_id", "linked_invoice_id", "customer_id", "updated_at", "status", "amount", "gateway", "card_status",
    "billing_country", "billing_zip", "fill_zip_code", "Domain_category", "funding_type_norm", "card_brand",
    "Decline_code_norm", "advice_code_group", "Decline_type_for_retry", "invoice_attempt_no",
    "invoice_attempt_count", "invoice_success_attempt_no",
]


def enriched_attempts(
    subscriptions: DataFrame,
    transactions: DataFrame,
    start=DEFAULT_START,
    keep_applied_at: bool = False,
) -> DataFrame:
    """The central fact table: one row per invoice-linked attempt.

    Transactions after ``start`` with a linked invoice are normalised
    (card, decline, advice group), left-joined to the customer's best
    subscription, then numbered per invoice by applied time, update time and
    id (nulls last). Attempt number, attempt count and first success number
    are three windows over one ``linked_invoice_id`` partitioning.
    """
    check_columns(subscriptions, ("subscription_id", "customer_id", "status", "card_status", "billing_region", "email"), "subscriptions")
    txns = source_scan(transactions, start)
    link = invoice_link_columns(F.col("raw_json"))
    card = card_columns(F.col("payment_method_details"), F.col("gateway_name"))
    code = decline_code_column(F.col("gateway"), F.col("decline_code"), F.col("error_detail_json"))
    attempts = (
        txns.select(
            F.col("id").alias("txn_id"),
            link["linked_invoice_id"].alias("linked_invoice_id"),
            link["linked_invoice_applied_at"].alias("applied_at"),
            "customer_id", "updated_at", "status", "amount", "gateway",
            *[c.alias(n) for n, c in card.items()],
            code.alias("Decline_code_norm"),
            advice_group_column(F.col("advice_code_group")).alias("advice_code_group"),
        )
        .where(F.col("linked_invoice_id").isNotNull())
        .withColumn("Decline_type_for_retry", decline_type_column(F.col("Decline_code_norm")))
    )
    best = best_subscription(subscriptions).select(
        "customer_id", "card_status", F.col("billing_region").alias("billing_country"), "email"
    )
    # The category is taken after the join: a customer without a subscription counts as 'Work'.
    joined = skew_safe_left_join(attempts, best, "customer_id", ["txn_id", "updated_at"]).withColumn(
        "Domain_category", domain_category(F.col("email"))
    )
    inv = Window.partitionBy("linked_invoice_id")
    ordered = inv.orderBy(
        F.col("applied_at").asc_nulls_last(), F.col("updated_at").asc_nulls_last(), F.col("txn_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in VERSION_TIEBREAK],
    )
    numbered = joined.withColumn("invoice_attempt_no", F.row_number().over(ordered).cast("long"))
    out = numbered.withColumns(
        {
            "invoice_attempt_count": F.count(F.lit(1)).over(inv),
            "invoice_success_attempt_no": F.min(
                F.when(F.lower("status") == "success", F.col("invoice_attempt_no"))
            ).over(inv),
        }
    )
    cols = ENRICHED_COLUMNS + (["applied_at"] if keep_applied_at else [])
    return out.select(*cols)
