"""Active-invoice state maintained from a stream of payment transactions.

Transactions arrive in any order and batching, late and repeated rows
included. Spark's state store keeps each invoice's transactions; a micro-batch
runs the batch operators (enrichment against the static subscriptions, then the
active-invoice selection) over the invoices it has rows of, so the result always
equals the batch job over everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.operators.active import DEFAULT_AS_OF, known_at, select_active
from retry_analytics.operators.enrich import enriched_attempts, invoice_link_columns
from retry_analytics.streaming.common import stream_table
from retry_analytics.streaming.keyed import run_keyed

STATE_COLUMNS = [
    "linked_invoice_id", "txn_id", "updated_at", "first_attempt_at", "invoice_attempt_count", "Decline_code_norm",
    "advice_code_group", "card_status", "invoice_attempt_no", "amount",
]


STATE_SCHEMA = (
    "linked_invoice_id STRING, txn_id STRING, updated_at TIMESTAMP, first_attempt_at TIMESTAMP, "
    "invoice_attempt_count BIGINT, Decline_code_norm STRING, advice_code_group STRING, card_status STRING, "
    "invoice_attempt_no BIGINT, amount DOUBLE"
)


def run_latest_state(
    spark: SparkSession,
    tables_dir: str,
    subscriptions: DataFrame,
    out_dir: str,
    as_of=DEFAULT_AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Active invoices at ``as_of`` over all transactions streamed so far."""

    def active(transactions: DataFrame) -> DataFrame:
        return select_active(enriched_attempts(subscriptions, known_at(transactions, as_of)), as_of).select(*STATE_COLUMNS)

    source = stream_table(spark, tables_dir, "payment_transactions", files_per_batch)
    invoice = invoice_link_columns(F.col("raw_json"))["linked_invoice_id"]
    return run_keyed(source, invoice, active, "linked_invoice_id", out_dir, STATE_SCHEMA)
