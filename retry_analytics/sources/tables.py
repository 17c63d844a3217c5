"""Input tables: fixed read schemas and checked columns.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema (no inference, so a drifting file fails loudly or reads the
same way every time) and checks the required columns by name before any plan
is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retry_analytics.session import use_utc

SCHEMAS: dict[str, str] = {
    "subscriptions": (
        "subscription_id STRING, customer_id STRING, status STRING, create_ts TIMESTAMP, create_date DATE, "
        "current_term_end TIMESTAMP, card_status STRING, billing_region STRING, email STRING"
    ),
    "payment_transactions": (
        "id STRING, customer_id STRING, subscription_id STRING, date TIMESTAMP, updated_at TIMESTAMP, "
        "status STRING, amount DOUBLE, gateway STRING, gateway_name STRING, decline_code STRING, "
        "advice_code_group STRING, raw_json STRING, payment_method_details STRING, error_detail_json STRING"
    ),
    "shadow_log": (
        "inference_run_id STRING, invoice_id STRING, customer_id STRING, inference_run_at TIMESTAMP, "
        "model_version_id STRING, current_attempt_no BIGINT, snapshot_hour INT, days_into_dunning DOUBLE, "
        "suggested_optimal_retry_at TIMESTAMP, suggested_max_prob DOUBLE, raw_features_snapshot STRING"
    ),
    "dunning_schedule": (
        "invoice_id STRING, optimal_retry_at_utc TIMESTAMP, attempt_number BIGINT, max_prob DOUBLE, "
        "inference_run_id STRING, created_at TIMESTAMP, status STRING, model_version_id STRING, retry_date DATE"
    ),
    "trigger_history": (
        "invoice_id STRING, optimal_retry_at_utc TIMESTAMP, triggered_at TIMESTAMP, idempotency_key STRING, "
        "api_response_status BIGINT, error_message STRING, status STRING, message STRING, txn_id STRING, "
        "attempt_number BIGINT, comment_status STRING"
    ),
    "api_responses": "idempotency_key STRING, http_status INT, body STRING",
    "status_responses": "invoice_id STRING, http_status INT, body STRING",
    "status_map": "provider_status STRING, status STRING",
    "country_zones": "country STRING, timezone STRING, kind STRING",
    "postal_zones": "country STRING, postal STRING, timezone STRING",
}

# Columns a job cannot run without; optional ones may be absent in old files.
REQUIRED: dict[str, tuple[str, ...]] = {
    "subscriptions": ("subscription_id", "customer_id", "status", "create_ts", "card_status", "billing_region", "email"),
    "payment_transactions": (
        "id", "customer_id", "subscription_id", "date", "updated_at", "status", "amount", "gateway", "gateway_name",
        "decline_code", "advice_code_group", "raw_json", "payment_method_details", "error_detail_json",
    ),
    "shadow_log": ("inference_run_id", "invoice_id", "inference_run_at", "suggested_max_prob", "raw_features_snapshot"),
    "dunning_schedule": ("invoice_id", "optimal_retry_at_utc", "attempt_number", "status", "retry_date"),
    "trigger_history": ("invoice_id", "triggered_at", "idempotency_key", "error_message"),
    "api_responses": ("idempotency_key", "http_status", "body"),
    "status_responses": ("invoice_id", "http_status", "body"),
    "status_map": ("provider_status", "status"),
    "country_zones": ("country", "timezone", "kind"),
    "postal_zones": ("country", "postal", "timezone"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


class MissingColumnsError(ValueError):
    """An input lacks columns the job needs."""


def check_columns(df: DataFrame, required, what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    The file's own column list (footer metadata only) is checked for the
    required columns first; then the data is read with the fixed schema so
    types never depend on inference.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    on_disk = spark.read.parquet(path).columns
    missing = [c for c in REQUIRED.get(name, ()) if c not in on_disk]
    if missing:
        raise MissingColumnsError(f"{name} at {path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema_of(name)).parquet(path)


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]
