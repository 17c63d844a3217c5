"""Intake of raw transactions: one current version of each, with those set aside that later jobs would misread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import json_type, strip_ws
from retry_analytics.sources.tables import check_columns

INTAKE_COLUMNS = ["id", "customer_id", "date", "updated_at", "status", "amount", "row_count", "rejected_for"]
VERSION_ORDER = ["updated_at", "date", "status", "amount", "customer_id", "raw_json"]


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object.

    The parser stops at the end of the first value, so the text is parsed
    inside a list and inside an object: whatever follows the value breaks one
    of them or adds to the list.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_object = json_type(F.try_variant_get(listed, "$[0]", "variant")).startswith("OBJECT")
    return F.coalesce(held.isNotNull() & is_object & alone, F.lit(False))


def current_versions(transactions: DataFrame) -> DataFrame:
    """The current version of every transaction id, with ``row_count`` and ``rejected_for``.

    A version still in progress gives way to any other; then the latest update
    wins. ``rejected_for`` names the first fault: no update time, no status,
    or raw JSON that is cut off or no object. It is null for a sound version.
    """
    check_columns(transactions, ("id", *VERSION_ORDER), "payment_transactions")
    settled = F.coalesce(F.lower(strip_ws(F.col("status"))) != "in_progress", F.lit(True))
    rest = [c for c in transactions.columns if c not in ("id", *VERSION_ORDER)]
    # The order comes first in the version itself, so the greatest struct is the current version.
    version = F.struct(settled.alias("settled"), *VERSION_ORDER, *rest)
    latest = transactions.groupBy("id").agg(F.max(version).alias("v"), F.count("*").alias("row_count"))
    rows = latest.select("id", *[F.col("v")[c].alias(c) for c in transactions.columns if c != "id"], "row_count")
    fault = (
        F.when(F.col("updated_at").isNull(), "updated_at")
        .when(F.coalesce(strip_ws(F.col("status")), F.lit("")) == "", "status")
        .when(F.col("raw_json").isNotNull() & ~is_json_object(F.col("raw_json")), "raw_json")
    )
    return rows.select(*transactions.columns, "row_count", fault.alias("rejected_for"))


def take_in(transactions: DataFrame, location: str) -> DataFrame:
    """Write sound versions to ``location/accepted`` and the others, with their fault, to ``location/quarantine``.

    Returns what was decided for every id. Both tables come from one stored
    pass over the transactions, ``location/versions``, split by fault.
    """
    current_versions(transactions).write.parquet(f"{location}/versions")
    versions = transactions.sparkSession.read.parquet(f"{location}/versions")
    versions.where("rejected_for is null").select(transactions.columns).write.parquet(f"{location}/accepted")
    versions.where("rejected_for is not null").write.parquet(f"{location}/quarantine")
    return versions.select(INTAKE_COLUMNS)
