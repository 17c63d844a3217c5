"""Hourly dispatch: from the retry schedule to an outbox and an audit log.

Spark decides what should be sent and writes it down; it never calls the
payment service itself, because a retried or speculative task would repeat a
charge request. Recorded responses (one table keyed like the outbox) are
turned into audit rows afterwards. Every random choice is a keyed hash, so a
rerun of the same hour makes the same decisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.functions.columns import strip_ws, uniform, uniform_int, variant_string, variant_text
from retry_analytics.functions.lookups import NON_CALL_MARKERS, NOT_IMPLEMENTED_MESSAGE, SUCCESS_MESSAGE
from retry_analytics.functions.ordering import global_running
from retry_analytics.operators.features import _ts
from retry_analytics.operators.joins import broadcast_if_small

DEFAULT_DUE_AS_OF = dt.datetime(2026, 2, 27, 14, 20)
VELOCITY_DAYS = 7
VELOCITY_CAP = 3
JITTER_SECONDS = 1800.0
CALLS_PER_MINUTE = 50
MESSAGE_CHARS = 500

TRIGGER_LOG_COLUMNS = [
    "invoice_id", "optimal_retry_at_utc", "triggered_at", "idempotency_key", "api_response_status", "error_message",
    "status", "message", "txn_id", "attempt_number", "comment_status",
]
TRIGGER_LOG_SCHEMA = (
    "invoice_id STRING, optimal_retry_at_utc TIMESTAMP, triggered_at TIMESTAMP, idempotency_key STRING, "
    "api_response_status BIGINT, error_message STRING, status STRING, message STRING, txn_id STRING, "
    "attempt_number BIGINT, comment_status STRING"
)


def hour_start(as_of) -> dt.datetime:
    t = _ts(as_of)
    return t.replace(minute=0, second=0, microsecond=0)


def due_retries(schedule: DataFrame, as_of=DEFAULT_DUE_AS_OF) -> DataFrame:
    """Schedule rows due in the UTC hour of ``as_of`` with status 'PENDING' or null.

    The ``retry_date`` test lets a date-partitioned schedule read a single
    partition; the half-open hour range does the exact selection. Nothing is
    deduplicated: an invoice scheduled by several runs is due several times.
    """
    h = hour_start(as_of)
    status_ok = F.col("status").isNull() | (F.col("status") == "PENDING")
    return schedule.where(
        (F.col("retry_date") == F.lit(h.date()))
        & (F.col("optimal_retry_at_utc") >= F.lit(h))
        & (F.col("optimal_retry_at_utc") < F.lit(h + dt.timedelta(hours=1)))
        & status_ok
    )


def traffic_split(due: DataFrame, pct: float = 100.0, seed: int = 42) -> DataFrame:
    """Keep a random ``max(1, floor(n × pct / 100))`` of the ``n`` due rows.

    ``pct`` of 100 or more keeps everything and 0 or less keeps nothing.
    Rows are ranked by a keyed hash of all their columns (a global ranking
    without a single-task window) and the first k are kept; the count n is a
    one-row aggregate joined by broadcast.
    """
    if pct >= 100:
        return due
    if pct <= 0:
        return due.limit(0)
    cols = due.columns
    keyed = due.withColumn("_u", uniform_int(seed, *cols))
    ranked = global_running(keyed, [F.col("_u"), *[F.col(c) for c in cols]], rank_col="_rank")
    n = due.agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(float(pct)) / F.lit(100.0)))
    return ranked.crossJoin(F.broadcast(n)).where(F.col("_rank") <= k).select(*cols)


def real_calls(history: DataFrame) -> DataFrame:
    """Audit rows that record an actual payment call (markers of dry runs and caps excluded)."""
    return history.where(F.col("error_message").isNull() | ~F.col("error_message").isin(*NON_CALL_MARKERS))


def rolling_retry_counts(due: DataFrame, history: DataFrame, as_of=DEFAULT_DUE_AS_OF, days: int = VELOCITY_DAYS) -> DataFrame:
    """Real retry calls per due invoice with ``triggered_at`` in [as_of − days, as_of].

    The history is cut to the window first (a pushed-down range), then
    semi-joined to the due invoices, which are few per hour and broadcast
    after a size check; invoices without calls get 0.
    """
    t = _ts(as_of)
    ids = broadcast_if_small(due.select("invoice_id").distinct())
    calls = (
        real_calls(history)
        .where(F.col("triggered_at").between(F.lit(t - dt.timedelta(days=days)), F.lit(t)))
        .join(ids, "invoice_id", "left_semi")
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("retry_count_7d"))
    )
    return ids.join(calls, "invoice_id", "left").select(
        "invoice_id", F.coalesce("retry_count_7d", F.lit(0)).cast("long").alias("retry_count_7d")
    )


def velocity_cap(due: DataFrame, counts: DataFrame, cap: int = VELOCITY_CAP) -> DataFrame:
    """Each due row with its 7-day call count and ``capped = count ≥ cap``."""
    joined = due.join(broadcast_if_small(counts), "invoice_id", "left")
    n = F.coalesce(F.col("retry_count_7d"), F.lit(0)).cast("long")
    return joined.select(
        "invoice_id", "optimal_retry_at_utc", "attempt_number", n.alias("retry_count_7d"),
        (n >= F.lit(cap)).alias("capped"),
    )


def idempotency_key(invoice_id, attempt_number, at) -> F.Column:
    """'invoice|attempt|yyyy-MM-ddTHH:00:00Z' of the UTC hour of ``at``."""
    hour = F.date_format(F.date_trunc("hour", at), "yyyy-MM-dd'T'HH':00:00Z'")
    return F.concat_ws("|", invoice_id, attempt_number.cast("string"), hour)


def model_vs_reality(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per model version and UTC day, how often real retry calls succeeded and how likely the model had thought it.

    A call takes version and score from the schedule row of its idempotency key that was the latest created by then.
    Calls and schedule rows of a key are put in one order for that, so no call is paired with all of them.
    """
    ok = F.coalesce(F.col("api_response_status") == 200, F.lit(False)).alias("ok")
    calls = real_calls(history).select("idempotency_key", F.col("triggered_at").alias("at"), ok)
    key = idempotency_key(F.col("invoice_id"), F.col("attempt_number"), F.col("optimal_retry_at_utc"))
    planned = schedule.where("created_at is not null").select(
        key.alias("idempotency_key"), F.col("created_at").alias("at"), F.struct("max_prob", "model_version_id").alias("plan")
    )
    in_time = Window.partitionBy("idempotency_key").orderBy("at", F.col("ok").isNotNull(), "plan.max_prob", "plan.model_version_id")
    latest = F.last("plan", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    matched = calls.unionByName(planned, allowMissingColumns=True).withColumn("plan", latest).where("ok is not null")
    scored = F.col("plan.max_prob").isNotNull()
    counted = matched.groupBy(
        F.coalesce("plan.model_version_id", F.lit("unknown")).alias("model_version_id"), F.to_date("at").alias("trigger_date")
    ).agg(
        F.count("*").alias("calls"), F.count_if("ok").alias("succeeded"), F.count_if(scored).alias("scored"),
        F.avg("plan.max_prob").alias("mean_predicted"), F.count_if(scored & F.col("ok")).alias("scored_succeeded"),
    )
    return counted.select(
        "model_version_id", "trigger_date", "calls", "succeeded", (F.col("succeeded") / F.col("calls")).alias("success_rate"),
        "scored", "mean_predicted", (F.col("mean_predicted") - F.try_divide("scored_succeeded", "scored")).alias("gap"),
    )


def idempotent_outbox(capped_rows: DataFrame) -> DataFrame:
    """One row per idempotency key; capped when any of its rows is capped."""
    keyed = capped_rows.withColumn(
        "idempotency_key", idempotency_key(F.col("invoice_id"), F.col("attempt_number"), F.col("optimal_retry_at_utc"))
    )
    return keyed.groupBy("idempotency_key").agg(
        F.min("invoice_id").alias("invoice_id"),
        F.min("attempt_number").alias("attempt_number"),
        F.min(F.date_trunc("hour", "optimal_retry_at_utc")).alias("scheduled_hour"),
        F.min("optimal_retry_at_utc").alias("optimal_retry_at_utc"),
        F.bool_or("capped").alias("capped"),
    )


def outbox_send_times(
    outbox: DataFrame,
    as_of=DEFAULT_DUE_AS_OF,
    jitter_seconds: float = JITTER_SECONDS,
    calls_per_minute: int = CALLS_PER_MINUTE,
    seed: int = 42,
    cumulative: bool = True,
) -> DataFrame:
    """``not_before`` send times for uncapped keys, replacing in-process sleeps.

    Keys are put in a random order (keyed hash); each waits a uniform random
    jitter plus ``60 / calls_per_minute`` seconds after the previous one, the
    first after ``as_of``. With ``cumulative=False`` each key waits from
    ``as_of`` alone. The running sum is a distributed prefix sum.
    """
    t = _ts(as_of)
    gap = 60.0 / calls_per_minute
    rows = outbox.where(~F.col("capped")).select(
        "idempotency_key",
        uniform_int(seed, "idempotency_key").alias("_order"),
        (uniform(f"{seed}|wait", "idempotency_key") * F.lit(float(jitter_seconds)) + F.lit(gap)).alias("_wait"),
    )
    ranked = global_running(rows, [F.col("_order"), F.col("idempotency_key")], {"_waited": F.col("_wait")}, rank_col="send_order")
    waited = F.col("_waited") if cumulative else F.col("_wait")
    micros = F.unix_micros(F.lit(t).cast("timestamp")) + F.round(waited * 1e6).cast("long")
    return ranked.select("idempotency_key", "send_order", F.timestamp_micros(micros).alias("not_before"))


def response_normalize(responses: DataFrame) -> DataFrame:
    """Normalised message and transaction id of each recorded payment response.

    200: a fixed success message and the body's trimmed ``transaction.id``
    (empty when absent). Otherwise the first of: ``message`` when it is a
    JSON string, ``transaction.error_text`` when it is a JSON string, the
    first 500 characters of a non-empty body, 'HTTP <status>'.
    """
    v = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    txn = variant_text(v, "$.transaction.id")
    txn_id = F.when(is_object & txn.isNotNull() & (txn != ""), strip_ws(txn)).otherwise(F.lit(""))
    message = F.coalesce(
        F.when(is_object, variant_string(v, "$.message")),
        F.when(is_object, variant_string(v, "$.transaction.error_text")),
        F.when(F.col("body").isNotNull() & (F.col("body") != ""), F.substring("body", 1, MESSAGE_CHARS)),
        F.concat(F.lit("HTTP "), F.col("http_status").cast("string")),
    )
    ok = F.col("http_status") == 200
    return responses.select(
        "idempotency_key",
        "http_status",
        F.when(ok, F.lit(SUCCESS_MESSAGE)).otherwise(message).alias("message"),
        F.when(ok, txn_id).otherwise(F.lit("")).alias("txn_id"),
    )


def one_response_per_key(normalized: DataFrame) -> DataFrame:
    """A single recorded response per key (the smallest by status, then message)."""
    best = F.min_by(F.struct("http_status", "message", "txn_id"), F.struct("http_status", "message", "txn_id"))
    return normalized.groupBy("idempotency_key").agg(best.alias("r")).select(
        "idempotency_key", "r.http_status", "r.message", "r.txn_id"
    )


def trigger_audit_rows(outbox: DataFrame, responses: DataFrame | None, as_of, dry_run: bool = False) -> DataFrame:
    """One audit row per outbox key.

    Status by precedence: VELOCITY_CAP_7D (capped), DRY_RUN, then the
    recorded response: Success on 200, Failed otherwise, Error when no
    response was recorded. ``error_message`` is the message except on
    success; ``triggered_at`` is the run time.
    """
    t = _ts(as_of)
    if responses is not None:
        resp = one_response_per_key(response_normalize(responses))
        joined = outbox.join(resp, "idempotency_key", "left")
    else:
        joined = outbox.withColumns(
            {"http_status": F.lit(None).cast("int"), "message": F.lit(None).cast("string"), "txn_id": F.lit(None).cast("string")}
        )
    has_resp = F.col("http_status").isNotNull()
    sent = ~F.col("capped") & F.lit(not dry_run)
    status = (
        F.when(F.col("capped"), F.lit("VELOCITY_CAP_7D"))
        .when(F.lit(dry_run), F.lit("DRY_RUN"))
        .when(has_resp & (F.col("http_status") == 200), F.lit("Success"))
        .when(has_resp, F.lit("Failed"))
        .otherwise(F.lit("Error"))
    )
    message = (
        F.when(F.col("capped"), F.lit("VELOCITY_CAP_7D"))
        .when(F.lit(dry_run), F.lit("DRY_RUN"))
        .when(has_resp, F.col("message"))
        .otherwise(F.lit(NOT_IMPLEMENTED_MESSAGE))
    )
    out = joined.withColumns({"_status": status, "_message": message})
    return out.select(
        "invoice_id",
        "optimal_retry_at_utc",
        F.lit(t).cast("timestamp").alias("triggered_at"),
        "idempotency_key",
        F.when(sent, F.col("http_status")).cast("long").alias("api_response_status"),
        F.when(F.col("_status") != "Success", F.col("_message")).alias("error_message"),
        F.col("_status").alias("status"),
        F.col("_message").alias("message"),
        F.when(sent & has_resp, F.col("txn_id")).alias("txn_id"),
        F.col("attempt_number").cast("long").alias("attempt_number"),
        F.lit(None).cast("string").alias("comment_status"),
    )


def trigger_run_summary(log_rows: DataFrame) -> DataFrame:
    """Total, dry-run, capped, successful and failed (Failed or Error) rows of one run."""
    s = F.col("status")
    return log_rows.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(s == "DRY_RUN").cast("long").alias("dry_run"),
        F.count_if(s == "VELOCITY_CAP_7D").cast("long").alias("capped"),
        F.count_if(s == "Success").cast("long").alias("success"),
        F.count_if(s.isin("Failed", "Error")).cast("long").alias("failed"),
    )


def invoice_status_resolve(status_responses: DataFrame, status_map: DataFrame) -> DataFrame:
    """Canonical invoice status of each recorded status lookup.

    Blank ids are skipped. 200: ``invoice.status`` lower-cased with '-' as
    '_', looked up in the mapping (broadcast after a size check); absent or
    unmapped gives 'unknown'. 404: 'cancelled'. Anything else: 'unknown'.
    """
    rows = status_responses.where(F.col("invoice_id").isNotNull() & (strip_ws(F.col("invoice_id")) != ""))
    provider = F.translate(F.lower(F.get_json_object(F.col("body"), "$.invoice.status")), "-", "_")
    keyed = rows.withColumn("_provider_status", F.when(F.col("http_status") == 200, provider))
    mapping = broadcast_if_small(
        status_map.select(F.col("provider_status").alias("_provider_status"), F.col("status").alias("_mapped"))
    )
    joined = keyed.join(mapping, "_provider_status", "left")
    status = (
        F.when(F.col("http_status") == 200, F.coalesce(F.col("_mapped"), F.lit("unknown")))
        .when(F.col("http_status") == 404, F.lit("cancelled"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select("invoice_id", "http_status", status.alias("status"))
