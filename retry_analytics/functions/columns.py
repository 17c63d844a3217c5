"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(later, earlier) -> Column:
    """Exact signed hours from ``earlier`` to ``later`` (fractions kept)."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(MICROS_PER_HOUR)


def add_hours(ts, hours) -> Column:
    """Instant ``ts`` plus a number of hours, added on the UTC time line."""
    return F.timestamp_micros(
        F.unix_micros(col_(ts)) + (col_(hours).cast("double") * MICROS_PER_HOUR).cast("long")
    )


def round_to_hour(ts) -> Column:
    """Round an instant to the nearest whole hour, halves to the even hour."""
    return F.timestamp_seconds((F.rint(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_HOUR)) * 3600).cast("long"))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def clean_category(c, missing: str = "UNKNOWN") -> Column:
    """Trimmed text; null or empty becomes ``missing``."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == ""), F.lit(missing)).otherwise(s)


def uniform(seed, *keys) -> Column:
    """A reproducible uniform draw in [0, 1) from a seed and key columns.

    ``md5`` of the joined keys, first 32 bits as an integer, over 2^32. The
    same keys always give the same value, so a retried or speculative task
    draws the same numbers and results do not depend on partitioning.
    """
    parts = [F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("double") / F.lit(
        4294967296.0
    )


def uniform_int(seed, *keys) -> Column:
    """The 32-bit integer behind :func:`uniform`, for tie-free orderings."""
    parts = [F.lit(str(seed))] + [col_(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("long")


def json_type(variant: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(variant)


def variant_text(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text; null for objects, arrays and JSON null."""
    node = F.try_variant_get(v, path, "variant")
    t = json_type(node)
    return F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID")), F.try_variant_get(v, path, "string"))


def variant_string(v: Column, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(json_type(node) == "STRING", F.try_variant_get(v, path, "string"))


#: Epoch seconds of the first and the last instant a timestamp can hold.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def variant_whole_seconds(v: Column, path: str) -> Column:
    """Epoch seconds at ``path`` as an instant.

    A JSON integer or a JSON string of digits counts; fractions, other text,
    null and seconds outside the years 1 to 9999 give null.
    """
    node = F.try_variant_get(v, path, "variant")
    t = json_type(node)
    as_text = F.try_variant_get(v, path, "string")
    secs = (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, path, "bigint"))
        .when((t == "STRING") & as_text.rlike("^[0-9]+$"), as_text.try_cast("bigint"))
    )
    return F.timestamp_seconds(F.when(secs.between(*TIMESTAMP_SECONDS), secs))


def variant_number(v: Column, path: str) -> Column:
    """Number at ``path`` as a double; null for text, objects and null."""
    node = F.try_variant_get(v, path, "variant")
    t = json_type(node)
    return F.when(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.try_variant_get(v, path, "double"),
    )


def local_wall_clock(ts, zone) -> Column:
    """UTC instant ``ts`` as wall-clock time (``TIMESTAMP_NTZ``) in ``zone``."""
    # The one valid name that Spark cannot convert goes by its newer name.
    known = F.when(col_(zone) == "ROC", F.lit("Asia/Taipei")).otherwise(col_(zone))
    return F.convert_timezone(F.lit("UTC"), known, col_(ts).cast("timestamp_ntz"))


def fractional_hour(local) -> Column:
    """Hour of day with minutes and seconds as a fraction."""
    c = col_(local)
    return F.hour(c) + F.minute(c) / 60.0 + F.second(c) / 3600.0


def days_in_month(local) -> Column:
    return F.dayofmonth(F.last_day(col_(local)))


def cyclic_features(hour: Column, weekday: Column, day: Column, month_days: Column) -> dict[str, Column]:
    """sin and cos of the hour over 24, weekday over 7 and (day - 1) over the month."""
    two_pi = 2.0 * 3.141592653589793
    return {
        "hour_sin": F.sin(two_pi * hour / 24.0),
        "hour_cos": F.cos(two_pi * hour / 24.0),
        "dow_sin": F.sin(two_pi * weekday / 7.0),
        "dow_cos": F.cos(two_pi * weekday / 7.0),
        "day_sin": F.sin(two_pi * (day - 1) / month_days),
        "day_cos": F.cos(two_pi * (day - 1) / month_days),
    }


def payday_distance(day: Column) -> Column:
    """Distance in days from the day of month to the nearest of 1, 15 and 30."""
    return F.least(F.abs(day - 1), F.abs(day - 15), F.abs(day - 30)).cast("double")
