"""Time zone of each attempt, and local wall-clock fields.

Country zones come from a small lookup (one base zone per country, with
overrides preferred); postal codes of multi-zone countries refine them.
Both lookups are joined, not looked up per row; the country table is
broadcast after a size check, the postal table only when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import local_wall_clock, strip_ws
from retry_analytics.functions.zones import valid_zone
from retry_analytics.operators.joins import broadcast_if_small


def country_zone_lookup(country_zones: DataFrame) -> DataFrame:
    """One zone per country: the 'override' row if any, else the 'base' row."""
    return country_zones.groupBy("country").agg(
        F.coalesce(
            F.max(F.when(F.col("kind") == "override", F.col("timezone"))),
            F.max(F.when(F.col("kind") == "base", F.col("timezone"))),
        ).alias("_country_zone")
    )


def with_timezone(
    attempts: DataFrame,
    country_zones: DataFrame,
    postal_zones: DataFrame,
    country_col: str = "billing_country",
    zip_col: str = "billing_zip",
    fill_col: str = "fill_zip_code",
    out: str = "timezone",
) -> DataFrame:
    """Add the IANA zone name of each row, as found (not validated).

    Country key = upper-cased country, not trimmed; no match gives 'UTC'.
    Rows whose postal code is filled take the zone of (country, trimmed
    postal code) when the postal lookup has it.
    """
    spark = attempts.sparkSession
    cz = broadcast_if_small(country_zone_lookup(country_zones).withColumnRenamed("country", "_ckey"))
    pz = broadcast_if_small(
        postal_zones.select(
            F.col("country").alias("_ckey"), F.col("postal").alias("_pkey"), F.col("timezone").alias("_postal_zone")
        ).dropDuplicates(["_ckey", "_pkey"])
    )
    keyed = attempts.withColumns(
        {
            "_ckey": F.upper(F.col(country_col)),
            "_pkey": F.when(F.col(fill_col) == "Zip Filled", strip_ws(F.col(zip_col))),
        }
    )
    joined = keyed.join(cz, "_ckey", "left").join(pz, ["_ckey", "_pkey"], "left")
    del spark
    return joined.withColumn(out, F.coalesce("_postal_zone", "_country_zone", F.lit("UTC"))).drop(
        "_ckey", "_pkey", "_postal_zone", "_country_zone"
    )


def with_local_time(attempts: DataFrame, ts_col: str = "updated_at", zone_col: str = "timezone") -> DataFrame:
    """Validate the zone (unknown → 'UTC') and add local wall-clock fields.

    ``localized_time`` follows daylight-saving rules and fractional offsets;
    weekday runs Monday 0 to Sunday 6.
    """
    spark = attempts.sparkSession
    z = valid_zone(spark, F.col(zone_col))
    df = attempts.withColumn(zone_col, z)
    local = local_wall_clock(F.col(ts_col), F.col(zone_col))
    df = df.withColumn("localized_time", local)
    return df.withColumns(
        {
            "local_day_of_month": F.dayofmonth("localized_time"),
            "local_hour": F.hour("localized_time"),
            "local_day_of_week": F.weekday("localized_time"),
        }
    )
