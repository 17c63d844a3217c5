"""Time-zone validation.

``convert_timezone`` throws on an unknown zone name, so names are checked
against the set of region ids the JVM knows before any conversion; an
unknown name falls back to UTC.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


#: Valid names that the JVM does not list but Spark converts.
UNLISTED = frozenset({"EST", "MST", "HST", "GMT+0", "GMT-0", "ROC", "UTC"})


@lru_cache(maxsize=1)
def _python_zones() -> frozenset[str]:
    import zoneinfo

    return frozenset(zoneinfo.available_timezones())


def known_zones(spark: SparkSession) -> frozenset[str]:
    """Valid zone names that the session can convert to (about 600)."""
    try:
        ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        zones = frozenset(str(z) for z in ids if not str(z).startswith("SystemV/"))
        if zones:
            return zones | UNLISTED
    except Exception:
        pass
    return _python_zones() | UNLISTED


def valid_zone(spark: SparkSession, zone: Column) -> Column:
    """``zone`` when the JVM knows it, else 'UTC'."""
    return F.when(zone.isin(*sorted(known_zones(spark))), zone).otherwise(F.lit("UTC"))
