"""Output tables: append-only logs, partitioned schedules, CSV logs and snapshots.

All writers go through Spark's file committers, so a table only shows the
files of committed jobs. Snapshots are written to a new version folder and
are only read once their commit marker exists, so a run stopped halfway
never leaves a partial snapshot that a later run would read as complete.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows partitioned by ``partition_col``; an empty input writes nothing."""
    if df.isEmpty():
        return
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_with_schema(df: DataFrame, path: str, schema: StructType | str) -> None:
    """Append ``df`` cast to ``schema`` (all columns nullable); creates the table if absent."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    append_table(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields]), path)


def append_optional(df: DataFrame, path: str, schema: StructType | str) -> bool:
    """Append to a log that its job can do without: a failed write is reported, not raised."""
    try:
        append_with_schema(df, path, schema)
        return True
    except Exception as error:
        logging.getLogger(__name__).warning("nothing appended to %s: %s", path, error)
        return False


def read_with_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with a fixed schema; columns missing from older files read as null."""
    return spark.read.schema(schema).parquet(path)


def write_csv_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Header CSV with doubled quotes and whole-second timestamps."""
    ts_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    out = df.withColumns({c: F.date_trunc("second", F.col(c)) for c in ts_cols})
    # Empty text is written like a missing value, so it reads back as null.
    out.write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def read_csv_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("multiLine", "true").csv(path)


def new_version_name() -> str:
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_committed_version(spark: SparkSession, location: str) -> str | None:
    """The newest version folder under ``location`` whose write committed."""
    versions = sorted(d for d in list_dirs(spark, location) if d.startswith("v="))
    for name in reversed(versions):
        if path_exists(spark, f"{location.rstrip('/')}/{name}/_SUCCESS"):
            return f"{location.rstrip('/')}/{name}"
    return None


def cached_snapshot(spark: SparkSession, location: str, build, force_refresh: bool = False) -> DataFrame:
    """Read the committed snapshot at ``location``, or build and save a new one.

    ``build`` is called only when no committed snapshot exists or a refresh
    is forced; the new data lands in a fresh version folder and is read back
    from there, so the result is exactly what was saved.
    """
    current = None if force_refresh else latest_committed_version(spark, location)
    if current is None:
        current = f"{location.rstrip('/')}/{new_version_name()}"
        build().write.mode("errorifexists").parquet(current)
    return spark.read.parquet(current)


def read_partitioned(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame | None:
    """The table of the newest committed version at ``location``; ``None`` before the first."""
    current = latest_committed_version(spark, location)
    if current is None:
        return None
    folders = [row["folder"] for row in spark.read.schema("value string, folder string").parquet(current).collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{location.rstrip('/')}/data").parquet(*sorted(folders))
    return rows.select(*spark.createDataFrame([], schema).columns)


def replace_partitions(rows: DataFrame, location: str, partition_col: str) -> None:
    """Put ``rows`` in place of the partitions they belong to, in one step for every reader.

    The rows go to new folders. A version is a small list of each partition's
    current folder, and committing that list is the only step that readers see:
    they find all the new partitions or none, and a reader that has started
    keeps the folders it began with. One writer at a time may update a table.
    """
    spark, location = rows.sparkSession, location.rstrip("/")
    version = new_version_name()
    target = f"{location}/data/{version}"
    rows.write.partitionBy(partition_col).mode("errorifexists").parquet(target)
    current = latest_committed_version(spark, location)
    known = {r["value"]: r["folder"] for r in spark.read.parquet(current).collect()} if current else {}
    known |= {name: f"{target}/{name}" for name in list_dirs(spark, target) if "=" in name}
    spark.createDataFrame(sorted(known.items()), "value string, folder string").coalesce(1).write.parquet(f"{location}/{version}")
