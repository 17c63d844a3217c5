"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All stored times are UTC instants; calendar functions such as ``hour`` or
    ``to_date`` on a ``TIMESTAMP`` follow the session zone, so every job runs
    with the session in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; jobs that need durable scratch space
    (checkpoints, snapshot tables, sinks of the table-driven entry points)
    write below it, so they survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the job needs a shared folder for its outputs"
        )
    return path.rstrip("/")


def stored_table(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table of its own in the shared folder, and read it from there."""
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
