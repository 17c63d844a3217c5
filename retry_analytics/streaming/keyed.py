"""Keyed history in Spark's state store, so that a micro-batch works on its own keys only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retry_analytics.sources.sinks import path_exists
from retry_analytics.streaming.common import run_until_caught_up

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_keyed(
    source: DataFrame, key: Column, result: Callable[[DataFrame], DataFrame], key_col: str, out_dir: str, schema: str
) -> DataFrame:
    """Keep ``result`` up to date over a stream and return it once all input is processed.

    ``result`` is a batch step whose output for one key, named in ``key_col``,
    depends on the rows of that key alone. Each micro-batch applies it to the
    whole history of the keys it has rows for, and to no others; rows without a
    key are left out. What comes out is stored with the batch's number, beside
    a mark for each key, and the newest batch of a key counts. A batch repeated
    after a stop finds the state as it was and writes the same files again.
    """
    spark, changes = source.sparkSession, f"{out_dir}/changes"

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        found = result(kept.select(F.inline("rows"))).select(F.col(key_col).cast("string").alias("_key"), F.struct("*").alias("row"))
        marks = kept.select("_key").withColumn("row", F.lit(None).cast(found.schema["row"].dataType))
        found.unionByName(marks).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
        kept.unpersist()

    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    try:
        histories = (
            source.select(key.cast("string").alias("_key"), F.struct("*").alias("row")).where("_key is not null")
            .groupBy("_key").agg(F.collect_list("row").alias("rows"))
        )
        run_until_caught_up(histories.writeStream.outputMode("update").foreachBatch(update), f"{out_dir}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    return read_latest(spark, changes, schema)


def read_latest(spark: SparkSession, changes: str, schema: str) -> DataFrame:
    """The rows that each key's newest batch left."""
    if not path_exists(spark, changes):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(changes)
    newest = F.max("batch_id").over(Window.partitionBy("_key"))
    names = spark.createDataFrame([], schema).columns
    return stored.withColumn("_newest", newest).where("batch_id = _newest and row is not null").select("row.*").select(*names)
