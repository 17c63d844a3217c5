"""Token ids of a corpus as ORC files in document order, and their reader."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retry_analytics.llm.frames import written
from retry_analytics.llm.word_ids import vocabulary_path, word_bpe


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    vocabulary: str | None = None,
    stripe_mb: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write ``doc_id`` and ``ids`` in ascending order of ``doc_id``.

    The texts are dealt into ranges of ids before they are encoded, and each
    range becomes one ORC file. ORC keeps the ids run-length encoded, an index
    of every 10,000 rows and, for ``doc_id``, a Bloom filter, so that readers
    take stripes in parallel and skip those without the documents they want.

    A null or empty text is written as the end id alone. Repeated rows are
    written as often as they come, and rows without an id come first.
    """
    source = vocabulary or vocabulary_path("word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_bpe(source)
        for batch in batches:
            ids = [words.of(text.as_py()) + end for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, "doc_id long, ids array<int>").write.mode("errorifexists")
        .option("orc.compress", "ZSTD").option("orc.stripe.size", stripe_mb << 20)
        .option("orc.create.index", "true").option("orc.row.index.stride", 10_000)
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` as written; filters on ``doc_id`` skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Place of every document in the stream of all ids, read from token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of the ids as little-endian
    unsigned 32-bit integers. The files are read once: their sizes are stored,
    starts are summed within each file and carried on from file to file in
    order of their ids. The table of files is the only one summed as a whole.
    Rows that share an id stand in any order.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            at = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = pa.array((zlib.crc32(ids[4 * a : 4 * b]) for a, b in pairwise(at.tolist())), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["doc_id"], pa.array(np.diff(at).astype(np.int64)), sums], ["file", "doc_id", "n_tokens", "ids_crc32"]
            )

    sizes = written(
        files.select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
        .mapInArrow(measure, "file string, doc_id long, n_tokens long, ids_crc32 long")
    )
    in_file = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    summed = sizes.withColumn("end", F.sum("n_tokens").over(in_file))
    lowest = F.min(F.coalesce("doc_id", F.lit(-1 << 63))).alias("lowest")
    totals = sizes.groupBy("file").agg(F.sum("n_tokens").alias("total"), lowest)
    base = totals.select("file", (F.sum("total").over(Window.orderBy("lowest", "file")) - F.col("total")).alias("base"))
    return summed.join(base, "file").select(
        "doc_id", (F.col("base") + F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
