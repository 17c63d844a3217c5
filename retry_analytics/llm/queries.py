"""Each operator as a query: a function of a Spark session and a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.llm import (
    importance_sampling, lattice_dedup, online_packing, packing, piece_lattice, simhash_dedup, substring_dedup,
    token_files, tokenizer_quality, toxicity, vector_codes,
)
from retry_analytics.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return lattice_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and repetition counts, the vocabulary's fit and the verdict on every document."""
    return tokenizer_quality.quality_rules(_table(spark, tables_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and the text they decode to."""
    pieces = piece_lattice.piece_table(spark)
    encoded = piece_lattice.encode_texts(_table(spark, tables_dir, "documents"), pieces)
    return piece_lattice.decode_texts(encoded, pieces)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one's passage, and a checksum of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and place each document in the stream of ids."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    return token_files.token_index(token_files.read_token_files(spark, path))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to be distributed like the benchmark texts."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return importance_sampling.resample_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 16-byte code of every embedding, its error, and a checksum of the codebooks."""
    coded = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")


def online_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens that are filled as the documents are read."""
    return online_packing.pack_online(_table(spark, tables_dir, "documents"))
