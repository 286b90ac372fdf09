"""Ready jobs over a folder of tables, one function per report, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, codes, language, licenses, lines, mixing, quality, shards, simhash
from larder.llm.lookup import with_facts
from larder.llm.storage import stored
from larder.llm.vectors import usable, whole
from larder.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
POLICY = "v2"


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and failed rules of every document; those stay that both the base and the current policy keep."""
    bits = F.col("fail_bits")
    kept = ~quality.fails("v1", bits) & ~quality.fails(POLICY, bits)
    return quality.rule_ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails("v1", bits).alias("base_failed"), kept.alias("kept"), "fail_bits")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, in random order."""
    return mixing.mixed(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids, and of what they decode to, for every document."""
    tokens = bpe.Tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", tokens.digests(F.col("text")).alias("found")).select("doc_id", "found.*")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice or text in the documents, with its coverage and place."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def shard_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, now and with one more shard."""
    return shards.sharded(read_table(spark, tables_dir, "documents"), SHARDS)


def held_out() -> Column:
    """Whether a document is kept for measuring: a third of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = language.train(language.sample(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"),
                       language.predicted(network, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def whole_vectors(spark: SparkSession, tables_dir: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole`` numbers of every embedding without a missing or infinite component."""
    rows = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    return rows.select("vec_id", "label", whole(F.col("embedding"), scale).alias("whole"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every embedding, with what the code loses, for the vector and for all of its label."""
    vectors = stored(whole_vectors(spark, tables_dir, 1024), "whole-vectors")
    books = codes.train(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    found = stored(codes.coded(vectors, books).withColumn("group", F.struct("label")), "vector-codes")
    sums = stored(found.groupBy("group").agg(F.try_sum("error").alias("label_error"), F.count("*").alias("uses")), "label-errors")
    return with_facts(found, sums, "group", "uses").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many went because many documents share them, and a digest of what is left."""
    return lines.without_shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))
