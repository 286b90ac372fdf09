"""From raw documents to token ids: language, quality, near duplicates, source mix, encoding.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last one returns token ids.  A stage's result is written
as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, language, mixing, quality, simhash
from larder.llm.queries import RANK_FILE
from larder.llm.storage import stored
from larder.sources.tables import read_table


# Least probability of a text's language.  Plain texts reach far more; what stays below is in no language known here.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with ``lang`` filled where it was null.

    Null texts, texts without a letter and texts that the network can't place go.
    If no document has a label, there is nothing to tell languages apart by, and all with a letter stay.
    """
    pieces = language.sample(docs.where(F.col("lang") != language.UNKNOWN))
    if not pieces:
        return docs.where(language.has_letter(F.col("text")))
    network = language.train(pieces)
    judged = docs.withColumn("_found", language.predicted(network, F.col("text")))
    placed = (F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)
    return judged.where(placed).withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found")


# Policy that leaves short documents in the corpus.
POLICY = "v3"


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no rule of the policy; empty and null texts break none."""
    judged = quality.with_ledger(docs, into="_ledger")
    return judged.where(~quality.fails(POLICY, F.col("_ledger.fail_bits"))).drop("_ledger")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once; one without an id if none has any.

    Different texts with the same id are different documents.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    first = simhash.first_of_each(docs, row).select("first.*")
    marked = docs.withColumn("_digest", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(first["doc_id"]) & (marked["_digest"] == first["digest"])
    return marked.join(first, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mixed(docs, copy=None)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    tokens = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", "source", text.alias("text"), tokens.encode(F.col("text")).alias("ids"))
            .select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                    (tokens.decode(F.col("ids")) == F.col("text").cast("binary")).alias("reversible")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
