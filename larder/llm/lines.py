"""Drop lines that many documents share: menus, notices and other boilerplate."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.lookup import with_facts
from larder.llm.storage import stored

LENGTH = 40
DOCUMENTS = 5
SPACE = " \t\n\x0b\x0c\r"


def key_of(line: Column) -> Column:
    """What equal lines have in common: the line without space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def without_shared_lines(docs: DataFrame, into: str = "lines", length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` with a column ``into``: ``text`` without shared lines, ``n_lines`` before, ``n_dropped``.

    A line is shared if its key has ``length`` characters or more and stands in
    at least ``documents`` documents.  The document with the largest ``doc_id``
    keeps its lines with that key, all others lose theirs.

    A null text counts as one empty line.  Rows with one ``doc_id`` are one
    document when documents are counted; rows without an id are told apart by
    their text and only keep a shared line if no document with an id holds it.
    Every input row is returned once.  A column named ``into`` is replaced.

    Only keys' digests are compared, and only they and places are shuffled
    until the lines that stay are put together again.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(text)
    name = F.struct("doc_id", F.when(F.col("doc_id").isNull(), digest).alias("unnamed"))
    kept_columns = [c for c in docs.columns if c != into]
    split = docs.select(name.alias("doc"), digest.alias("digest"), F.split(text, "\n").alias("lines"),
                        F.struct(*kept_columns).alias("row"))
    lines = docs.select(name.alias("doc"), digest.alias("digest"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    keys = stored(lines.select("doc", "digest", "place", key_of(F.col("line")).alias("key"))
                  .where(F.length("key") >= length)
                  .select("doc", "digest", "place", F.unhex(F.md5("key")).alias("key")), "line-keys")
    shared = stored(keys.groupBy("key").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("keeper"),
                                            F.count("*").alias("uses"))
                    .where(F.col("documents") >= documents).select("key", "keeper", "uses"), "shared-lines")
    lost = (with_facts(keys, shared, "key", "uses").where("doc <> keeper")
            .groupBy("doc", "digest").agg(F.collect_set("place").alias("lost")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("lost", F.array().cast("array<int>")))
    return (split.join(lost, ["doc", "digest"], "left").select("row", "lines", "lost", stay.alias("stay"))
            .select("row.*", F.struct(
                F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped")).alias(into)))
