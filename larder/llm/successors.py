"""Each document next to the one that follows it by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each document with ``next_<column>`` of the one with the next higher ``doc_id``, the last with the first's.

    Rows without an id follow no one and precede no one: their new columns are
    null.  Rows with one id follow each other.  Documents are cut into ranges of
    ``doc_id``; the first one of each range is also given to the range before it.
    Every other document is moved once, whole: what follows it is read from its
    neighbour's row.  Only one id per range is collected.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    named = rows.where("doc_id IS NOT NULL")
    cuts = named.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    placed = named.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))))
    firsts = sorted((r.first, r.range) for r in placed.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    before = F.create_map(*[F.lit(x) for (first, _), (_, earlier) in zip(firsts, firsts[-1:] + firsts[:-1]) for x in (first, earlier)])
    also = F.try_element_at(before, F.col("doc_id")) if firsts else F.lit(None).cast("int")
    copies = F.array_compact(F.array(F.struct("range", F.lit(False).alias("ahead")),
                                     F.when(also.isNotNull(), F.struct(also.alias("range"), F.lit(True).alias("ahead")))))
    order = Window.partitionBy("to.range").orderBy("to.ahead", "doc_id")
    followed = (placed.withColumn("to", F.explode(copies)).withColumn("next", F.lead("row").over(order))
                .where("NOT to.ahead").select("row", "next"))
    loose = rows.where("doc_id IS NULL").select("row", F.lit(None).cast(rows.schema["row"].dataType).alias("next"))
    return followed.unionByName(loose).select("row.*", *[F.col("next")[c].alias(f"next_{c}") for c in columns])
