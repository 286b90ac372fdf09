"""Mix the sources of a corpus to target weights by repeating or leaving out documents at random.

Each document gets a Poisson count whose mean is the repetition rate that its
source needs, so a source meets its share on average without a task ever seeing
all of it.  The count follows from a hash of the document and a seed: a repeated
or restarted run gives the same mix.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored

# A Poisson count with a larger mean is the sum of counts with means up to this.
STEP_MEAN = 16.0
# Terms after which the Poisson distribution of such a mean has no weight left in 53 bits.
_TERMS = 96


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source``, ``size``: characters per source; null texts have none, a null source is one source."""
    return docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Weights that raise small sources: each source's size to a power from 0 (all alike) to 1 (as they are)."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source``, ``rate``: mean copies of a document so that sources have their weights and the size stays.

    Sources without a positive weight get no row, and neither does a source without text.
    """
    held = (sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
            .where("w.weight > 0 AND s.size > 0").select("s.source", "s.size", "w.weight"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    weight = held.agg(F.sum("weight")).first()[0] or 1.0
    return held.select("source", (F.col("weight") / F.lit(weight) * F.lit(float(total)) / F.col("size")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... copies, as far as they are below one."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("all"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        total = done["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(done["all"], F.array(total)).alias("all"))

    return F.filter(F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda d: d["all"]), lambda c: c < 1)


def poisson_table(rates: DataFrame) -> DataFrame:
    """Per source, in how many steps its count is drawn and the distribution of one step."""
    steps = F.greatest(F.ceil(F.col("rate") / STEP_MEAN), F.lit(1)).cast("int")
    return rates.select("source", steps.alias("steps"), _cumulative(F.col("rate") / steps).alias("cumulative"))


def copies(key: Column, steps: Column, cumulative: Column, seed: int) -> Column:
    """The Poisson count of a key: each step's uniform hash inverted in the cumulative distribution."""
    def draw(step: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(key, step, F.lit(seed)), 11) * F.lit(2.0**-53)
        return F.size(F.filter(cumulative, lambda c: c <= uniform))

    return F.aggregate(F.sequence(F.lit(1), steps), F.lit(0), lambda n, step: n + draw(step))


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 42, copy: str | None = "copy") -> DataFrame:
    """All columns of ``docs``, each row as often as its source's weight asks, in random order.

    ``weights`` has ``source`` and ``weight``; without it, small sources are
    raised by ``tempered_weights``.  ``copy`` names a column that numbers a
    document's copies from 0 (replacing one of that name), or is None.  Rows
    with one ``doc_id`` and one text get the same count; rows without an id each
    get their own, by their place in the table.  An empty table gives no rows.
    """
    sizes = stored(source_sizes(docs), "source-sizes")
    weights = tempered_weights(sizes) if weights is None else weights
    table = stored(poisson_table(repetition_rates(sizes, weights)), "source-rates")
    row = F.monotonically_increasing_id()
    rows = docs.select(F.struct("*").alias("row"), row.alias("at")).alias("d").join(
        table.alias("t"), F.col("d.row.source").eqNullSafe(F.col("t.source")))
    key = F.xxhash64("row.doc_id", "row.text", F.when(F.col("row.doc_id").isNull(), F.col("at")))
    count = copies(key, F.col("steps"), F.col("cumulative"), seed)
    repeated = (rows.select("row", "at", count.alias("n")).where("n > 0")
                .select("row", "at", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("number")))
    place = F.xxhash64("row.doc_id", "at", "number", F.lit(seed), F.lit("order"))
    shuffled = (repeated.select("row", "number", place.alias("place")).repartition("place")
                .sortWithinPartitions("place"))
    return shuffled.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != copy],
                           *([F.col("number").alias(copy)] if copy else []))
