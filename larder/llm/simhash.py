"""Near duplicates by SimHash: fingerprints of word shingles that differ in few bits.

Pairs of fingerprints are found with the pigeonring principle.  Cut the bits
into segments on a ring.  If two fingerprints differ in at most ``d`` bits, there
is a segment from which every chain of consecutive segments differs in no more
than its proportional share of ``d``.  The shares of the first chains round down
to zero, so those segments must be equal and serve as a join key; the longer
chains prune what the key lets through before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.storage import stored

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
# Fingerprints with a common key up to which pairs are compared one by one.
FEW = 64
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint of a whole text: a bit is set if over half of the shingle hashes set it.

    Words are runs of non-space bytes with A-Z in lower case.  A text shorter
    than a shingle is one shingle; a text without words, or null, gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - span + 1]
    parts = map(joined.__getitem__, map(slice, starts.tolist(), ends[span - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.dtype(">u8"), len(starts))
    ones = sum(np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), _BLOCK))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


class Ring:
    """Masks and bit budgets of the chains that start at each segment of the bits in ``mask``."""

    def __init__(self, distance: int, segments: int | None = None, mask: int = (1 << BITS) - 1):
        self.count = segments or 2 * distance + 1
        bits = [1 << i for i in range(BITS) if mask >> i & 1]
        if not distance < self.count <= len(bits):
            raise ValueError("the ring needs more segments than bits that may differ")
        cuts = [i * len(bits) // self.count for i in range(self.count + 1)]
        own = [sum(bits[cuts[i]:cuts[i + 1]]) for i in range(self.count)]
        # chains[i][l - 1]: the bits of l segments from i on, and how many of them may differ.
        self.chains = [[(reduce(int.__or__, (own[(i + k) % self.count] for k in range(length))),
                         length * distance // self.count) for length in range(1, self.count + 1)]
                       for i in range(self.count)]
        self.keys = [max((mask for mask, budget in chains if not budget), key=int.bit_count) for chains in self.chains]

    def key_rows(self, bits: Column) -> Column:
        """Array of (segment, key): the bits that must be equal in a chain from there."""
        return F.array(*[F.struct(F.lit(i).alias("segment"), bits.bitwiseAND(F.lit(_signed(k))).alias("bits"))
                         for i, k in enumerate(self.keys)])

    def within(self, segment: Column, differing: Column) -> Column:
        """Whether each chain from the segment, the whole ring last, keeps its budget."""
        found = F.lit(False)
        for i, chains in enumerate(self.chains):
            kept = reduce(Column.__and__, [F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) <= budget
                                           for mask, budget in chains if budget or len(chains) == 1])
            found = F.when(segment == i, kept).otherwise(found)
        return found


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose fingerprints link, enough of them to keep every component whole.

    ``prints`` has one row for each distinct fingerprint: ``node`` and ``bits``.
    Up to ``FEW`` fingerprints with a common key are compared in pairs.  A larger
    crowd is split by a second ring over the bits outside its key, so that keys
    which chance alone fills stay cheap at any size.  What is still a crowd then
    agrees in most bits: each of its fingerprints names all values up to half the
    distance away, and those that name the same value are linked to the first of
    them, which joins the same fingerprints with work in proportion to the crowd.
    """
    if distance not in (1, 2):
        raise ValueError("fingerprints link at a distance of 1 or 2 bits")
    ring = Ring(distance)
    inner = [Ring(distance, mask=~key & ((1 << BITS) - 1)) for key in ring.keys]
    segment = F.col("key.segment")
    few, many = _met(prints.select("node", "bits", F.explode(ring.key_rows(F.col("bits"))).alias("key")))
    many = stored(many, "simhash-crowds")
    keys = F.coalesce(*[F.when(segment == i, r.key_rows(F.col("bits"))) for i, r in enumerate(inner)])
    closer, dense = _met(many.select("node", "bits", F.col("key").alias("outer"), F.explode(keys).alias("inner"))
                         .select("node", "bits", F.struct("outer", "inner.*").alias("key")))

    def within(differing: Column) -> Column:
        return F.coalesce(*[F.when(F.col("key.outer.segment") == i, r.within(segment, differing)) for i, r in enumerate(inner)])

    return (_pairs(few, lambda differing: ring.within(segment, differing)).union(_pairs(closer, within))
            .union(_crowd_links(dense.select("node", "bits").distinct(), distance)))


def _met(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that share their ``key`` with up to ``FEW`` in all, and those that share it with more."""
    met = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
    return met.where(F.col("n") <= FEW).drop("n"), met.where(F.col("n") > FEW).drop("n")


def _pairs(few: DataFrame, within: Callable[[Column], Column]) -> DataFrame:
    """Pairs of nodes with a common key whose differing bits pass ``within``."""
    near = F.filter("members", lambda m: (m["node"] > F.col("one.node")) & within(m["bits"].bitwiseXOR(F.col("one.bits"))))
    return (few.groupBy("key").agg(F.collect_list(F.struct("node", "bits")).alias("members"))
            .select("key", "members", F.explode("members").alias("one"))
            .select(F.col("one.node").alias("a"), F.explode(near).alias("other"))
            .select("a", F.col("other.node").alias("b")))


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)], F.lit(0).cast("long"))
    named = crowd.select("node", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("value"))
    if distance == 1:
        first = crowd.select(F.col("bits").alias("value"), F.col("node").alias("b"))
    else:
        first = named.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(first, "value").where("node > b").select(F.col("node").alias("a"), "b").distinct()


def first_of_each(docs: DataFrame, row: Column, shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """The smallest ``row`` of each group of near duplicates, in the column ``first``.

    Groups are made of fingerprints, not of ids, so null and repeated ids neither join nor hide any.
    """
    prints = docs.select(fingerprint(F.col("text"), shingle).alias("bits"), row.alias("row"))
    nodes = stored(prints.groupBy("bits").agg(F.min("row").alias("row")).withColumn("node", F.col("bits")), "simhash-first")
    roots = components(links(nodes.select("node", "bits"), distance))
    return (nodes.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("group"))
            .agg(F.min("row").alias("first")).select("first"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest ``doc_id`` that links reach.

    One row for each input row, whatever other columns it has.  Texts without
    words, null ones included, share the fingerprint zero and link like others.
    Documents without an id link others too; a group of only such has no id.
    Equal fingerprints are one node of the graph, so a text copied any number of
    times costs one comparison.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("bits")), "simhash")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("bits")), "simhash-nodes")
    roots = components(links(nodes.select("node", "bits"), distance))
    grouped = nodes.join(roots, "node", "left").select("bits", "least", F.coalesce("root", "node").alias("group"))
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(ids, "group"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
