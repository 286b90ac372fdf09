"""Which messages have landed: intervals of offsets per topic and partition.

The intervals are kept in a journal beside Bronze, so a batch learns what is
new without reading rows that landed long ago.  Messages that landing rejects
count as landed.  A feed that comes in order has one interval per partition; one
that comes in any order has more until its gaps are filled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets are put together in blocks of this many before they reach Spark's driver.
BLOCK = 1 << 14
KEY = ["topic", "partition"]

Intervals = dict[str, list[list[int]]]


def name_of(topic: str, partition: int) -> str:
    return f"{topic}/{partition}"


def intervals_of(messages: DataFrame) -> Intervals:
    """Runs of neighbouring offsets per topic and partition.  Each block is reduced to its own runs first."""
    blocks = messages.groupBy(*KEY, F.floor(F.col("offset") / BLOCK).alias("block")).agg(F.sort_array(F.collect_set("offset")).alias("all"))
    starts = F.filter("all", lambda o: ~F.array_contains("all", o - 1))
    whole = F.element_at("all", -1) - F.element_at("all", 1) + 1 == F.size("all")
    ends = F.filter("all", lambda o: ~F.array_contains("all", o + 1))
    rows = blocks.select(*KEY, F.when(whole, F.array(F.element_at("all", 1))).otherwise(starts).alias("starts"),
                         F.when(whole, F.array(F.element_at("all", -1))).otherwise(ends).alias("ends")).collect()
    found = defaultdict(list)
    for r in rows:
        found[name_of(r.topic, r.partition)] += map(list, zip(r.starts, r.ends))
    return merged(found)


def merged(*parts: Intervals) -> Intervals:
    """All intervals together, those that touch or overlap as one."""
    out: Intervals = {}
    for name in sorted({n for part in parts for n in part}):
        joined: list[list[int]] = []
        for first, last in sorted(i for part in parts for i in part.get(name, ())):
            if joined and first <= joined[-1][1] + 1:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        out[name] = joined
    return out


def common(a: Intervals, b: Intervals) -> Iterable[tuple[str, int, int]]:
    """Topic and partition, first and last offset of what both hold."""
    for name in a.keys() & b.keys():
        i = j = 0
        while i < len(a[name]) and j < len(b[name]):
            (a1, a2), (b1, b2) = a[name][i], b[name][j]
            if max(a1, b1) <= min(a2, b2):
                yield name, max(a1, b1), min(a2, b2)
            i, j = (i + 1, j) if a2 < b2 else (i, j + 1)


def without(messages: DataFrame, known: list[tuple[str, int, int]]) -> DataFrame:
    """``messages`` outside the ``known`` intervals; usually there are none, and nothing is joined."""
    if not known:
        return messages
    cut = [(name, block, max(first, block * BLOCK), min(last, block * BLOCK + BLOCK - 1))
           for name, first, last in known for block in range(first // BLOCK, last // BLOCK + 1)]
    old = messages.sparkSession.createDataFrame(cut, "_name string, _block long, _first long, _last long")
    here = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"))
    return messages.join(old, (here == old._name) & (F.floor(F.col("offset") / BLOCK) == old._block)
                         & F.col("offset").between(old._first, old._last), "left_anti")
