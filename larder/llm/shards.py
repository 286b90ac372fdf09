"""Shards by jump consistent hashing: a stable key and the number of shards decide, no table of shards is kept.

Adding a shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts in which the rows of a shard are numbered side by side.
PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: each key jumps ahead at random until it would pass the last shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving, ahead = moving[ahead < shards], ahead[ahead < shards]
        shard[moving] = ahead
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number from 0 of a key of any type; a null key is a key like any other."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def numbered(df: DataFrame, group: str, key: str, into: str = "slot", parts: int = PARTS) -> DataFrame:
    """``df`` with a gapless number from 0 within each ``group``.

    Each group is numbered in ``parts`` parts side by side, then shifted by the
    sizes of the parts before, so that no task holds a whole group.  Rows that
    share a key are numbered in any order.
    """
    split = df.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts)))
    sizes = split.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return (split.withColumn("_own", own).join(starts, [group, "_part"])
            .withColumn(into, F.col("_start") + F.col("_own") - 1).drop("_part", "_own", "_start"))


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: its size, checksum, shard, place in the shard, and shard once there is one more.

    ``size`` is the UTF-8 length plus one (null text: 1), ``text_crc32`` the
    checksum of the text (null text: that of no bytes).  Repeated rows go to one
    shard and keep places of their own.  An empty table gives no rows.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    placed = rows.select("*", F.lit("key").alias("law"), shard_of(F.col("doc_id"), shards).alias("shard"),
                         shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return (numbered(placed, "shard", "doc_id")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write whole documents below ``path``, one folder ``shard=<n>`` for each shard."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), shards)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
