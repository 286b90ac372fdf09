"""Document digests of improbable features: two texts are alike if their rarest passages are the same.

Every window of ``WINDOW`` bytes is ranked by how rare its entropy is in the
corpus.  In each stretch of neighbouring windows the rarest one gets a vote, and
windows with enough votes become features.  Their hashes go into a chain of
Bloom filters; a full filter is followed by a new one.  Digests are compared by
the bits that filters share beyond what chance gives.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
STRETCH = 16
# Votes that a feature needs, at most; short texts have one more for every EASY windows, so that they keep enough features.
VOTES = 4
EASY = 256
FILTER_BITS = 2048
PER_FILTER = 160
HASHES = 5
LEVELS = 256
# Bytes handled at a time, so that the passes below stay in the processor's cache.
_BLOCK = 1 << 18
_COST = np.round(np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1)) * 4096).astype(np.int64)
_MOST = int(_COST[WINDOW])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level from 0 (one byte repeated) to ``LEVELS - 1`` (all bytes differ) of each window of the data.

    A byte that enters or leaves a window changes the sum of n log n by an
    amount that depends only on how often it is there already.  Sums are whole
    numbers, so a window's level never depends on what surrounds it.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int16)
    before = np.zeros(len(data), np.uint8)
    after = np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    gain = _COST[before + 1] - _COST[before]
    loss = _COST[after + 1] - _COST[after]
    counts = np.bincount(data[:WINDOW], minlength=256)
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _COST[counts].sum()
    np.cumsum(gain[WINDOW:] - loss[:-WINDOW], out=sums[1:])
    sums[1:] += sums[0]
    return ((_MOST - sums) * (LEVELS - 1) // _MOST).astype(np.int16)


def level_counts(texts: list[bytes]) -> np.ndarray:
    """How many windows of the texts have each level."""
    total = np.zeros(LEVELS, np.int64)
    for raw in texts:
        data = np.frombuffer(raw, np.uint8)
        for at in range(0, max(len(data) - WINDOW + 1, 0), _BLOCK):
            total += np.bincount(entropy_levels(data[at:at + _BLOCK + WINDOW - 1]), minlength=LEVELS)
    return total


def rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank of each entropy level over all texts, the rarest level first.

    Tasks count levels for batches of texts; only sums per level are gathered.
    Levels that no text has come first, so any text can be ranked later.
    """
    def batches(frames):
        for frame in frames:
            counts = level_counts([t.encode() for t in frame["text"] if t])
            levels = np.flatnonzero(counts)
            yield pd.DataFrame({"level": levels, "n": counts[levels]})

    found = docs.select("text").mapInPandas(batches, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for level, n in found.collect():
        counts[level] = n
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks.tolist()


def _features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the first rarest one of enough stretches."""
    span = min(STRETCH, len(data) - WINDOW + 1)
    found, votes = [], []
    for at in range(0, len(data) - WINDOW - span + 2, _BLOCK):
        levels = entropy_levels(data[at:at + _BLOCK + span + WINDOW - 2])
        order = (ranks[levels] << 40) | np.arange(at, at + len(levels))
        reach = 1
        while reach < span:
            step = min(reach, span - reach)
            order = np.minimum(order[:-step], order[step:])
            reach += step
        best = order & ((1 << 40) - 1)
        turns = np.flatnonzero(np.diff(best, prepend=-1))
        found.append(best[turns])
        votes.append(np.diff(turns, append=len(best)))
    starts, place = np.unique(np.concatenate(found), return_inverse=True)
    total = np.bincount(place, np.concatenate(votes))
    return starts[total >= min(VOTES, 1 + len(data) // EASY, total.max())]


def digest(text: str | None, ranks: np.ndarray) -> str:
    """Digest of a whole text: base64 of its Bloom filters.  Null and empty texts give an empty digest.

    A text shorter than a window is a single feature.
    """
    raw = (text or "").encode()
    if not raw:
        return ""
    data = np.frombuffer(raw, np.uint8)
    if len(data) < WINDOW:
        data = np.resize(data, WINDOW)
        starts = np.zeros(1, np.int64)
    else:
        starts = _features(data, ranks)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts].view("<u8").astype(np.uint64)
    mixed = np.zeros(len(starts), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    chain = np.arange(len(starts)) // PER_FILTER
    bits = np.zeros((int(chain[-1]) + 1, FILTER_BITS), np.uint8)
    for k in range(HASHES):
        bits[chain, (mixed >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
    return base64.b64encode(np.packbits(bits)).decode()


def _filters(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8)
    return np.unpackbits(raw).reshape(-1, FILTER_BITS).astype(np.float32)


def likeness(one: str | None, other: str | None) -> float:
    """From 0 (nothing in common beyond chance) to 1: how much of the shorter digest the longer one has.

    Each filter of the shorter digest takes its best match; the overlap that two
    filters with as many bits have by chance counts as none.  Two empty digests
    are alike, an empty and another one are not.
    """
    if not one or not other:
        return float((one or "") == (other or ""))
    if one == other:
        return 1.0
    few, many = sorted((_filters(one), _filters(other)), key=len)
    set_few, set_many = few.sum(1), many.sum(1)
    best = np.zeros(len(few))
    for at in range(0, len(many), 256):
        common = few @ many[at:at + 256].T
        chance = np.outer(set_few, set_many[at:at + 256]) / FILTER_BITS
        most = np.minimum.outer(set_few, set_many[at:at + 256])
        best = np.maximum(best, ((common - chance) / np.maximum(most - chance, 1e-9)).max(1))
    return float(np.clip(np.average(best, weights=set_few), 0, 1))


def digest_of(text: Column, ranks: list[int]) -> Column:
    """Digest column of a text column, with the ranks of ``rarity_ranks``."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        table = np.array(ranks, np.int64)
        return pd.Series([digest(t, table) for t in texts], dtype=object)

    return of(text)


def likeness_of(one: Column, other: Column) -> Column:
    """``likeness`` of two digest columns."""
    @F.pandas_udf("double")
    def of(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(ones, others)], dtype="float64")

    return of(one, other)
