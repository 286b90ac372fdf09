"""Joins of many rows to a table of facts about their keys, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than this share of the rows, so fewer than 1 / SHARE keys are.
SHARE = 0.001


def with_facts(rows: DataFrame, facts: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``facts``, with the columns of ``facts``.

    ``facts`` has one row per key and tells in ``uses`` how many rows hold it;
    it is read several times, so it should be a written table.  Facts about
    hot keys, fewer than a thousand, go to every task; the rows of other keys
    are shuffled, no key of which can fill a task.
    """
    total = facts.agg(F.sum(uses)).first()[0] or 0
    hot = F.col(uses) > total * SHARE
    few = F.broadcast(facts.where(hot))
    spread = rows.join(few, key)
    rest = rows.join(few.select(key), key, "left_anti").join(facts.where(~hot), key)
    return spread.unionByName(rest)
