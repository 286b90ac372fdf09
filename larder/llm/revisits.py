"""Resolve "not modified" records of web archives to the capture that they confirm.

A revisit record has no body.  It stands for the latest earlier full response of
the same address, provided that their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may change in the stored one.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Captures of one address are searched in stretches of this many seconds side by side.
STRETCH = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, default port, ``www.``, fragment or last slash; host in lower case.

    Query parameters are sorted.  A null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    head = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(head, "/", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(head, "^[^/]*", ""), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_replace(bare, r"^[^?]*\??", ""), "&")), "&")
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _header(name: str) -> Column:
    return F.try_element_at(F.col("headers"), F.lit(name))


def latest_earlier(records: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Each revisit with ``found``: date, key and validators of the latest strictly earlier full response, or null.

    Only addresses, dates and validators take part.  A response is carried from
    one stretch of time into the next as one row, so the captures of an address
    that is archived all the time are searched in many tasks.  Of responses with
    one date, the one with the largest id counts.
    """
    full = (F.col("type") == "response") & (F.col("status") == 200)
    response = F.when(full & F.col("url").isNotNull(), F.struct("date", "key", _header("etag").alias("etag"),
                                     _header("last-modified").alias("modified")))
    light = records.where(full | (F.col("type") == "revisit")).select(
        "key", "type", canonical_url(F.col("url")).alias("page"), F.unix_micros("date").alias("at"),
        response.alias("response"), _header("etag").alias("etag"), _header("last-modified").alias("modified")
    ).withColumn("part", F.floor(F.col("at") / (stretch * 1_000_000)))
    inside = Window.partitionBy("page", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (light.groupBy("page", "part").agg(F.max("response").alias("last"))
               .select("page", "part", F.max("last").over(before).alias("carried")))
    near = light.withColumn("near", F.max("response").over(inside)).where("type = 'revisit'")
    return near.join(carried, ["page", "part"], "left").select(
        "key", "etag", "modified", F.coalesce("near", "carried").alias("found"))


def resolved(records: DataFrame) -> DataFrame:
    """Every revisit as the response that it stands for.

    ``records``: ``record_id``, ``url``, ``date``, ``type`` (``response`` or
    ``revisit``), ``status``, ``headers`` (map, names in lower case), ``body``.
    Returned: ``record_id``, ``refers_to``, ``outcome``, ``headers``, ``body``.
    The outcome is ``resolved``; ``mismatch`` if an entity tag, or without two
    tags the modification time, says that the page had changed; or ``missing``
    without an earlier response, a date or an address.  Only resolved rows have a
    body.  The revisit's permitted headers replace those of the response.  A
    record that is delivered twice counts once; records that share an id, or have
    none, but differ in address, time, kind or headers are records of their own.
    """
    def tag(c: str) -> Column:
        return F.regexp_replace(c, "^W/", "")

    agree = F.coalesce(tag("etag") == tag("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("mismatch")
    facts = ("url", "date", "type", "status", F.to_json("headers"))
    keyed = records.select(F.struct("record_id", F.xxhash64(*facts).alias("facts")).alias("key"),
                           "url", "date", "type", "status", "headers", "body")
    once = keyed.dropDuplicates(["key"])
    answers = latest_earlier(keyed.drop("body").dropDuplicates(["key"])).select(
        "key", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("found.key")).alias("source"))
    revisits = once.where("type = 'revisit'").select("key", F.col("headers").alias("own")).join(answers, "key")
    sources = once.where("type = 'response'").select(F.col("key").alias("source"), F.col("headers").alias("stored"), "body")
    fresh = F.map_filter(F.coalesce("own", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(fresh, k))
    found = revisits.where("source IS NOT NULL").join(sources, "source").select(
        "key.record_id", F.col("source.record_id").alias("refers_to"), "outcome", F.map_concat(kept, fresh).alias("headers"), "body")
    # The others have no source to look up, and would all meet in one task if they tried.
    rest = revisits.where("source IS NULL").select("key.record_id", *[
        F.lit(None).cast(found.schema[c].dataType).alias(c) if c != "outcome" else F.col(c) for c in found.columns[1:]])
    return found.unionByName(rest)
