"""Bounded reads of broker topics.

In production the feed is Kafka (``spark.read.format("kafka")``, earliest to
latest offset).  The same columns can come from a Parquet export of the topics,
which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def scan_feed(feed: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of one topic (or all), with the broker columns as stored.

    The topic predicate is a plain equality so it is pushed into the scan.
    """
    if topic is not None:
        feed = feed.where(F.col("topic") == topic)
    return feed.select(*FEED_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots before heavy parsing.

    A feed export held in a few large row groups would otherwise be decoded by
    a few tasks.  Inputs that already have enough partitions are unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_kafka(spark: SparkSession, servers: str, topics: str | None = None,
               pattern: str | None = None) -> DataFrame:
    """Bounded Kafka read from the earliest to the latest offset.

    Give ``topics`` (comma-separated) or a subscription ``pattern`` such as
    ``"acme\\..*\\.inventory"`` to read one tenant's topics only.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("minPartitions", spark.sparkContext.defaultParallelism)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    return reader.load()
