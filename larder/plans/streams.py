"""Streaming queries: the feed read as a stream and processed until caught up."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.operators import landing
from larder.plans import jobs
from larder.plans.inputs import SILVER_COLUMNS, SUMMARY_COLUMNS, Inputs, select_known
from larder.plans.workspace import new_workspace
from larder.streaming.incremental import (IncrementalLanding, SnapshotMaintainer, feed_stream, run_available)


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = Inputs(spark, tables_dir).table("inventory_feed").schema
    path = f"{tables_dir.rstrip('/')}/inventory_feed.parquet"
    # A stream source reads folders or globs, not single files; "name.parque[t]"
    # is a glob that matches exactly the one file.
    return feed_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def incremental_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed incrementally from a checkpoint; read the landed rows back."""
    root = new_workspace(spark, "incremental-landing")
    run_available(_feed_stream(spark, tables_dir), IncrementalLanding(root), f"{root}/_checkpoint")
    feed = Inputs(spark, tables_dir).table("inventory_feed")
    tenants = sorted(r.t for r in feed.select(landing.topic_tenant().alias("t")).distinct().collect())
    frames = jobs.build_all(lambda t: jobs.read_bronze(spark, root, t), tenants)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*landing.BRONZE_COLUMNS)


def _maintained(spark: SparkSession, tables_dir: str) -> SnapshotMaintainer:
    inp = Inputs(spark, tables_dir)
    root = new_workspace(spark, "incremental-latest")
    maintainer = SnapshotMaintainer(f"{root}/state", inp.conformer)
    landed = _feed_stream(spark, tables_dir).transform(
        lambda s: landing.land_inventory(s, datetime.now(timezone.utc)))
    run_available(landed, maintainer, f"{root}/_checkpoint")
    return maintainer


def incremental_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions kept by the streaming snapshot after the whole feed has arrived."""
    m = _maintained(spark, tables_dir)
    return select_known(m.current(spark, "positions"), SILVER_COLUMNS)


def streaming_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per tenant and status, maintained batch by batch."""
    m = _maintained(spark, tables_dir)
    return m.current(spark, "status_counts").select("tenant_id", "stock_status", "n")


def streaming_regional_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional summary maintained batch by batch from the streaming snapshot."""
    m = _maintained(spark, tables_dir)
    return select_known(m.current(spark, "regional_summary"), SUMMARY_COLUMNS)
