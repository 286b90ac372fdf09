"""Batch jobs that write the tenant lake: Bronze landing, Silver snapshot, Gold publish.

The feed is decoded and written once, for all tenants; from there on each tenant is
processed as its own Spark job reading only its own input: its Bronze root for
Silver, its newest Silver snapshot for Gold.  Tenant jobs run concurrently from a thread pool so
small tenants do not leave the cluster idle (more threads than cores, as a
tenant's job spends much of its time committing files).  Row counts are read back from
what was written: Parquet answers a count from file footers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.layout import partition_path, utc_date_parts
from larder.operators import conform, health, landing
from larder.plans.inputs import (HEALTH_COLUMNS, SILVER_COLUMNS, SUMMARY_COLUMNS, inventory_conformer,
                                 select_known)
from larder.sources import lake

INVENTORY = "inventory"


def bronze_schema() -> T.StructType:
    """Column types of Bronze inventory rows."""
    types = {"partition": T.IntegerType(), "offset": T.LongType(), "_landed_at": T.TimestampType()}
    for f in landing.INTEGER_FIELDS:
        types[f] = T.IntegerType()
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in landing.BRONZE_COLUMNS])


def silver_schema() -> T.StructType:
    types = {"quantity": T.IntegerType(), "reserved_qty": T.IntegerType(), "available_qty": T.IntegerType(),
             "last_counted": T.TimestampType(), "_silver_processed_at": T.TimestampType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in SILVER_COLUMNS])


def health_schema() -> T.StructType:
    types = {f.name: f.dataType for f in silver_schema().fields}
    types.update({"daily_demand_estimate": T.DoubleType(), "coverage_days": T.DoubleType(),
                  "risk_flag": T.BooleanType()})
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in HEALTH_COLUMNS])


@dataclass
class Written:
    """Rows one job wrote for one tenant and table."""

    tenant_id: str
    layer: str
    row_count: int
    # Rows per (region, country) in lower case, where the job counts them.
    places: dict[tuple[str | None, str | None], int] = field(default_factory=dict)


def build_all(make, items, parallel: int = 16) -> list:
    """``make(item)`` for each item from a thread pool.

    Opening a table lists its folder on the driver; doing it for many tenants
    at once overlaps those listings.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(make, items))


def _run_all(tasks, parallel: int):
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return [r for r in pool.map(lambda f: f(), tasks) if r is not None]


def append_by_tenant(landed: DataFrame, root: str, obj: str, run_ts: datetime, parallel: int = 16) -> list[Written]:
    """Append decoded rows to the Bronze roots of their tenants and sources, reading the feed once.

    ``landed`` is written once, to a staging folder, in the files that Bronze
    will hold.  Each tenant's files are then moved to its own root, so the work
    on the feed does not depend on how many tenants there are.  Row counts per
    region and country come from the staged rows.
    """
    spark = landed.sparkSession
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    try:
        staged = lake.stage_bronze(landed, staging, run_ts)
        counts = staged.groupBy(F.col("tenant_id").alias("tenant"), F.col("source_system").alias("source"),
                                F.lower("_region").alias("r"), F.lower("_country").alias("c")).count().collect()

        def one(tenant: str, source: str):
            return lambda: lake.append_staged(spark, staging, root, tenant, source, obj, run_ts)

        _run_all([one(*k) for k in sorted({(r.tenant, r.source) for r in counts})], parallel)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    places: dict[str, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for r in counts:
        places[r.tenant][(r.r, r.c)] += r["count"]
    return [Written(t, "bronze", sum(p.values()), dict(p)) for t, p in sorted(places.items())]


def land_bronze(spark: SparkSession, feed: DataFrame, root: str, run_ts: datetime,
                tenants: list[str] | None = None, parallel: int = 16) -> list[Written]:
    """Append every tenant's valid messages to its Bronze root; tenants with none write nothing."""
    if tenants is not None:
        feed = feed.where(landing.topic_tenant().isin(tenants))
    return append_by_tenant(landing.land_inventory(feed, run_ts), root, INVENTORY, run_ts, parallel)


def read_bronze(spark: SparkSession, root: str, tenant: str, source: str | None = None) -> DataFrame:
    """Bronze inventory rows of one tenant and every run date, from the folder of one source or from all."""
    parts = build_all(lambda s: lake.read_layer(spark, root, "bronze", tenant, INVENTORY, bronze_schema(), source=s),
                      [source] if source is not None else list(landing.SOURCE_FIELDS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counts_by_tenant(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each tenant's table, all tenants in one job (zero when empty)."""
    out = {t: 0 for t in frames}
    if not frames:
        return out
    union = None
    for t, df in frames.items():
        part = df.select(F.lit(t).alias("_tenant"))
        union = part if union is None else union.unionByName(part)
    for r in union.groupBy("_tenant").count().collect():
        out[r["_tenant"]] = r["count"]
    return out


# Changes with the rules that turn Bronze rows into positions, so that older snapshots are not built upon.
SILVER_RULES = 1


def spec_print(spec: conform.ObjectSpec) -> str:
    """Fingerprint of all that decides how a tenant's Bronze rows become positions."""
    return hashlib.sha256(f"{SILVER_RULES} {spec!r}".encode()).hexdigest()


@dataclass
class Refresh:
    """How one tenant's next snapshot is made, and what to remember about it."""

    positions: DataFrame
    facts: dict


def next_positions(spark: SparkSession, root: str, spec: conform.ObjectSpec, run_ts: datetime) -> Refresh:
    """A tenant's current positions: the newest snapshot merged with what landed since.

    All of Bronze is read again if the registry's spec, or the rules here,
    changed since that snapshot, or if it is of a later date than this run.
    The newest version of a position is a maximum, so merging gives the same
    positions as reading everything.
    """
    tenant, conformer = spec.tenant_id, inventory_conformer({spec.tenant_id: spec})
    newest = lake.newest_snapshot(spark, root, tenant, INVENTORY)
    date, facts = newest or ("", {})
    known = facts.get("spec") == spec_print(spec) and date <= "-".join(utc_date_parts(run_ts))
    merged, fresh = {}, []
    for source in landing.SOURCE_FIELDS:
        merged[source], runs = lake.runs_since(spark, root, tenant, source, INVENTORY, facts["merged"][source] if known else 0)
        if runs:
            rows = lake.read_layer(spark, root, "bronze", tenant, INVENTORY, bronze_schema(), source=source)
            fresh.append(rows.where(lake.landed_in(runs)) if known else rows)
    bronze = reduce(DataFrame.unionByName, fresh) if fresh else spark.createDataFrame([], bronze_schema())
    before = lake.read_layer(spark, root, "silver", tenant, INVENTORY, silver_schema(), date=date) if known else None
    positions = conform.silver_positions(spark, bronze.select(*landing.BRONZE_COLUMNS), conformer, run_ts, before=before)
    return Refresh(select_known(positions, SILVER_COLUMNS), {"spec": spec_print(spec), "merged": merged})


def refresh_silver(spark: SparkSession, root: str, specs: dict[str, conform.ObjectSpec], tenants: list[str],
                   run_ts: datetime, parallel: int = 16) -> list[Written]:
    """Bring each tenant's current positions up to date with its Bronze and snapshot them.

    Frames are built before any is written: building one changes a setting of
    the session, writing it does not.  Snapshots are shown once their rows are
    counted; one without rows counts as the tenant's newest too.
    """
    done = [t for t in tenants if t in specs]
    made = dict(zip(done, build_all(lambda t: next_positions(spark, root, specs[t], run_ts), done, parallel)))
    versions = dict(zip(done, build_all(lambda t: lake.write_silver_version(made[t].positions, root, t, INVENTORY, run_ts),
                                        done, parallel)))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("region", "country")])
    places = counts_by_place({t: lake.read_versions(spark, path, [path + versions[t]], schema) for t in done
                              for path in [partition_path(root, "silver", t, INVENTORY, run_date=run_ts)]})
    build_all(lambda t: lake.commit_silver(spark, root, t, INVENTORY, run_ts, versions[t], sum(places[t].values()), **made[t].facts),
              done, parallel)
    return [Written(t, "silver", sum(p.values()), p) for t, p in sorted(places.items())]


def counts_by_place(frames: dict[str, DataFrame]) -> dict[str, dict[tuple, int]]:
    """Rows of each tenant's table per region and country partition, all tenants in one job."""
    out: dict[str, dict[tuple, int]] = {t: {} for t in frames}
    parts = [df.select(F.lit(t).alias("_tenant"), "region", "country") for t, df in frames.items()]
    if parts:
        for r in reduce(DataFrame.unionByName, parts).groupBy("_tenant", "region", "country").count().collect():
            out[r["_tenant"]][(r.region, r.country)] = r["count"]
    return out


def newest_dates(spark: SparkSession, root: str, tenants: list[str]) -> dict[str, str]:
    """Date of the newest Silver snapshot of each tenant that has positions in it.

    A tenant whose newest snapshot is empty is left out, whatever older ones hold.
    """
    newest = build_all(lambda t: lake.newest_snapshot(spark, root, t, INVENTORY), tenants)
    return {t: found[0] for t, found in zip(tenants, newest) if found and found[1]["rows"]}


@dataclass
class GoldRun:
    """Rows written per tenant and table, and the run's two reports."""

    written: list[Written]
    critical: DataFrame | None
    overstock: DataFrame | None


def publish_gold(spark: SparkSession, root: str, tenants: list[str], run_ts: datetime,
                 parallel: int = 16, k: int = 10) -> GoldRun:
    """Replace each tenant's Gold tables from its newest Silver snapshot.

    Health is written once; the summary and risk tables are derived from the
    written health, so Silver is not recomputed for them.  Readers see the three
    change together.  Tenants whose newest Silver snapshot is empty, or who have
    none, write nothing.
    """
    dates = newest_dates(spark, root, tenants)

    def one(tenant: str):
        def task():
            current = lake.read_layer(spark, root, "silver", tenant, INVENTORY, silver_schema(), date=dates[tenant])
            made = {"inventory_health": lake.write_gold(health.inventory_health(current.select(*SILVER_COLUMNS)), root,
                                                        tenant, "inventory_health")}
            h = spark.read.schema(health_schema()).parquet(made["inventory_health"])
            summary = select_known(health.regional_summary(h, run_ts), SUMMARY_COLUMNS)
            made["regional_summary"] = lake.write_gold(summary, root, tenant, "regional_summary")
            made["stock_risk"] = lake.write_gold(health.stock_risk(h), root, tenant, "stock_risk")
            lake.commit_gold(spark, root, tenant, made)
            return tenant
        return task

    done = sorted(_run_all([one(t) for t in tenants if t in dates], parallel))
    written = []
    for table in ("inventory_health", "regional_summary", "stock_risk"):
        frames = build_all(lambda t: read_gold(spark, root, t, table), done)
        counts = counts_by_tenant(dict(zip(done, frames)))
        written += [Written(t, table, n) for t, n in counts.items()]
    healths = build_all(lambda t: read_gold(spark, root, t, "inventory_health"), done)
    crit = over = None
    for h in healths:
        c, o = health.critical_positions(h, k), health.top_overstock(h, k)
        crit = c if crit is None else crit.unionByName(c)
        over = o if over is None else over.unionByName(o)
    return GoldRun(sorted(written, key=lambda w: (w.tenant_id, w.layer)), crit, over)


def summary_schema() -> T.StructType:
    longs = ("total_quantity", "total_available", "total_reserved", "warehouse_count", "critical_warehouses",
             "overstocked_warehouses")
    doubles = ("avg_coverage_days", "min_coverage_days", "max_coverage_days")
    fields = []
    for c in SUMMARY_COLUMNS:
        t = (T.LongType() if c in longs else T.DoubleType() if c in doubles
             else T.TimestampType() if c == "_gold_processed_at" else T.StringType())
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def forecast_health_schema() -> T.StructType:
    return T.StructType(health_schema().fields + [T.StructField("predicted_demand", T.IntegerType()),
                                                  T.StructField("positions_in_group", T.LongType())])


GOLD_SCHEMAS = {"inventory_health": health_schema, "stock_risk": health_schema, "regional_summary": summary_schema,
                "forecast_health": forecast_health_schema, "forecast_stock_risk": forecast_health_schema,
                "forecast_regional_summary": summary_schema}
FORECAST_TABLES = ("forecast_health", "forecast_regional_summary", "forecast_stock_risk")


def read_gold(spark: SparkSession, root: str, tenant: str, table: str, with_partitions: bool = False) -> DataFrame:
    """One tenant's Gold table (empty when never published)."""
    if table not in GOLD_SCHEMAS:
        raise ValueError(f"unknown Gold table {table!r}; expected one of {sorted(GOLD_SCHEMAS)}")
    schema = GOLD_SCHEMAS[table]()
    df = lake.read_layer(spark, root, "gold", tenant, table, schema)
    return df if with_partitions else df.select(*schema.fieldNames())


def read_forecast_gold(spark: SparkSession, root: str, tenant: str, table: str, period: str) -> DataFrame:
    """One tenant's forecast Gold table for one period."""
    schema = GOLD_SCHEMAS[table]()
    df = lake.read_layer(spark, root, "gold", tenant, table, schema, partitions=("period",) + lake.GOLD_PARTITIONS)
    return df.where(F.col("period") == period).select(*schema.fieldNames())


def publish_forecast_gold(spark: SparkSession, root: str, tenants: list[str], forecasts: DataFrame, period: str,
                          run_ts: datetime, parallel: int = 16) -> list[Written]:
    """Replace each tenant's forecast-based Gold tables for one period.

    Health uses the period's forecast demand; the summary and risk tables are
    derived from the written health by the same rules as the flat-estimate
    tables.  Each period is its own folder, replaced whole.
    """
    from larder.operators import forecast as fc
    from larder.plans.master_data import FORECAST_HEALTH_COLUMNS

    dates = newest_dates(spark, root, tenants)

    def one(tenant: str):
        def task():
            current = lake.read_layer(spark, root, "silver", tenant, INVENTORY, silver_schema(), date=dates[tenant])
            h = health.inventory_health(current.select(*SILVER_COLUMNS))
            scored = fc.forecast_coverage(h, forecasts.where(F.col("tenant_id") == tenant), period)
            made = {f"forecast_health/{period}": lake.write_gold(select_known(scored, FORECAST_HEALTH_COLUMNS), root, tenant,
                                                                 "forecast_health", period)}
            written = spark.read.schema(forecast_health_schema()).parquet(made[f"forecast_health/{period}"])
            summary = select_known(health.regional_summary(written, run_ts, job_name="forecast_gold_refresh"),
                                   SUMMARY_COLUMNS)
            made[f"forecast_regional_summary/{period}"] = lake.write_gold(summary, root, tenant, "forecast_regional_summary", period)
            made[f"forecast_stock_risk/{period}"] = lake.write_gold(health.stock_risk(written), root, tenant, "forecast_stock_risk",
                                                                    period)
            lake.commit_gold(spark, root, tenant, made)
            return tenant
        return task

    done = sorted(_run_all([one(t) for t in tenants if t in dates], parallel))
    out = []
    for table in FORECAST_TABLES:
        frames = build_all(lambda t: read_forecast_gold(spark, root, t, table, period), done)
        out += [Written(t, table, n) for t, n in counts_by_tenant(dict(zip(done, frames))).items()]
    return sorted(out, key=lambda w: (w.tenant_id, w.layer))


def scan_layer(spark: SparkSession, root: str, tenant: str, layer: str, obj: str, source: str | None = None) -> DataFrame:
    """All of one tenant's rows of a layer's object, with partition values as text.

    ``obj`` is ``inventory`` for Bronze and Silver, or a Gold table name.  Only
    Bronze is kept by source; asking another layer for one is an error.
    """
    if source is not None and layer != "bronze":
        raise ValueError(f"{layer} has no sources; only Bronze is kept by source")
    if layer == "bronze":
        if obj.lower() != INVENTORY:
            raise ValueError(f"Bronze holds {INVENTORY!r}, not {obj!r}")
        return read_bronze(spark, root, tenant, source)
    if layer == "silver":
        return lake.read_layer(spark, root, "silver", tenant, obj, silver_schema())
    if layer == "gold":
        return read_gold(spark, root, tenant, obj.lower(), with_partitions=True)
    raise ValueError(f"unknown layer {layer!r}; expected bronze, silver or gold")


def medallion_refresh(spark: SparkSession, feed: DataFrame, specs: dict[str, conform.ObjectSpec], root: str,
                      run_ts: datetime, parallel: int = 16) -> list[Written]:
    """Bronze landing, Silver transform and Gold publish in order for every tenant.

    A stage that writes nothing for a tenant ends that tenant's run.
    """
    bronze = land_bronze(spark, feed, root, run_ts, parallel=parallel)
    landed = sorted({w.tenant_id for w in bronze if w.row_count > 0})
    silver = refresh_silver(spark, root, specs, landed, run_ts, parallel)
    refreshed = sorted({w.tenant_id for w in silver if w.row_count > 0})
    gold = publish_gold(spark, root, refreshed, run_ts, parallel)
    return bronze + silver + gold.written


def written_frame(spark: SparkSession, written: list[Written], name: str = "layer") -> DataFrame:
    """Report of rows written, one row per tenant and layer or table."""
    schema = T.StructType([T.StructField("tenant_id", T.StringType()), T.StructField(name, T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(w.tenant_id, w.layer, w.row_count) for w in written], schema)


def run_date_filter(run_ts: datetime):
    y, m, d = utc_date_parts(run_ts)
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)
