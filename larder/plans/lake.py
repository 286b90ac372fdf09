"""Queries that run the lake jobs and read their tables back.

Each query writes into a fresh folder under the session's shared checkpoint
folder, so runs never see each other's files.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.layout import LAYERS
from larder.operators import landing, warehouse
from larder.plans import jobs
from larder.plans.inputs import (DEFAULT_PERIOD, DEFAULT_RUN_TS, HEALTH_COLUMNS, SECOND_RUN_TS, SILVER_COLUMNS, SUMMARY_COLUMNS,
                                 Inputs)
from larder.plans.workspace import new_workspace
from larder.sources import lake

_PLACE_DATE = ("region", "country", "year", "month", "day")


def _landed(spark: SparkSession, tables_dir: str, purpose: str, runs=(DEFAULT_RUN_TS,), tenant: str | None = None):
    inp = Inputs(spark, tables_dir)
    root = new_workspace(spark, purpose)
    written = []
    for ts in runs:
        written += jobs.land_bronze(spark, inp.feed, root, ts, tenants=[tenant] if tenant else None)
    tenants = sorted({w.tenant_id for w in written})
    return inp, root, tenants


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out if out is not None else empty


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every tenant's messages into Bronze and read the landed rows back."""
    inp, root, tenants = _landed(spark, tables_dir, "bronze-landing")
    frames = [f.select(*landing.BRONZE_COLUMNS) for f in jobs.build_all(lambda t: jobs.read_bronze(spark, root, t),
                                                                         tenants)]
    return _union(frames, inp.bronze.limit(0))


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the same feed in two runs; Bronze then holds every row once per run."""
    inp, root, tenants = _landed(spark, tables_dir, "bronze-append", runs=(DEFAULT_RUN_TS, SECOND_RUN_TS))
    frames = jobs.build_all(lambda t: jobs.read_bronze(spark, root, t), tenants)
    return _union(frames, inp.bronze.limit(0)).select(*landing.BRONZE_COLUMNS, *_PLACE_DATE)


def _silvered(spark, tables_dir, purpose, runs=(DEFAULT_RUN_TS,), tenant=None):
    inp, root, tenants = _landed(spark, tables_dir, purpose, tenant=tenant)
    written = []
    for ts in runs:
        written += jobs.refresh_silver(spark, root, inp.inventory_specs, tenants, ts)
    return inp, root, sorted({w.tenant_id for w in written})


def _read_silver(spark, root, tenants) -> DataFrame:
    frames = jobs.build_all(lambda t: lake.read_layer(spark, root, "silver", t, jobs.INVENTORY, jobs.silver_schema()),
                            tenants)
    empty = spark.createDataFrame([], jobs.silver_schema()).withColumns({c: F.lit(None).cast("string")
                                                                          for c in _PLACE_DATE})
    return _union(frames, empty).select(*SILVER_COLUMNS, *_PLACE_DATE)


def silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run date's snapshot twice; the second replaces the first whole."""
    rerun = DEFAULT_RUN_TS + timedelta(hours=1)
    inp, root, tenants = _silvered(spark, tables_dir, "silver-snapshot", runs=(rerun, DEFAULT_RUN_TS))
    return _read_silver(spark, root, tenants).where(jobs.run_date_filter(DEFAULT_RUN_TS))


def layer_scan(spark: SparkSession, tables_dir: str, layer: str = "silver", obj: str = "inventory",
               tenant: str | None = None) -> DataFrame:
    """Every row of a tenant's table in a layer (none named: every tenant's), after Silver snapshots on two run dates."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    inp, root, tenants = _silvered(spark, tables_dir, "layer-scan", runs=(DEFAULT_RUN_TS, SECOND_RUN_TS), tenant=tenant)
    if layer == "gold":
        jobs.publish_gold(spark, root, tenants, SECOND_RUN_TS)
    frames = jobs.build_all(lambda t: jobs.scan_layer(spark, root, t, layer, obj), tenants)
    if layer == "silver":
        return _union(frames, _read_silver(spark, root, [])).select(*SILVER_COLUMNS, *_PLACE_DATE)
    return _union(frames, frames[0].limit(0)) if frames else _read_silver(spark, root, [])


def tenant_scoped_read(spark: SparkSession, tables_dir: str, tenant: str | None = None, layer: str = "silver",
                       obj: str = "inventory", source: str | None = None, region: str | None = None,
                       country: str | None = None, year: str | None = None, month: str | None = None,
                       day: str | None = None) -> DataFrame:
    """A tenant's slice of a layer for the given partition values, for Bronze also of one source (none given: all)."""
    _, root, tenants = _silvered(spark, tables_dir, "tenant-scoped-read", tenant=tenant)
    if layer == "gold":
        jobs.publish_gold(spark, root, tenants, DEFAULT_RUN_TS)
    cond = lake.partition_filter(region=region, country=country, year=year, month=month, day=day)
    if layer == "silver" and source is None:
        return _read_silver(spark, root, tenants).where(cond)
    frames = jobs.build_all(lambda t: jobs.scan_layer(spark, root, t, layer, obj, source), tenants)
    return _union(frames, _read_silver(spark, root, [])).where(cond)


def _golden(spark, tables_dir, purpose, silver_runs=(DEFAULT_RUN_TS,), gold_runs=(DEFAULT_RUN_TS,), tenant=None):
    inp, root, tenants = _silvered(spark, tables_dir, purpose, runs=silver_runs, tenant=tenant)
    runs = [jobs.publish_gold(spark, root, tenants, ts) for ts in gold_runs]
    return inp, root, tenants, runs


def gold_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Gold from the newest of two Silver snapshots; rows per tenant and table."""
    _, _, _, runs = _golden(spark, tables_dir, "gold-aggregate", silver_runs=(DEFAULT_RUN_TS, SECOND_RUN_TS),
                            gold_runs=(SECOND_RUN_TS,))
    return jobs.written_frame(spark, runs[-1].written, "table_name")


def gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Gold twice; health read back holds only the second publish."""
    _, root, tenants, _ = _golden(spark, tables_dir, "gold-publish", gold_runs=(DEFAULT_RUN_TS, SECOND_RUN_TS))
    return _read_gold_all(spark, root, tenants, "inventory_health")


def _read_gold_all(spark, root, tenants, table) -> DataFrame:
    frames = jobs.build_all(lambda t: jobs.read_gold(spark, root, t, table), tenants)
    return _union(frames, spark.createDataFrame([], jobs.GOLD_SCHEMAS[table]()))


def gold_filtered_read(spark: SparkSession, tables_dir: str, table: str = "inventory_health",
                       filters: dict[str, object] | None = None, tenant: str | None = None) -> DataFrame:
    """A tenant's Gold table (none named: every tenant's) with an AND of column equality filters."""
    _, root, tenants, _ = _golden(spark, tables_dir, "gold-filtered-read", tenant=tenant)
    frames = jobs.build_all(lambda t: filtered_gold(spark, root, t, table, filters or {}), tenants)
    return _union(frames, spark.createDataFrame([], jobs.GOLD_SCHEMAS[table]()))


def filtered_gold(spark: SparkSession, root: str, tenant: str, table: str, filters: dict[str, object]) -> DataFrame:
    """One tenant's Gold table where every filter column equals its value.

    An unknown column is an error.  Filters on ``_region``/``_country`` also
    prune on the lower-cased partition folders before the exact comparison.
    """
    df = jobs.read_gold(spark, root, tenant, table, with_partitions=True)
    columns = jobs.GOLD_SCHEMAS[table]().fieldNames()
    cond = F.lit(True)
    for name, value in filters.items():
        if name not in columns:
            raise ValueError(f"{table} has no column {name!r}")
        cond = cond & (F.col(name) == F.lit(value))
        if name in ("_region", "_country") and isinstance(value, str):
            cond = cond & (F.col(name[1:]) == value.lower())
    return df.where(cond).select(*columns)


def health_by_country(spark: SparkSession, tables_dir: str, country: str | None = None,
                      tenant: str | None = None) -> DataFrame:
    """A tenant's published health (none named: every tenant's), optionally for one country (exact match)."""
    _, root, tenants, _ = _golden(spark, tables_dir, "health-by-country", tenant=tenant)
    filters = {"_country": country} if country else {}
    frames = jobs.build_all(lambda t: filtered_gold(spark, root, t, "inventory_health", filters), tenants)
    return _union(frames, spark.createDataFrame([], jobs.health_schema())).select(*HEALTH_COLUMNS)


def summary_by_region(spark: SparkSession, tables_dir: str, region: str | None = None,
                      tenant: str | None = None) -> DataFrame:
    """A tenant's published regional summary (none named: every tenant's), optionally for one region."""
    _, root, tenants, _ = _golden(spark, tables_dir, "summary-by-region", tenant=tenant)
    filters = {"_region": region} if region else {}
    frames = jobs.build_all(lambda t: filtered_gold(spark, root, t, "regional_summary", filters), tenants)
    return _union(frames, spark.createDataFrame([], jobs.summary_schema())).select(*SUMMARY_COLUMNS)


def forecast_gold_refresh(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Publish forecast-based Gold tables for a period; rows per tenant and table."""
    inp, root, tenants = _silvered(spark, tables_dir, "forecast-gold-refresh")
    written = jobs.publish_forecast_gold(spark, root, tenants, inp.table("forecasts"), period, DEFAULT_RUN_TS)
    return jobs.written_frame(spark, written, "table_name")


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled refresh of every tenant; rows written per tenant and layer."""
    inp = Inputs(spark, tables_dir)
    root = new_workspace(spark, "medallion-refresh")
    written = jobs.medallion_refresh(spark, inp.feed, inp.inventory_specs, root, DEFAULT_RUN_TS)
    return jobs.written_frame(spark, written, "layer")


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tenant, layer and lower-cased region and country partition."""
    inp = Inputs(spark, tables_dir)

    def counts(df: DataFrame, layer: str) -> DataFrame:
        return (df.groupBy("tenant_id", F.lower("_region").alias("region"), F.lower("_country").alias("country"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("layer", F.lit(layer)))

    out = counts(inp.bronze, "bronze").unionByName(counts(inp.silver, "silver"))
    return out.select("tenant_id", "layer", "region", "country", "n")


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tenant in the feed, Bronze, Silver and Gold health (zeros shown)."""
    inp = Inputs(spark, tables_dir)
    feed = inp.feed.groupBy(landing.topic_tenant().alias("tenant_id")).agg(F.count(F.lit(1)).alias("feed"))
    bronze = inp.bronze.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("bronze"))
    silver = inp.silver.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("silver"))
    wide = feed.join(bronze, "tenant_id", "left").join(silver, "tenant_id", "left")
    wide = wide.withColumn("health", F.col("silver"))
    stacked = wide.select("tenant_id", F.explode(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.coalesce(F.col(layer), F.lit(0)).cast("long").alias("n"))
        for layer in ("feed", "bronze", "silver", "health")])).alias("x"))
    return stacked.select("tenant_id", "x.layer", "x.n")


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine dropped messages, a folder per tenant and run date, and read the run's back."""
    run_date = DEFAULT_RUN_TS.date().isoformat()
    path = f"{new_workspace(spark, 'landing-rejects')}/quarantine"
    rejects = landing.landing_rejects(Inputs(spark, tables_dir).feed).withColumn("_run_date", F.lit(run_date))
    rejects.write.mode("append").partitionBy("tenant_id", "_run_date").parquet(path)
    return (spark.read.schema(rejects.schema).parquet(path).where(F.col("_run_date") == run_date)
            .select("topic", "partition", "offset", "reason", "value"))


def warehouse_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every tenant's warehouse master messages into Bronze and read the landed rows back."""
    landed = warehouse.land_warehouses(Inputs(spark, tables_dir).table("warehouse_feed"), DEFAULT_RUN_TS)
    root = new_workspace(spark, "warehouse-landing")
    written = jobs.append_by_tenant(landed.withColumn("source_system", F.lit("sap_erp")), root, "warehouse", DEFAULT_RUN_TS)
    frames = jobs.build_all(lambda w: lake.read_layer(spark, root, "bronze", w.tenant_id, "warehouse", landed.schema,
                                                      source="sap_erp").select(*landed.columns), written)
    return _union(frames, landed.limit(0))


def gold_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a Gold run reports: each tenant's ten most critical positions and ten largest overstocks."""
    run = _golden(spark, tables_dir, "gold-run-report")[3][-1]
    if run.critical is None:
        return spark.createDataFrame([], "tenant_id string, report string, entry string")
    return reduce(DataFrame.unionByName, [
        df.select("tenant_id", F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("entry"))
        for name, df in (("critical", run.critical), ("overstock", run.overstock))])
