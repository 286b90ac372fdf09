"""Gold: stock health of current positions and the reports built on it.

Everything here is built from ``inventory_health`` rows (one per current
position) with built-in aggregates and windows.  Grouped measures are
aggregated partially on the map side; per-tenant top-k lists use a
``row_number`` filter, which Spark turns into a per-task group limit before the
shuffle, so a tenant holding a third of all positions sends only k rows per
task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Coverage thresholds in days; each comparison is inclusive."""

    critical: float = 7.0
    low: float = 14.0
    overstocked: float = 90.0
    period_days: int = 30


DEFAULT = Thresholds()
RISK_STATUSES = ("CRITICAL", "OUT_OF_STOCK", "OVERSTOCKED")
URGENT_STATUSES = ("CRITICAL", "OUT_OF_STOCK")


def coverage_estimate(positions: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Daily demand as quantity spread over one period, and days of coverage.

    Demand is quantity / period when quantity is positive, else 0.0; coverage
    is quantity / demand rounded half up to one decimal, else 0.0.
    """
    q = F.col("quantity")
    demand = F.when(q > 0, q / F.lit(float(th.period_days))).otherwise(F.lit(0.0))
    return (positions.withColumn("daily_demand_estimate", demand)
            .withColumn("coverage_days", F.when(F.col("daily_demand_estimate") > 0,
                                                F.round(q / F.col("daily_demand_estimate"), 1))
                        .otherwise(F.lit(0.0))))


def status_column(th: Thresholds = DEFAULT, null_coverage_overstocked: bool = False) -> Column:
    """First match of out of stock, critical, low, overstocked, else healthy."""
    q, cov = F.col("quantity"), F.col("coverage_days")
    out = F.when(q == 0, F.lit("OUT_OF_STOCK"))
    if null_coverage_overstocked:
        out = out.when(cov.isNull(), F.lit("OVERSTOCKED"))
    return (out.when(cov <= th.critical, F.lit("CRITICAL"))
            .when(cov <= th.low, F.lit("LOW"))
            .when(cov >= th.overstocked, F.lit("OVERSTOCKED"))
            .otherwise(F.lit("HEALTHY")))


def stock_status(with_coverage: DataFrame, th: Thresholds = DEFAULT,
                 null_coverage_overstocked: bool = False) -> DataFrame:
    """Add ``stock_status`` and ``risk_flag`` (coverage at or below critical, never null)."""
    return (with_coverage.withColumn("stock_status", status_column(th, null_coverage_overstocked))
            .withColumn("risk_flag", F.coalesce(F.col("coverage_days") <= th.critical, F.lit(False))))


def inventory_health(positions: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Silver positions with demand estimate, coverage, status and risk flag."""
    return stock_status(coverage_estimate(positions, th), th)


def stock_risk(health: DataFrame) -> DataFrame:
    """Critical, out-of-stock and overstocked positions, all columns kept."""
    return health.where(F.col("stock_status").isin(*RISK_STATUSES))


def region_status(th: Thresholds = DEFAULT) -> Column:
    """Group status from its minimum and average coverage."""
    mn, avg = F.col("min_coverage_days"), F.col("avg_coverage_days")
    return (F.when(mn <= th.critical, F.lit("CRITICAL")).when(mn <= th.low, F.lit("LOW"))
            .when(avg >= th.overstocked, F.lit("OVERSTOCKED")).otherwise(F.lit("HEALTHY")))


def _avg_tenths(c: str) -> Column:
    """Average of a one-decimal measure computed on integer tenths.

    Summing exact integers makes the result independent of summation order,
    which a distributed double sum is not.
    """
    return (F.sum(F.round(F.col(c) * 10).cast("long")) / F.count(F.col(c)) / F.lit(10.0))


def summary_measures(th: Thresholds = DEFAULT) -> list[Column]:
    """Aggregates of the regional summary over a group of positions."""
    status = F.col("stock_status")
    return [
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("available_qty").cast("long")).alias("total_available"),
        F.sum(F.col("reserved_qty").cast("long")).alias("total_reserved"),
        _avg_tenths("coverage_days").alias("avg_coverage_days"),
        F.min("coverage_days").alias("min_coverage_days"),
        F.max("coverage_days").alias("max_coverage_days"),
        F.count(F.lit(1)).alias("warehouse_count"),
        F.count_if(status == "CRITICAL").alias("critical_warehouses"),
        F.count_if(status == "OVERSTOCKED").alias("overstocked_warehouses"),
    ]


SUMMARY_KEYS = ("tenant_id", "_region", "_country", "product_sku")


def regional_summary(health: DataFrame, run_ts: datetime, th: Thresholds = DEFAULT,
                     job_name: str = "gold_aggregate") -> DataFrame:
    """Per tenant, region, country and product: totals, coverage spread and status."""
    return (health.groupBy(*SUMMARY_KEYS).agg(*summary_measures(th))
            .withColumn("region_stock_status", region_status(th))
            .withColumn("_gold_processed_at", F.lit(run_ts))
            .withColumn("_gold_job", F.lit(job_name)))


def overstock_summary(health: DataFrame) -> DataFrame:
    """Overstocked units, average coverage and warehouses by tenant, product and region."""
    return (health.where(F.col("stock_status") == "OVERSTOCKED")
            .groupBy("tenant_id", "product_sku", "_region")
            .agg(F.sum(F.col("quantity").cast("long")).alias("total_qty"),
                 _avg_tenths("coverage_days").alias("avg_coverage_days"),
                 F.count(F.lit(1)).alias("warehouses")))


def status_counts(health: DataFrame) -> DataFrame:
    """Positions per tenant and stock status."""
    return health.groupBy("tenant_id", "stock_status").agg(F.count(F.lit(1)).alias("n"))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows per partition in ``order``, numbered from 1 as ``rank``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def critical_positions(health: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the k critical or out-of-stock positions with the least coverage."""
    urgent = health.where(F.col("stock_status").isin(*URGENT_STATUSES))
    ranked = top_k(urgent, ["tenant_id"],
                   [F.col("coverage_days").asc_nulls_last(), F.col("product_sku").asc(),
                    F.col("warehouse_code").asc()], k)
    return ranked.select("tenant_id", "rank", "product_sku", "warehouse_code", "_country",
                         "quantity", "coverage_days", "stock_status")


def top_overstock(health: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the k overstock groups with the highest average coverage."""
    ranked = top_k(overstock_summary(health), ["tenant_id"],
                   [F.col("avg_coverage_days").desc_nulls_last(), F.col("product_sku").asc_nulls_last(),
                    F.col("_region").asc_nulls_last()], k)
    return ranked.select("tenant_id", "rank", "product_sku", "_region", "total_qty",
                         "avg_coverage_days", "warehouses")


def lowest_coverage_products(health: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the k products whose weakest position has the lowest coverage."""
    per_product = (health.groupBy("tenant_id", "product_sku")
                   .agg(F.min("coverage_days").alias("min_coverage_days"),
                        F.count(F.lit(1)).alias("positions")))
    ranked = top_k(per_product, ["tenant_id"],
                   [F.col("min_coverage_days").asc_nulls_last(), F.col("product_sku").asc()], k)
    return ranked.select("tenant_id", "rank", "product_sku", "min_coverage_days", "positions")


def critical_by_country(health: DataFrame) -> DataFrame:
    """Countries per tenant ranked by critical or out-of-stock positions (ties share a rank)."""
    per_country = (health.groupBy("tenant_id", "_country")
                   .agg(F.count_if(F.col("stock_status").isin(*URGENT_STATUSES)).alias("critical"),
                        F.count(F.lit(1)).alias("positions")))
    w = Window.partitionBy("tenant_id").orderBy(F.col("critical").desc())
    return per_country.withColumn("rank", F.rank().over(w))


# Columns of a position in the assistant's text context, in order.
REPORT_COLUMNS = ("product_sku", "warehouse_code", "_country", "quantity", "available_qty",
                  "coverage_days", "stock_status")


def report_projection(health: DataFrame) -> DataFrame:
    """Report columns of each position, coverage rounded to one decimal half to even."""
    cols = [F.bround("coverage_days", 1).alias(c) if c == "coverage_days" else F.col(c)
            for c in REPORT_COLUMNS if c in health.columns]
    return health.select("tenant_id", *cols)


def distinct_skus(positions: DataFrame) -> DataFrame:
    """Approximate distinct products per tenant, region and country, with exact position counts.

    Uses mergeable HLL sketches (exact while a group's sketch is in list or set
    mode, i.e. for small groups); sketches can be stored and merged across
    regions without rescanning positions.
    """
    return (positions.groupBy("tenant_id", F.lower(F.trim("_region")).alias("region"),
                              F.lower(F.trim("_country")).alias("country"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_sku", 12)).cast("double")
                 .alias("distinct_skus_estimate"),
                 F.count(F.lit(1)).alias("positions")))


def coverage_quantiles(health: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of coverage per tenant and region."""
    rows = health.where(F.col("coverage_days").isNotNull())
    return (rows.groupBy("tenant_id", F.lower(F.trim("_region")).alias("region"))
            .agg(F.percentile_approx("coverage_days", [0.5, 0.9], accuracy).alias("_q"),
                 F.count(F.lit(1)).alias("positions"))
            .select("tenant_id", "region", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    "positions"))


def org_rollup(health: DataFrame) -> DataFrame:
    """Summary measures at country, region and whole-tenant level (rollup)."""
    status = F.col("stock_status")
    agg = (health.rollup("tenant_id", "_region", "_country")
           .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
                F.sum(F.col("available_qty").cast("long")).alias("total_available"),
                F.sum(F.col("reserved_qty").cast("long")).alias("total_reserved"),
                _avg_tenths("coverage_days").alias("avg_coverage_days"),
                F.min("coverage_days").alias("min_coverage_days"),
                F.max("coverage_days").alias("max_coverage_days"),
                F.count(F.lit(1)).alias("positions"),
                F.count_if(status == "CRITICAL").alias("critical_positions"),
                F.count_if(status == "OUT_OF_STOCK").alias("out_of_stock_positions"),
                F.count_if(status == "OVERSTOCKED").alias("overstocked_positions"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("country")).when(F.col("_g") == 1, F.lit("region"))
             .when(F.col("_g") == 3, F.lit("global")))
    return (agg.withColumn("level", level).where(F.col("level").isNotNull())
            .select("tenant_id", "level", F.col("_region").alias("region"), F.col("_country").alias("country"),
                    "total_quantity", "total_available", "total_reserved", "avg_coverage_days",
                    "min_coverage_days", "max_coverage_days", "positions", "critical_positions",
                    "out_of_stock_positions", "overstocked_positions"))
