"""Gold queries over the health of current positions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.operators import health as H
from larder.plans.inputs import HEALTH_COLUMNS, SUMMARY_COLUMNS, Inputs, select_known


def inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock health per current position."""
    return select_known(Inputs(spark, tables_dir).health, HEALTH_COLUMNS)


def coverage_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily demand and days of coverage per current position."""
    return Inputs(spark, tables_dir).health.select(
        "tenant_id", "product_sku", "warehouse_code", "quantity", "daily_demand_estimate", "coverage_days")


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock status and risk flag per current position."""
    return Inputs(spark, tables_dir).health.select(
        "tenant_id", "product_sku", "warehouse_code", "quantity", "coverage_days", "stock_status", "risk_flag")


def stock_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions at risk or overstocked."""
    return select_known(H.stock_risk(Inputs(spark, tables_dir).health), HEALTH_COLUMNS)


def regional_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, region, country and product: totals, coverage and status."""
    return select_known(Inputs(spark, tables_dir).summary, SUMMARY_COLUMNS)


def region_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each regional summary group."""
    return Inputs(spark, tables_dir).summary.select(
        "tenant_id", "_region", "_country", "product_sku", "min_coverage_days", "avg_coverage_days",
        "region_stock_status")


def overstock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overstocked units by tenant, product and region."""
    return H.overstock_summary(Inputs(spark, tables_dir).health)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per tenant and stock status."""
    return H.status_counts(Inputs(spark, tables_dir).health)


def critical_positions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per tenant, the k most urgent positions."""
    return H.critical_positions(Inputs(spark, tables_dir).health, k)


def top_overstock(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per tenant, the k overstock groups with the highest average coverage."""
    return H.top_overstock(Inputs(spark, tables_dir).health, k)


def lowest_coverage_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per tenant, the k products with the weakest position."""
    return H.lowest_coverage_products(Inputs(spark, tables_dir).health, k)


def critical_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by critical or out-of-stock positions, per tenant."""
    return H.critical_by_country(Inputs(spark, tables_dir).health).select(
        "tenant_id", "_country", "critical", "positions", "rank")


def report_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health rows in the assistant's report columns."""
    return H.report_projection(Inputs(spark, tables_dir).health)


def approx_distinct_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per tenant, region and country."""
    return H.distinct_skus(Inputs(spark, tables_dir).silver)


def org_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock measures at country, region and whole-tenant level."""
    return H.org_rollup(Inputs(spark, tables_dir).health)


# DuckDB statements stating what the health queries return, over the raw
# tables registered as views; used by the tests to check the Spark plans.
POSITIONS_CTE = (Path(__file__).with_name("inventory_positions.sql")).read_text()

INVENTORY_HEALTH_SQL = POSITIONS_CTE + """
SELECT tenant_id, product_sku, warehouse_code, quantity, reserved_qty, available_qty, last_counted,
       _source_system, _region, _country, _extracted_at, _batch_id,
       TIMESTAMPTZ '2026-05-06 00:00:00+00' AS _silver_processed_at, 'silver_transform' AS _silver_job,
       'inventory' AS _object_name, daily_demand_estimate, coverage_days, stock_status, risk_flag
FROM health_status
"""

COVERAGE_ESTIMATE_SQL = POSITIONS_CTE + """
SELECT tenant_id, product_sku, warehouse_code, quantity, daily_demand_estimate, coverage_days FROM health_status
"""

STOCK_STATUS_SQL = POSITIONS_CTE + """
SELECT tenant_id, product_sku, warehouse_code, quantity, coverage_days, stock_status, risk_flag FROM health_status
"""

STATUS_COUNTS_SQL = POSITIONS_CTE + """
SELECT tenant_id, stock_status, count(*) AS n FROM health_status GROUP BY ALL
"""

CRITICAL_BY_COUNTRY_SQL = POSITIONS_CTE + """
SELECT tenant_id, _country, critical, positions,
       CAST(rank() OVER (PARTITION BY tenant_id ORDER BY critical DESC) AS INTEGER) AS rank
FROM (SELECT tenant_id, _country,
             count(*) FILTER (WHERE stock_status IN ('CRITICAL', 'OUT_OF_STOCK')) AS critical,
             count(*) AS positions
      FROM health_status GROUP BY ALL)
"""

LOWEST_COVERAGE_PRODUCTS_SQL = POSITIONS_CTE + """
SELECT * FROM (
    SELECT tenant_id,
           CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY min_coverage_days, product_sku) AS INTEGER) AS rank,
           product_sku, min_coverage_days, positions
    FROM (SELECT tenant_id, product_sku, min(coverage_days) AS min_coverage_days, count(*) AS positions
          FROM health_status GROUP BY ALL))
WHERE rank <= 10
"""

STOCK_RISK_SQL = POSITIONS_CTE + """
SELECT * EXCLUDE (extracted_ts, topic, "partition", "offset", "timestamp") FROM health_status
WHERE stock_status IN ('CRITICAL', 'OUT_OF_STOCK', 'OVERSTOCKED')
"""

REGIONAL_SUMMARY_SQL = POSITIONS_CTE + """
SELECT tenant_id, _region, _country, product_sku,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(available_qty) AS BIGINT) AS total_available,
       CAST(sum(reserved_qty) AS BIGINT) AS total_reserved,
       sum(CAST(round(coverage_days * 10) AS BIGINT)) / count(coverage_days) / 10.0 AS avg_coverage_days,
       min(coverage_days) AS min_coverage_days, max(coverage_days) AS max_coverage_days,
       count(*) AS warehouse_count,
       count(*) FILTER (WHERE stock_status = 'CRITICAL') AS critical_warehouses,
       count(*) FILTER (WHERE stock_status = 'OVERSTOCKED') AS overstocked_warehouses,
       CASE WHEN min(coverage_days) <= 7 THEN 'CRITICAL' WHEN min(coverage_days) <= 14 THEN 'LOW'
            WHEN sum(CAST(round(coverage_days * 10) AS BIGINT)) / count(coverage_days) / 10.0 >= 90
            THEN 'OVERSTOCKED' ELSE 'HEALTHY' END AS region_stock_status,
       TIMESTAMPTZ '2026-05-06 00:00:00+00' AS _gold_processed_at, 'gold_aggregate' AS _gold_job
FROM health_status GROUP BY tenant_id, _region, _country, product_sku
"""

CRITICAL_POSITIONS_SQL = POSITIONS_CTE + """
SELECT * FROM (
    SELECT tenant_id,
           CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY coverage_days, product_sku, warehouse_code)
                AS INTEGER) AS rank,
           product_sku, warehouse_code, _country, quantity, coverage_days, stock_status
    FROM health_status WHERE stock_status IN ('CRITICAL', 'OUT_OF_STOCK'))
WHERE rank <= 10
"""
