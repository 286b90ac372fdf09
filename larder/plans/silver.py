"""Silver queries: mapping, typing, validation and latest version per key."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.operators import conform
from larder.plans.inputs import SILVER_COLUMNS, Inputs, select_known

_COORDS = ("tenant_id", "topic", "partition", "offset")
_TARGETS = ("product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty", "last_counted")


def field_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows renamed to each tenant's Inventory fields, values as text."""
    return select_known(Inputs(spark, tables_dir).mapped(use_transforms=False), _COORDS + _TARGETS)


def mapping_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As field_mapping, with each mapping's stored transform applied."""
    return select_known(Inputs(spark, tables_dir).mapped(use_transforms=True), _COORDS + _TARGETS)


def type_enforcement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped values cast to their declared types (null when they do not parse)."""
    return select_known(Inputs(spark, tables_dir).typed, _COORDS + _TARGETS)


def available_qty_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with missing availability derived as quantity minus reserved."""
    filled = conform.fill_available(Inputs(spark, tables_dir).typed)
    return filled.select(*_COORDS, "quantity", "reserved_qty", "available_qty")


def field_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows filled from declared defaults, then availability derived."""
    inp = Inputs(spark, tables_dir)
    filled = conform.fill_available(inp.conformer.fill_defaults(inp.typed))
    return filled.select(*_COORDS, "quantity", "reserved_qty", "available_qty")


def required_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that carry every required field."""
    inp = Inputs(spark, tables_dir)
    filled = conform.fill_available(inp.typed)
    return filled.where(inp.conformer.required_predicate()).select(
        *_COORDS, "product_sku", "warehouse_code", "quantity")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid version of each position."""
    return Inputs(spark, tables_dir).silver.select(
        "tenant_id", "product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty", "_extracted_at")


def silver_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position per tenant, product and warehouse (the Silver rows)."""
    return select_known(Inputs(spark, tables_dir).silver, SILVER_COLUMNS)


# DuckDB statements stating the current positions, over the raw tables as views.
POSITIONS_CTE = (Path(__file__).with_name("inventory_positions.sql")).read_text()

LATEST_PER_KEY_SQL = POSITIONS_CTE + """
SELECT tenant_id, product_sku, warehouse_code, quantity, reserved_qty, available_qty, _extracted_at FROM positions
"""

SILVER_TRANSFORM_SQL = POSITIONS_CTE + """
SELECT tenant_id, product_sku, warehouse_code, quantity, reserved_qty, available_qty, last_counted,
       _source_system, _region, _country, _extracted_at, _batch_id,
       TIMESTAMPTZ '2026-05-06 00:00:00+00' AS _silver_processed_at, 'silver_transform' AS _silver_job,
       'inventory' AS _object_name
FROM positions
"""
