"""Read the raw inputs of the lake: feeds, forecasts, questions and registry tables.

Each input is one Parquet dataset named after the table inside a folder given by
the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("inventory_feed", "warehouse_feed")
REGISTRY_TABLES = (
    "tenants",
    "org_units",
    "business_objects",
    "object_fields",
    "source_mappings",
    "role_grants",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet dataset ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
