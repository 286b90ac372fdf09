"""Lazily built inputs of the inventory jobs for one folder of raw tables.

Each property is a DataFrame (or a compiled registry spec) built once per
``Inputs`` object, so a job that needs Bronze, Silver and Gold shares one plan
for each.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import conform, health, landing
from larder.sources.feed import spread
from larder.sources.tables import read_table

# Run time used when a job is started without one: the day after the last
# extraction covered by the raw tables.
DEFAULT_RUN_TS = datetime(2026, 5, 6, 0, 0, 0, tzinfo=timezone.utc)
# A later run on the same raw tables, for rerun checks.
SECOND_RUN_TS = datetime(2026, 5, 7, 6, 0, 0, tzinfo=timezone.utc)
# Forecast period used when none is given.
DEFAULT_PERIOD = "2026-05"


def source_schema(source: str) -> T.StructType:
    """Bronze types of one source's payload fields (what transforms see)."""
    return T.StructType([
        T.StructField(f, T.IntegerType() if f in landing.INTEGER_FIELDS else T.StringType())
        for f in landing.SOURCE_FIELDS[source]
    ])


class Inputs:
    """Raw tables of one folder and the layers derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_ts = run_ts

    def table(self, name: str) -> DataFrame:
        return _read(self.spark, self.tables_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        """The feed spread over the task slots, for jobs that decode all of it."""
        return spread(self.table("inventory_feed"))

    @cached_property
    def raw_feed(self) -> DataFrame:
        """The feed as stored, for per-tenant jobs that each read a few topics."""
        return self.table("inventory_feed")

    @cached_property
    def inventory_specs(self) -> dict[str, conform.ObjectSpec]:
        return conform.load_object_specs(self.table("business_objects"), self.table("object_fields"),
                                         self.table("source_mappings"), "Inventory")

    @cached_property
    def conformer(self) -> conform.Conformer:
        return inventory_conformer(self.inventory_specs)

    @cached_property
    def decoded(self) -> DataFrame:
        return landing.decode_inventory(self.feed)

    @cached_property
    def bronze(self) -> DataFrame:
        return landing.land_inventory(self.feed, self.run_ts)

    def mapped(self, use_transforms: bool = True) -> DataFrame:
        keep = ("tenant_id", "topic", "partition", "offset")
        return self.conformer.map_rows(self.spark, self.bronze, use_transforms=use_transforms, keep=keep)

    @cached_property
    def typed(self) -> DataFrame:
        keep = ("tenant_id", "topic", "partition", "offset")
        return self.conformer.type_rows(self.mapped(True), keep=keep)

    @cached_property
    def valid(self) -> DataFrame:
        """Versions passing validation, with their broker coordinates and time."""
        return conform.valid_versions(self.spark, self.bronze_with_time, self.conformer,
                                      extra=("topic", "partition", "offset", "timestamp"))

    @cached_property
    def bronze_with_time(self) -> DataFrame:
        decoded = self.decoded.where(landing.reject_reason().isNull())
        return landing.stamp_lineage(decoded, {"_landed_at": self.run_ts, "_job_name": "bronze_landing"})

    @cached_property
    def silver(self) -> DataFrame:
        return conform.silver_positions(self.spark, self.bronze, self.conformer, self.run_ts)

    @cached_property
    def health(self) -> DataFrame:
        return health.inventory_health(self.silver)

    @cached_property
    def summary(self) -> DataFrame:
        return health.regional_summary(self.health, self.run_ts)


def inventory_conformer(specs: dict[str, conform.ObjectSpec]) -> conform.Conformer:
    """Conformer of the Inventory object for both inventory sources."""
    return conform.Conformer(specs=specs, source_fields=dict(landing.SOURCE_FIELDS),
                             source_schema={s: source_schema(s) for s in landing.SOURCE_FIELDS})


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


SILVER_COLUMNS = ("tenant_id", "product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty",
                  "last_counted", "_source_system", "_region", "_country", "_extracted_at", "_batch_id",
                  "_silver_processed_at", "_silver_job", "_object_name")
HEALTH_COLUMNS = SILVER_COLUMNS + ("daily_demand_estimate", "coverage_days", "stock_status", "risk_flag")
SUMMARY_COLUMNS = ("tenant_id", "_region", "_country", "product_sku", "total_quantity", "total_available",
                   "total_reserved", "avg_coverage_days", "min_coverage_days", "max_coverage_days",
                   "warehouse_count", "critical_warehouses", "overstocked_warehouses", "region_stock_status",
                   "_gold_processed_at", "_gold_job")


def select_known(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` in order; a column the data lacks is added as null text."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])

