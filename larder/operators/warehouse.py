"""Warehouse master data: landing, current record per code, and enrichment of positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.parse import text_to_double, text_to_timestamp
from larder.operators.conform import latest_per_key
from larder.operators.landing import parse_json_objects, stamp_lineage, topic_tenant

# Payload fields of a warehouse master record, in the order they are sent.
WAREHOUSE_FIELDS = ("LGORT", "LGOBE", "LAND1", "REGIO", "LGTYP", "CAPAC")
WAREHOUSE_META = ("_source_system", "_tenant_id", "_region", "_country", "_extracted_at")
_CORRUPT = "_unparsed"
WAREHOUSE_SCHEMA = T.StructType([T.StructField(f, T.StringType())
                                 for f in WAREHOUSE_FIELDS + WAREHOUSE_META + (_CORRUPT,)])

LANDED_COLUMNS = (("tenant_id", "topic", "partition", "offset") + WAREHOUSE_FIELDS + WAREHOUSE_META
                  + ("_landed_at", "_job_name"))


def land_warehouses(feed: DataFrame, run_ts: datetime, job_name: str = "warehouse_landing") -> DataFrame:
    """Warehouse messages that are JSON objects with a code and the topic's tenant.

    ``CAPAC`` becomes a double from a JSON number or decimal text, else null.
    """
    rows = parse_json_objects(feed, "value", WAREHOUSE_SCHEMA, _CORRUPT,
                              ["topic", "partition", "offset", topic_tenant().alias("tenant_id")])
    rows = rows.select("tenant_id", "topic", "partition", "offset", "_is_object",
                       *[F.col("_p")[f].alias(f) for f in WAREHOUSE_FIELDS + WAREHOUSE_META])
    rows = rows.where(F.col("_is_object") & F.col("LGORT").isNotNull()
                      & F.col("_tenant_id").eqNullSafe(F.col("tenant_id")))
    rows = rows.withColumn("CAPAC", text_to_double(F.col("CAPAC")))
    return stamp_lineage(rows, {"_landed_at": run_ts, "_job_name": job_name}).select(*LANDED_COLUMNS)


def warehouse_dimension(landed: DataFrame) -> DataFrame:
    """Current record per tenant and warehouse code (latest extraction, then offset)."""
    rows = landed.withColumn("extracted_at", text_to_timestamp(F.col("_extracted_at")))
    payload = ["LGOBE", "LAND1", "REGIO", "LGTYP", "CAPAC", "extracted_at"]
    latest = latest_per_key(rows.withColumnRenamed("LGORT", "code"), ["tenant_id", "code"],
                            ["extracted_at", "partition", "offset"], payload)
    return latest.select("tenant_id", "code", F.col("LGOBE").alias("name"), F.lower("LAND1").alias("country"),
                         F.col("REGIO").alias("region"), F.col("LGTYP").alias("type"),
                         F.col("CAPAC").alias("capacity_m3"), "extracted_at")


def warehouse_enrichment(health: DataFrame, dimension: DataFrame) -> DataFrame:
    """Positions with their warehouse's name, type and capacity (null when unknown).

    The dimension holds one row per tenant and code, so the left join neither
    adds nor loses positions.  It is as large as the warehouse count, not the
    feed, so Spark broadcasts it while it is small enough.
    """
    dim = dimension.select(F.col("tenant_id").alias("_t"), F.col("code").alias("_code"),
                           F.col("name").alias("warehouse_name"), F.col("type").alias("warehouse_type"),
                           "capacity_m3")
    joined = health.join(dim, (health.tenant_id == dim._t) & (health.warehouse_code == dim._code), "left")
    return joined.drop("_t", "_code")


def warehouse_reconciliation(org_units: DataFrame, dimension: DataFrame, positions: DataFrame) -> DataFrame:
    """Which warehouse codes the organisation tree, the master feed and the stock know, with the stock at each.

    Stock at a code outside the tree is missed by scoped reads, and at one outside
    the master feed by enrichment.  Codes compare as exact text.  Each input is
    reduced to a row per code before they meet.
    """
    code, no = ["tenant_id", "code"], F.lit(None).cast("boolean")
    none = F.lit(0).cast("long")
    tree = (org_units.where("level = 'warehouse'").select("tenant_id", F.col("name").alias("code"), "is_active")
            .select(*code, F.lit(True).alias("tree"), "is_active", no.alias("master"), none.alias("n"), none.alias("q")))
    master = dimension.select(*code, no.alias("tree"), no.alias("is_active"), F.lit(True).alias("master"),
                              none.alias("n"), none.alias("q"))
    stock = (positions.groupBy("tenant_id", F.col("warehouse_code").alias("code"))
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"))
             .select(*code, no.alias("tree"), no.alias("is_active"), no.alias("master"), "n", "q"))
    return tree.unionByName(master).unionByName(stock).groupBy(*code).agg(
        F.coalesce(F.max("tree"), F.lit(False)).alias("in_org_tree"), F.max("is_active").alias("is_active"),
        F.coalesce(F.max("master"), F.lit(False)).alias("in_master"), F.sum("n").alias("positions"),
        F.sum("q").alias("total_quantity"))
