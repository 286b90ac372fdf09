"""Queries over forecasts, warehouses, the organisation tree and registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from larder.functions.parse import parse_as, text_to_timestamp
from larder.llm.storage import stored
from larder.operators import audit, conform, demand, forecast, health, org, warehouse
from larder.plans.workspace import shared_dir
from larder.plans.inputs import DEFAULT_PERIOD, DEFAULT_RUN_TS, HEALTH_COLUMNS, Inputs, select_known
from larder.plans.silver import POSITIONS_CTE

FORECAST_HEALTH_COLUMNS = HEALTH_COLUMNS + ("predicted_demand", "positions_in_group")


def forecast_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast per tenant, product, region, country and period."""
    return forecast.forecast_latest(Inputs(spark, tables_dir).table("forecasts"))


def _forecast_health(inp: Inputs, period: str) -> DataFrame:
    return forecast.forecast_coverage(inp.health, inp.table("forecasts"), period)


def forecast_coverage(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Coverage and status per position from the period's forecast demand."""
    return select_known(_forecast_health(Inputs(spark, tables_dir), period), FORECAST_HEALTH_COLUMNS)


def approx_coverage_quantiles(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Approximate median and 90th percentile of forecast coverage per tenant and region."""
    return health.coverage_quantiles(_forecast_health(Inputs(spark, tables_dir), period))


def transfer_candidates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Short positions paired with overstocked ones of the same product and region."""
    return forecast.transfer_candidates(_forecast_health(Inputs(spark, tables_dir), period))


def warehouse_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per tenant and warehouse code."""
    landed = warehouse.land_warehouses(Inputs(spark, tables_dir).table("warehouse_feed"), DEFAULT_RUN_TS)
    return warehouse.warehouse_dimension(landed)


def warehouse_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions with their warehouse's name, type and capacity."""
    inp = Inputs(spark, tables_dir)
    dim = warehouse.warehouse_dimension(warehouse.land_warehouses(inp.table("warehouse_feed"), DEFAULT_RUN_TS))
    return warehouse.warehouse_enrichment(select_known(inp.health, HEALTH_COLUMNS), dim)


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse codes of the organisation tree, the master feed and the stock feed side by side."""
    inp = Inputs(spark, tables_dir)
    return warehouse.warehouse_reconciliation(inp.table("org_units"), warehouse_dimension(spark, tables_dir), inp.silver)


def conform_object(spark: SparkSession, tables_dir: str, object_name: str = "Warehouse") -> DataFrame:
    """Landed warehouse records conformed to each tenant's declared Warehouse object.

    Declared fields no mapping reaches are added as nulls so their defaults can
    fill them; keys and required fields come from each tenant's spec.
    """
    inp = Inputs(spark, tables_dir)
    specs = conform.load_object_specs(inp.table("business_objects"), inp.table("object_fields"),
                                      inp.table("source_mappings"), object_name)
    src_schema = T.StructType([T.StructField(f, T.DoubleType() if f == "CAPAC" else T.StringType())
                               for f in warehouse.WAREHOUSE_FIELDS])
    conformer = conform.Conformer(specs=specs, source_fields={"sap_erp": warehouse.WAREHOUSE_FIELDS},
                                  source_schema={"sap_erp": src_schema})
    landed = (warehouse.land_warehouses(inp.table("warehouse_feed"), DEFAULT_RUN_TS)
              .where(F.col("tenant_id").isin(sorted(specs))).withColumn("source_system", F.lit("sap_erp")))
    keep = ("tenant_id", "source_system", "partition", "offset", "_extracted_at")
    typed = conformer.type_rows(conformer.map_rows(spark, landed, keep=keep), keep=keep)
    declared: dict[str, str] = {}
    for spec in specs.values():
        for f in spec.fields:
            declared.setdefault(f.name, (f.data_type or "").lower())
    missing = {n: parse_as(F.lit(None).cast("string"), t) for n, t in declared.items() if n not in typed.columns}
    typed = typed.withColumns(missing) if missing else typed
    filled = _fill_declared_defaults(typed, specs, declared)
    valid = filled.where(_required(specs))
    ordered, keys = conformer.keyed(valid.withColumn("_ts", text_to_timestamp(F.col("_extracted_at"))))
    latest = conform.latest_per_key(ordered, keys, ["_ts", "partition", "offset"], [n for n in declared if n not in keys])
    return select_known(latest, ("tenant_id", "code", "name", "country", "region", "type", "capacity_m3",
                                 "is_active"))


def _required(specs: dict[str, conform.ObjectSpec]):
    """True when a row's tenant's required fields are all present."""
    pred = None
    for tenant, spec in sorted(specs.items()):
        ok = F.lit(True)
        for name in spec.required:
            ok = ok & F.col(name).isNotNull()
        cond = F.col("tenant_id") == tenant
        pred = F.when(cond, ok) if pred is None else pred.when(cond, ok)
    return F.coalesce(pred, F.lit(False)) if pred is not None else F.lit(False)


def _fill_declared_defaults(df: DataFrame, specs, declared: dict[str, str]) -> DataFrame:
    cols = {}
    for name, dtype in declared.items():
        branches = None
        for tenant, spec in sorted(specs.items()):
            f = spec.field(name)
            if f is None or f.default_value is None:
                continue
            cond = F.col("tenant_id") == tenant
            value = parse_as(F.lit(f.default_value), dtype)
            branches = F.when(cond, value) if branches is None else branches.when(cond, value)
        if branches is not None:
            cols[name] = F.coalesce(F.col(name), branches)
    return df.withColumns(cols) if cols else df


def mapping_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry problems that would make a tenant's mapping ambiguous or incomplete."""
    inp = Inputs(spark, tables_dir)
    return audit.mapping_problems(inp.table("business_objects"), inp.table("object_fields"),
                                  inp.table("source_mappings"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, valid versions that arrived after a newer one and so never win.

    The report looks at the versions several times, so their keys and times are
    stored once instead of decoding the feed for each look.
    """
    return audit.overtaken_arrivals(stored(audit.arrivals(Inputs(spark, tables_dir).valid), "arrivals"))


def _org(inp: Inputs):
    shared_dir(inp.spark)
    units = inp.table("org_units")
    closure = org.org_closure(units)
    grants = org.active_grants(inp.table("role_grants"), DEFAULT_RUN_TS)
    anchors = org.grant_anchors(grants, units, closure)
    return units, closure, grants, anchors


def org_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ancestor and descendant pairs of each tenant's active organisation tree."""
    shared_dir(spark)
    return org.org_closure(Inputs(spark, tables_dir).table("org_units"))


def role_scoped_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active grant, the health positions its holder may read."""
    inp = Inputs(spark, tables_dir)
    units, closure, grants, anchors = _org(inp)
    return org.role_scoped_read(inp.health, anchors, units, closure)


def role_scoped_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active grant, stock totals and risk counts within its part of the tree."""
    inp = Inputs(spark, tables_dir)
    units, closure, grants, anchors = _org(inp)
    return org.role_scoped_summary(inp.health, grants, anchors, units, closure)


# DuckDB statement stating the current forecast per key.
FORECAST_LATEST_SQL = """
SELECT tenant_id, product_sku, region, country, period, predicted_demand, confidence, model_version,
       issued_at, forecast_id
FROM (SELECT * REPLACE (lower(trim(region)) AS region, lower(trim(country)) AS country) FROM forecasts)
WHERE region IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, product_sku, region, country, period
                           ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

# DuckDB statement stating each tenant's active organisation closure.
ORG_CLOSURE_SQL = """
WITH RECURSIVE active AS (SELECT tenant_id, id, parent_id FROM org_units WHERE is_active),
walk AS (
    SELECT tenant_id, id AS ancestor_id, id AS descendant_id, 0 AS depth FROM active
    UNION ALL
    SELECT w.tenant_id, p.id, w.descendant_id, w.depth + 1
    FROM walk w JOIN active c ON c.id = w.ancestor_id AND c.tenant_id = w.tenant_id
    JOIN active p ON p.id = c.parent_id AND p.tenant_id = c.tenant_id
)
SELECT tenant_id, ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM walk
"""


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of the current month per product, region and country, learned from all months before it.

    Where goods issues are on record, forecasts follow their trend and season.
    Other products are forecast by the average fall of their stock.
    """
    inp = Inputs(spark, tables_dir)
    issued = demand.seasonal_forecast(demand.issued_demand(inp.table("goods_issues")), DEFAULT_RUN_TS)
    sent = text_to_timestamp(F.col("_extracted_at")) < F.lit(DEFAULT_RUN_TS.replace(day=1))
    monthly = stored(forecast.monthly_demand(inp.valid.where(sent)), "monthly-demand")
    fallen = forecast.next_month(monthly, DEFAULT_RUN_TS)
    return issued.unionByName(fallen.join(issued.select(*demand.SERIES), list(demand.SERIES), "left_anti"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, the error of the demand model on each month predicted from earlier months."""
    return forecast.forecast_backtest(Inputs(spark, tables_dir).valid)


# DuckDB statement stating which of the three inputs know each warehouse code, and its stock.
WAREHOUSE_RECONCILIATION_SQL = POSITIONS_CTE + """,
message AS (
    SELECT split_part(topic, '.', 1) AS tenant_id, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM warehouse_feed
),
known AS (
    SELECT tenant_id, name AS code, 'tree' AS origin, is_active, NULL AS quantity FROM org_units WHERE level = 'warehouse'
    UNION ALL
    SELECT tenant_id, json_extract_string(v, '$.LGORT'), 'master', NULL, NULL FROM message
    WHERE json_type(v) = 'OBJECT' AND json_extract_string(v, '$.LGORT') IS NOT NULL
      AND json_extract_string(v, '$._tenant_id') = tenant_id
    UNION ALL
    SELECT tenant_id, warehouse_code, 'stock', NULL, quantity FROM positions
)
SELECT tenant_id, code, bool_or(origin = 'tree') AS in_org_tree, bool_or(is_active) AS is_active,
       bool_or(origin = 'master') AS in_master, count(*) FILTER (origin = 'stock') AS positions,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM known GROUP BY tenant_id, code
"""
