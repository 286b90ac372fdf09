"""The Spark plans against DuckDB statements of the same results, on the sf0.01 tables."""

import duckdb
import pytest

from larder.plans import gold, history, landing, questions, master_data, silver

TABLES = ("inventory_feed", "business_objects", "object_fields", "source_mappings", "forecasts", "questions",
          "org_units", "goods_issues", "warehouse_feed")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def _same(spark_df, con, sql, cols):
    got = sorted((tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()), key=_order)
    want = sorted((tuple(r) for r in con.execute(f"SELECT {', '.join(f'"{c}"' for c in cols)} FROM ({sql})").fetchall()), key=_order)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("plan,sql,cols", [
    (gold.inventory_health, gold.INVENTORY_HEALTH_SQL,
     ["tenant_id", "product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty", "coverage_days",
      "stock_status", "risk_flag", "_extracted_at"]),
    (gold.status_counts, gold.STATUS_COUNTS_SQL, ["tenant_id", "stock_status", "n"]),
    (gold.stock_risk, gold.STOCK_RISK_SQL, ["tenant_id", "product_sku", "warehouse_code", "quantity", "stock_status",
                                            "risk_flag"]),
    (gold.regional_summary, gold.REGIONAL_SUMMARY_SQL,
     ["tenant_id", "_region", "_country", "product_sku", "total_quantity", "total_available", "total_reserved",
      "avg_coverage_days", "min_coverage_days", "max_coverage_days", "warehouse_count", "critical_warehouses",
      "overstocked_warehouses", "region_stock_status"]),
    (gold.critical_positions, gold.CRITICAL_POSITIONS_SQL,
     ["tenant_id", "rank", "product_sku", "warehouse_code", "quantity", "coverage_days", "stock_status"]),
    (silver.latest_per_key, silver.LATEST_PER_KEY_SQL,
     ["tenant_id", "product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty"]),
    (silver.silver_transform, silver.SILVER_TRANSFORM_SQL,
     ["tenant_id", "product_sku", "warehouse_code", "last_counted", "_region", "_country", "_silver_job"]),
    (landing.landing_rejects, landing.LANDING_REJECTS_SQL, ["topic", "partition", "offset", "reason"]),
    (landing.tenant_isolation_audit, landing.TENANT_ISOLATION_AUDIT_SQL, ["topic_tenant", "payload_tenant", "n"]),
    (gold.critical_by_country, gold.CRITICAL_BY_COUNTRY_SQL, ["tenant_id", "_country", "critical", "rank"]),
    (gold.lowest_coverage_products, gold.LOWEST_COVERAGE_PRODUCTS_SQL,
     ["tenant_id", "rank", "product_sku", "min_coverage_days"]),
    (landing.replay_audit, landing.REPLAY_AUDIT_SQL, ["topic", "messages", "distinct_payloads", "resent"]),
    (questions.question_routing, questions.QUESTION_ROUTING_SQL, ["question_id", "dataset"]),
    (master_data.forecast_latest, master_data.FORECAST_LATEST_SQL,
     ["tenant_id", "product_sku", "region", "country", "period", "predicted_demand", "forecast_id"]),
    (master_data.org_closure, master_data.ORG_CLOSURE_SQL,
     ["tenant_id", "ancestor_id", "descendant_id", "depth"]),
    (history.daily_stock_history, history.DAILY_STOCK_HISTORY_SQL,
     ["tenant_id", "country", "day", "positions", "total_quantity", "out_of_stock_positions"]),
    (history.stockout_episodes, history.STOCKOUT_EPISODES_SQL,
     ["tenant_id", "product_sku", "warehouse_code", "versions"]),
    (history.feed_field_profile, history.FEED_FIELD_PROFILE_SQL,
     ["tenant_id", "source_system", "field", "messages", "null_values", "text_values", "number_values", "mapped"]),
    (history.forecast_accuracy, history.FORECAST_ACCURACY_SQL,
     ["tenant_id", "model_version", "forecasts", "total_predicted", "total_observed", "absolute_error", "error_ratio"]),
    (history.goods_issues_demand, history.GOODS_ISSUES_DEMAND_SQL,
     ["tenant_id", "product_sku", "region", "country", "month", "issues", "issued_quantity", "reversed_quantity", "demand"]),
    (history.stock_change_drivers, history.STOCK_CHANGE_DRIVERS_SQL,
     ["tenant_id", "country", "product_sku", "quantity_before", "quantity_after", "change", "new_positions",
      "gone_positions", "kept_positions", "rank"]),
    (history.stock_reconciliation, history.STOCK_RECONCILIATION_SQL,
     ["tenant_id", "product_sku", "warehouse_code", "month", "opening_quantity", "closing_quantity", "stock_drops",
      "issued_quantity", "other_movement"]),
    (master_data.warehouse_reconciliation, master_data.WAREHOUSE_RECONCILIATION_SQL,
     ["tenant_id", "code", "in_org_tree", "is_active", "in_master", "positions", "total_quantity"]),
])
def test_plan_matches_sql(spark, duck, data_dir, plan, sql, cols):
    _same(plan(spark, f"{data_dir}/sf0.01"), duck, sql, cols)
