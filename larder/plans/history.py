"""Queries over the whole history of stock, feeds and forecasts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import utc_day
from larder.operators import audit, demand, forecast, history
from larder.plans.inputs import Inputs
from larder.plans.silver import POSITIONS_CTE

DEFAULT_AS_OF = date(2026, 5, 1)
# The month whose stock changes are explained when no other times are given.
DEFAULT_START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DEFAULT_END = datetime(2026, 4, 1, tzinfo=timezone.utc)


def daily_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and stock per tenant and country at the end of every day of the feed."""
    inp = Inputs(spark, tables_dir)
    last = inp.raw_feed.agg(utc_day(F.max("timestamp"))).first()[0] or DEFAULT_AS_OF
    return history.daily_stock_history(inp.valid, inp.conformer, last)


def stockout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell in which a position was out of stock."""
    return history.stockout_episodes(Inputs(spark, tables_dir).valid)


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that each tenant's sources send, and which of them no mapping covers."""
    inp = Inputs(spark, tables_dir)
    return audit.field_profile(inp.feed, inp.table("business_objects"), inp.table("source_mappings"))


def forecast_accuracy(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Delivered forecasts of ended months against the demand that followed."""
    inp = Inputs(spark, tables_dir)
    return forecast.forecast_accuracy(inp.table("forecasts"), inp.table("goods_issues"), as_of)


def stock_change_drivers(spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_START,
                         end: datetime = DEFAULT_END) -> DataFrame:
    """Why each country's stock rose or fell between two times, by product and by kind of change."""
    inp = Inputs(spark, tables_dir)
    return history.stock_change_drivers(inp.valid, inp.conformer, start, end)


def stock_reconciliation(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recorded stock against goods issued per position and month, to find movements that nobody booked."""
    inp = Inputs(spark, tables_dir)
    return history.stock_reconciliation(inp.valid, inp.table("goods_issues"), as_of)


def goods_issues_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand per product, region and country, read from the goods issued."""
    return demand.issued_demand(Inputs(spark, tables_dir).table("goods_issues"))


def seasonal_backtest(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, how well forecasts with trend and season, and plain averages, would have met each past month."""
    return demand.seasonal_backtest(goods_issues_demand(spark, tables_dir), as_of)


# DuckDB statements of the same results over the raw tables.
STOCKOUT_EPISODES_SQL = POSITIONS_CTE + """,
times AS (
    SELECT tenant_id, product_sku, warehouse_code, extracted_ts AS seen_at, max(quantity) = 0 AS empty
    FROM valid WHERE extracted_ts IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, lead(seen_at) OVER of_position AS next_at,
           row_number() OVER of_position - row_number() OVER (PARTITION BY tenant_id, product_sku, warehouse_code, empty ORDER BY seen_at) AS run
    FROM times WINDOW of_position AS (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY seen_at)
)
SELECT tenant_id, product_sku, warehouse_code, min(seen_at)::TIMESTAMPTZ AS started_at,
       CASE WHEN count(next_at) = count(*) THEN max(next_at)::TIMESTAMPTZ END AS ended_at, count(*) AS versions
FROM runs WHERE empty GROUP BY tenant_id, product_sku, warehouse_code, run
"""

DAILY_STOCK_HISTORY_SQL = POSITIONS_CTE + """,
days AS (
    SELECT unnest(generate_series(min("timestamp" AT TIME ZONE 'UTC')::DATE, max("timestamp" AT TIME ZONE 'UTC')::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM inventory_feed
),
best AS (
    SELECT tenant_id, product_sku, warehouse_code, ("timestamp" AT TIME ZONE 'UTC')::DATE AS sent,
           (coalesce(extracted_ts, TIMESTAMP '0001-01-01'), quantity, coalesce(reserved_qty, -2147483648),
            coalesce(available_qty, -2147483648)) AS rank, quantity, lower(trim(_country)) AS country
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY tenant_id, product_sku, warehouse_code, sent ORDER BY rank DESC) = 1
),
newest AS (
    SELECT * FROM best
    WINDOW of_position AS (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY sent),
           earlier AS (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY sent
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY rank = max(rank) OVER of_position AND rank IS DISTINCT FROM max(rank) OVER earlier
),
spans AS (
    SELECT *, lead(sent) OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY sent) AS until FROM newest
)
SELECT tenant_id, country, day, count(*) AS positions, sum(quantity)::BIGINT AS total_quantity,
       count(*) FILTER (quantity = 0) AS out_of_stock_positions
FROM days JOIN spans ON day >= sent AND (until IS NULL OR day < until) GROUP BY tenant_id, country, day
"""

FEED_FIELD_PROFILE_SQL = POSITIONS_CTE + """,
sent AS (
    SELECT tenant_id, source_system, "timestamp", v, unnest(list_distinct(json_keys(v))) AS field FROM decoded WHERE is_obj
),
kinds AS (
    SELECT *, json_type(v, '$."' || field || '"') AS kind FROM sent
)
SELECT tenant_id, source_system, field, count(*) AS messages, count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (kind = 'VARCHAR') AS text_values,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS number_values,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (tenant_id, source_system, field) IN (
           SELECT (a.tenant_id, m.source_system, m.source_field)
           FROM source_mappings m JOIN active_object a ON m.object_id = a.object_id) AS mapped
FROM kinds GROUP BY tenant_id, source_system, field
"""

FORECAST_ACCURACY_SQL = """
WITH issues AS (
    SELECT DISTINCT issue_id, tenant_id, product_sku, lower(trim(region)) AS region, lower(trim(country)) AS country,
           quantity, strftime(issued_at AT TIME ZONE 'UTC', '%Y-%m') AS period
    FROM goods_issues
),
latest AS (
    SELECT * FROM (SELECT * REPLACE (lower(trim(region)) AS region, lower(trim(country)) AS country) FROM forecasts)
    WHERE region IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, product_sku, region, country, period
                               ORDER BY issued_at DESC, forecast_id DESC) = 1
),
scored AS (
    SELECT f.forecast_id, f.tenant_id, f.model_version, f.predicted_demand AS predicted,
           greatest(coalesce(sum(i.quantity) FILTER (i.period = f.period), 0), 0) AS observed
    FROM latest f JOIN issues i USING (tenant_id, product_sku, region, country)
    WHERE f.predicted_demand IS NOT NULL AND f.period < '2026-05' AND i.period <= f.period GROUP BY ALL
)
SELECT tenant_id, model_version, count(*) AS forecasts, sum(predicted)::BIGINT AS total_predicted,
       sum(observed)::BIGINT AS total_observed, sum(abs(predicted - observed))::BIGINT AS absolute_error,
       sum(abs(predicted - observed)) / nullif(sum(observed), 0) AS error_ratio
FROM scored GROUP BY tenant_id, model_version
"""

GOODS_ISSUES_DEMAND_SQL = """
WITH issue AS (
    SELECT DISTINCT issue_id, tenant_id, product_sku, lower(trim(region)) AS region, lower(trim(country)) AS country,
           strftime(issued_at AT TIME ZONE 'UTC', '%Y-%m') AS month, quantity
    FROM goods_issues
)
SELECT tenant_id, product_sku, region, country, month, count(*) AS issues,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS issued_quantity,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS reversed_quantity,
       greatest(coalesce(sum(quantity), 0), 0)::BIGINT AS demand
FROM issue GROUP BY ALL
"""

STOCK_CHANGE_DRIVERS_SQL = POSITIONS_CTE + """,
state AS (
    SELECT bound.side, tenant_id, product_sku, warehouse_code, lower(trim(_country)) AS country, quantity
    FROM valid JOIN (VALUES (0, TIMESTAMPTZ '2026-03-01 00:00:00+00'), (1, TIMESTAMPTZ '2026-04-01 00:00:00+00'))
                    AS bound(side, until) ON "timestamp" < bound.until
    QUALIFY row_number() OVER (PARTITION BY bound.side, tenant_id, product_sku, warehouse_code
                               ORDER BY extracted_ts DESC NULLS LAST, quantity DESC NULLS LAST,
                                        reserved_qty DESC NULLS LAST, available_qty DESC NULLS LAST) = 1
),
placed AS (
    SELECT tenant_id, country, product_sku, warehouse_code, sum(quantity) FILTER (side = 0) AS old,
           sum(quantity) FILTER (side = 1) AS new
    FROM state GROUP BY ALL
)
SELECT tenant_id, country, product_sku, coalesce(sum(old), 0)::BIGINT AS quantity_before,
       coalesce(sum(new), 0)::BIGINT AS quantity_after, quantity_after - quantity_before AS change,
       coalesce(sum(new) FILTER (old IS NULL), 0)::BIGINT AS new_positions,
       coalesce(-sum(old) FILTER (new IS NULL), 0)::BIGINT AS gone_positions,
       coalesce(sum(new - old), 0)::BIGINT AS kept_positions,
       (rank() OVER (PARTITION BY tenant_id, country
                     ORDER BY abs(coalesce(sum(new), 0) - coalesce(sum(old), 0)) DESC))::INTEGER AS rank
FROM placed GROUP BY tenant_id, country, product_sku
"""

STOCK_RECONCILIATION_SQL = POSITIONS_CTE + """,
version AS (
    SELECT tenant_id, product_sku, warehouse_code, extracted_ts AS seen_at, max(quantity) AS quantity
    FROM valid WHERE extracted_ts < TIMESTAMP '2026-05-01' GROUP BY ALL
),
step AS (
    SELECT *, strftime(seen_at, '%Y-%m') AS month,
           greatest(lag(quantity) OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY seen_at) - quantity, 0) AS fall
    FROM version
),
seen AS (
    SELECT tenant_id, product_sku, warehouse_code, month, arg_max(quantity, seen_at) AS last_quantity, sum(fall) AS falls
    FROM step GROUP BY ALL
),
booked AS (
    SELECT tenant_id, product_sku, warehouse_code, strftime(issued_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
           coalesce(sum(quantity), 0) AS units
    FROM (SELECT DISTINCT issue_id, tenant_id, product_sku, warehouse_code, issued_at, quantity FROM goods_issues)
    WHERE issued_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' GROUP BY ALL
),
calendar AS (
    SELECT strftime(unnest(generate_series((SELECT min(seen_at) FROM version), TIMESTAMP '2026-04-30 23:59:59', INTERVAL 1 DAY)), '%Y-%m') AS month
),
wanted AS (
    SELECT tenant_id, product_sku, warehouse_code, month FROM booked
    UNION
    SELECT tenant_id, product_sku, warehouse_code, c.month
    FROM (SELECT tenant_id, product_sku, warehouse_code, min(month) AS since FROM seen GROUP BY ALL) f
    JOIN (SELECT DISTINCT month FROM calendar) c ON c.month >= f.since
),
closed AS (
    SELECT w.*, last_value(s.last_quantity IGNORE NULLS) OVER (
               PARTITION BY w.tenant_id, w.product_sku, w.warehouse_code ORDER BY w.month) AS closing,
           coalesce(s.falls, 0) AS falls, coalesce(b.units, 0) AS units
    FROM wanted w LEFT JOIN seen s USING (tenant_id, product_sku, warehouse_code, month)
    LEFT JOIN booked b USING (tenant_id, product_sku, warehouse_code, month)
),
opened AS (
    SELECT *, lag(closing) OVER (PARTITION BY tenant_id, product_sku, warehouse_code ORDER BY month) AS opening FROM closed
)
SELECT tenant_id, product_sku, warehouse_code, month, opening AS opening_quantity, closing AS closing_quantity,
       falls::BIGINT AS stock_drops, units::BIGINT AS issued_quantity, (closing - opening + units)::BIGINT AS other_movement
FROM opened
"""
