"""Forecast-based coverage: demand per product and country spread over its positions.

Forecasts arrive per product, region, country and month, re-issued with new
numbers and sometimes delivered twice.  The current forecast per key is the
latest issue (a partially aggregated struct max, like Silver's latest row).
Coverage then uses the forecast demand split evenly over the product's
positions in that country; positions without a forecast keep the flat
estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_day
from larder.functions.parse import text_to_timestamp
from larder.operators.conform import latest_per_key
from larder.operators.health import DEFAULT, Thresholds, coverage_estimate, stock_status


def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


FORECAST_KEYS = ("tenant_id", "product_sku", "region", "country", "period")


def forecast_latest(forecasts: DataFrame) -> DataFrame:
    """Current forecast per tenant, product, region, country and period.

    Region and country compare lower-cased and trimmed; rows missing either are
    dropped.  The latest ``issued_at`` wins, ties to the higher ``forecast_id``.
    """
    rows = (forecasts.withColumn("region", _norm("region")).withColumn("country", _norm("country"))
            .where(F.col("region").isNotNull() & F.col("country").isNotNull()))
    payload = ["predicted_demand", "confidence", "model_version", "issued_at", "forecast_id"]
    return latest_per_key(rows, list(FORECAST_KEYS), ["issued_at", "forecast_id"], payload).select(
        *FORECAST_KEYS, *payload)


def forecast_coverage(health: DataFrame, forecasts: DataFrame, period: str, th: Thresholds = DEFAULT) -> DataFrame:
    """Coverage and status per position from the period's forecast demand.

    ``n`` positions of a product in a (region, country) share its demand:
    daily demand is demand / period days / n and coverage is
    quantity * period days * n / demand, rounded half up to one decimal.
    Zero or negative demand gives no daily demand and, with stock on hand,
    unbounded (null) coverage, classed as overstocked.
    """
    current = (forecast_latest(forecasts).where(F.col("period") == period)
               .select(F.col("tenant_id").alias("_ft"), F.col("product_sku").alias("_fs"),
                       F.col("region").alias("_fr"), F.col("country").alias("_fc"), "predicted_demand"))
    base = (health.drop("daily_demand_estimate", "coverage_days", "stock_status", "risk_flag")
            .withColumn("_r", _norm("_region")).withColumn("_c", _norm("_country")))
    group = Window.partitionBy("tenant_id", "product_sku", "_r", "_c")
    base = base.withColumn("positions_in_group", F.count(F.lit(1)).over(group))
    joined = base.join(current, (base.tenant_id == current._ft) & (base.product_sku == current._fs)
                       & (base._r == current._fr) & (base._c == current._fc), "left")
    days = float(th.period_days)
    q, d, n = F.col("quantity"), F.col("predicted_demand"), F.col("positions_in_group")
    flat = coverage_estimate(joined, th)
    with_cov = (flat.withColumn("daily_demand_estimate",
                                F.when(d.isNull(), F.col("daily_demand_estimate"))
                                .when(d > 0, d / F.lit(days) / n).otherwise(F.lit(0.0)))
                .withColumn("coverage_days",
                            F.when(d.isNull(), F.col("coverage_days"))
                            .when(d > 0, F.round(q.cast("double") * days * n / d, 1))
                            .when(q > 0, F.lit(None).cast("double")).otherwise(F.lit(0.0))))
    scored = stock_status(with_cov, th, null_coverage_overstocked=True)
    return scored.drop("_r", "_c", "_ft", "_fs", "_fr", "_fc")


def forecast_accuracy(forecasts: DataFrame, issues: DataFrame, as_of: date) -> DataFrame:
    """Per tenant and model version, current forecasts of ended months against the units issued in those months.

    An issue delivered again counts once; reversals subtract, and a month with
    more of them than issues counts as no demand.  Products that had not been
    issued in a country by the end of the month are not scored.
    """
    keys = ["tenant_id", "product_sku", "region", "country"]
    ended = F.add_months(F.try_to_date(F.concat("period", F.lit("-01"))), 1) <= F.lit(as_of)
    due = forecast_latest(forecasts).where(F.col("predicted_demand").isNotNull() & ended).select(
        *keys, "period", "model_version", F.col("predicted_demand").cast("long").alias("predicted"))
    months = (issues.select("issue_id", "tenant_id", "product_sku", _norm("region").alias("region"),
                            _norm("country").alias("country"), "quantity",
                            F.date_format(utc_day(F.col("issued_at")), "yyyy-MM").alias("period"))
              .dropDuplicates(["issue_id"]).groupBy(*keys, "period").agg(F.sum("quantity").alias("issued")))
    first = months.groupBy(*keys).agg(F.min("period").alias("first"))
    scored = (due.join(first, keys).where("first <= period").join(months, [*keys, "period"], "left")
              .withColumn("observed", F.greatest(F.coalesce("issued", F.lit(0)), F.lit(0))))
    return scored.groupBy("tenant_id", "model_version").agg(
        F.count(F.lit(1)).alias("forecasts"), F.sum("predicted").alias("total_predicted"),
        F.sum("observed").alias("total_observed"), F.sum(F.abs(F.col("predicted") - F.col("observed"))).alias("absolute_error"),
        F.try_divide(F.sum(F.abs(F.col("predicted") - F.col("observed"))), F.sum("observed")).alias("error_ratio"))


def transfer_candidates(coverage: DataFrame) -> DataFrame:
    """Pair short positions with overstocked ones of the same product and region.

    The neediest short position (lowest coverage) pairs with the fullest
    overstocked one, the second with the second, and so on; unpaired positions
    give no row.  Both sides are ranked within (tenant, product, region), so
    the join is on that key plus the rank: one pair per rank, no fan-out.
    """
    keys = ["tenant_id", "product_sku", "_region"]
    rows = coverage.where(F.col("_region").isNotNull())
    short = rows.where(F.col("risk_flag")).withColumn("pair_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("coverage_days").asc_nulls_last(), F.col("quantity").asc(),
                                          F.col("warehouse_code").asc())))
    full = rows.where(F.col("stock_status") == "OVERSTOCKED").withColumn("pair_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("coverage_days").desc_nulls_first(), F.col("quantity").desc(),
                                          F.col("warehouse_code").asc())))
    s = short.select(*keys, "pair_rank", F.col("warehouse_code").alias("to_warehouse"),
                     F.col("coverage_days").alias("to_coverage_days"))
    f = full.select(*keys, "pair_rank", F.col("warehouse_code").alias("from_warehouse"),
                    F.col("coverage_days").alias("from_coverage_days"), F.col("quantity").alias("from_quantity"))
    return (s.join(f, keys + ["pair_rank"], "inner")
            .select(*keys, F.col("pair_rank").cast("int").alias("pair_rank"), "to_warehouse", "from_warehouse",
                    "to_coverage_days", "from_coverage_days", "from_quantity"))


MODEL_VERSION = "larder-halving"


def daily_stock(versions: DataFrame) -> DataFrame:
    """Last quantity of each position per extraction day.

    A grouped struct max, so a position sending many versions a day reaches
    the shuffle as one row per task and day.
    """
    ext = text_to_timestamp(F.col("_extracted_at"))
    rows = (versions.withColumn("_ext", ext).where(F.col("_ext").isNotNull())
            .withColumn("day", F.to_date("_ext")))
    keys = ["tenant_id", "product_sku", "warehouse_code", "day"]
    last = latest_per_key(rows, keys, ["_ext", "quantity"], ["quantity", "_region", "_country"])
    return last


def monthly_demand(versions: DataFrame, period_days: int = 30) -> DataFrame:
    """Demand per tenant, product, region, country and month from drops in stock.

    A drop between two observed days of a position is what was consumed in the
    days between them, however many those are.  A rise is a replenishment and
    hides what was consumed, so it tells nothing.  Each position's daily rate in
    a month is scaled to one period; positions are then added up.
    """
    keys = ["tenant_id", "product_sku", "region", "country", "period"]
    w = Window.partitionBy("tenant_id", "product_sku", "warehouse_code").orderBy("day")
    spans = (daily_stock(versions)
             .withColumn("_drop", F.try_subtract(F.lag("quantity").over(w).cast("long"), F.col("quantity")))
             .withColumn("_days", F.date_diff("day", F.lag("day").over(w))).where(F.col("_drop") >= 0)
             .withColumn("region", _norm("_region")).withColumn("country", _norm("_country"))
             .where(F.col("region").isNotNull() & F.col("country").isNotNull())
             .withColumn("period", F.date_format("day", "yyyy-MM")))
    rates = spans.groupBy(*keys, "warehouse_code").agg((F.sum("_drop") / F.sum("_days")).alias("_rate"),
                                                       F.sum("_days").alias("_days"))
    return rates.groupBy(*keys).agg((F.sum("_rate") * F.lit(float(period_days))).alias("demand"),
                                    F.max("_days").alias("days_observed"))


def _month_weight() -> Column:
    """Weight of a month: twice that of the month before."""
    return F.pow(F.lit(2.0), F.months_between(F.to_date(F.concat("period", F.lit("-01"))), F.lit("2020-01-01").cast("date")))


def forecast_demand(versions: DataFrame, issued_at, period_days: int = 30) -> DataFrame:
    """``next_month`` from the stock versions of all positions."""
    return next_month(monthly_demand(versions, period_days), issued_at)


def next_month(monthly: DataFrame, issued_at) -> DataFrame:
    """Forecast rows for the month after the latest observed one, per product, region and country.

    Reads the monthly demand twice: for the latest month, and for the forecasts.
    The prediction is a weighted average of all observed months, each with half
    the weight of the next.  Confidence is ``1 / (1 + cv)`` with ``cv`` the
    coefficient of variation under the same weights, so steady demand scores
    near 1.
    """
    monthly = monthly.withColumn("_weight", _month_weight())
    last = monthly.agg(F.max("period").alias("p")).first().p or "1970-01"
    next_period = F.date_format(F.add_months(F.to_date(F.lit(last + "-01")), 1), "yyyy-MM")
    keys = ["tenant_id", "product_sku", "region", "country"]
    model = monthly.groupBy(*keys).agg(
        (F.sum(F.col("demand") * F.col("_weight")) / F.sum("_weight")).alias("_mean"),
        (F.sum(F.col("demand") * F.col("demand") * F.col("_weight")) / F.sum("_weight")).alias("_square"))
    spread = F.sqrt(F.greatest(F.col("_square") - F.col("_mean") * F.col("_mean"), F.lit(0.0)))
    confidence = F.when(F.col("_mean") > 0, F.lit(1.0) / (F.lit(1.0) + spread / F.col("_mean")))
    return model.select(
        F.xxhash64(*[F.col(k) for k in keys], next_period).alias("forecast_id"), *keys,
        next_period.alias("period"), F.round("_mean").cast("int").alias("predicted_demand"),
        confidence.cast("float").alias("confidence"), F.lit(MODEL_VERSION).alias("model_version"),
        F.lit(issued_at).alias("issued_at"))


def forecast_backtest(versions: DataFrame, period_days: int = 30) -> DataFrame:
    """Per tenant, how well the weighted average predicted each observed month.

    Every month with an earlier one is predicted from all months before it,
    exactly as the forecast does for the next month.  Reports the months scored,
    mean absolute error, mean absolute percentage error (months with positive
    demand) and mean signed bias.
    """
    before = (Window.partitionBy("tenant_id", "product_sku", "region", "country").orderBy("period")
              .rowsBetween(Window.unboundedPreceding, -1))
    weight = _month_weight()
    scored = (monthly_demand(versions, period_days)
              .withColumn("_pred", F.sum(F.col("demand") * weight).over(before) / F.sum(weight).over(before))
              .where(F.col("_pred").isNotNull()).withColumn("_err", F.col("_pred") - F.col("demand")))
    return scored.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("months_scored"),
        F.avg(F.abs("_err")).alias("mean_abs_error"),
        F.avg(F.when(F.col("demand") > 0, F.abs("_err") / F.col("demand"))).alias("mean_abs_pct_error"),
        F.avg("_err").alias("mean_bias"))
