"""Demand from the goods issued: monthly figures, and forecasts that follow trend and season.

A forecast is a linear regression on level, trend and one yearly wave.  For a
product with ``n`` months of history the regression weighs each of them by a
fixed factor that depends on ``n`` alone.  The factors are worked out once, and
every product's forecast is a weighted sum of its own months.
"""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import utc_day

SERIES = ("tenant_id", "product_sku", "region", "country")
MODEL_VERSION = "larder-season"
# Months of each product's history that are forecast again to tell how far its forecast can be trusted.
SCORED_MONTHS = 6
# Holds trend and season of short histories near zero.
PENALTY = 0.3


def issued_demand(issues: DataFrame) -> DataFrame:
    """Units issued, reversed and in demand per tenant, product, region, country and UTC month.

    An issue delivered again counts once.  A reversal counts in the month it was
    booked; a month with more of them than issues had no demand.
    """
    quantity = F.col("quantity").cast("long")
    rows = issues.select("issue_id", "tenant_id", "product_sku", F.lower(F.trim("region")).alias("region"),
                         F.lower(F.trim("country")).alias("country"), quantity.alias("quantity"),
                         F.date_format(utc_day(F.col("issued_at")), "yyyy-MM").alias("month")).dropDuplicates(["issue_id"])
    sums = rows.groupBy(*SERIES, "month").agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))).alias("issued_quantity"),
        F.sum(-F.least(F.coalesce("quantity", F.lit(0)), F.lit(0))).alias("reversed_quantity"))
    return sums.withColumn("demand", F.greatest(F.col("issued_quantity") - F.col("reversed_quantity"), F.lit(0)))


def season_factors(months: int) -> list[float]:
    """What each of ``months`` past months, oldest first, adds to the forecast of the next one."""
    ahead = np.arange(-months, 1)
    wave = 2 * np.pi * ahead / 12
    design = np.stack([np.ones(months + 1), ahead / 12, np.cos(wave), np.sin(wave)], 1)
    past, following = design[:-1], design[-1]
    squares = past.T @ past + np.diag([0, PENALTY, PENALTY, PENALTY])
    return (past @ np.linalg.solve(squares, following)).tolist()


def average_factors(months: int) -> list[float]:
    """The plain alternative: an average in which each month has half the weight of the next."""
    weights = 0.5 ** np.arange(months - 1, -1, -1)
    return (weights / weights.sum()).tolist()


def demand_series(monthly: DataFrame, end: date) -> DataFrame:
    """Each product's demand from its first month to the last before ``end``; months without issues are zero."""
    month = F.to_date(F.concat("month", F.lit("-01")))
    past = monthly.withColumn("month", month).where(F.col("month") < F.lit(end.replace(day=1)))
    grouped = past.groupBy(*SERIES).agg(F.min("month").alias("first"),
                                        F.map_from_entries(F.collect_list(F.struct("month", "demand"))).alias("known"))
    last = F.add_months(F.lit(end.replace(day=1)), -1)
    every = F.sequence("first", last, F.expr("interval 1 month"))
    return grouped.select(*SERIES, F.transform(every, lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0)))
                          .alias("demand"))


def _weighted(factors: str) -> Column:
    """Sum of the first months, each times its factor; demand is never below zero."""
    products = F.zip_with(F.slice("demand", F.lit(1), F.col("months")), F.col(factors), lambda d, f: d * f)
    return F.greatest(F.aggregate(products, F.lit(0.0), lambda total, p: total + p), F.lit(0.0))


def _forecasts(series: DataFrame, earliest: Column) -> DataFrame:
    """A row for every history of ``earliest`` months or more: what follows by either model, and what did follow."""
    longest = series.agg(F.max(F.size("demand"))).first()[0] or 0
    factors = series.sparkSession.createDataFrame(
        [(n, season_factors(n), average_factors(n)) for n in range(1, longest + 1)],
        "months int, season array<double>, average array<double>")
    histories = series.withColumn("months", F.explode(F.sequence(earliest, F.size("demand"))))
    return histories.join(factors, "months").select(
        *SERIES, _weighted("season").alias("by_season"), _weighted("average").alias("by_average"),
        F.try_element_at("demand", F.col("months") + 1).alias("observed"))


def seasonal_forecast(monthly: DataFrame, issued_at: datetime) -> DataFrame:
    """Forecast of the month of ``issued_at`` per product, region and country, from all months before it.

    Confidence is ``1 / (1 + e)``, ``e`` being the absolute error over the demand
    of up to ``SCORED_MONTHS`` latest months, each forecast from those before it;
    null if they tell nothing.  Demand without a region or country is left out.
    """
    series = demand_series(monthly.where("region IS NOT NULL AND country IS NOT NULL"), issued_at.date())
    rows = _forecasts(series, F.greatest(F.size("demand") - SCORED_MONTHS, F.lit(1)))
    error = F.try_divide(F.sum(F.abs(F.col("by_season") - F.col("observed"))), F.sum("observed"))
    period = issued_at.strftime("%Y-%m")
    return rows.groupBy(*SERIES).agg(F.max(F.when(F.col("observed").isNull(), F.col("by_season"))).alias("next"),
                                     (1 / (1 + error)).alias("confidence")).select(
        F.xxhash64(*SERIES, F.lit(period)).alias("forecast_id"), *SERIES, F.lit(period).alias("period"),
        F.round("next").cast("int").alias("predicted_demand"), F.col("confidence").cast("float").alias("confidence"),
        F.lit(MODEL_VERSION).alias("model_version"), F.lit(issued_at).alias("issued_at"))


def seasonal_backtest(monthly: DataFrame, end: date) -> DataFrame:
    """Per tenant, both models' absolute error over all months before ``end`` that have an earlier one."""
    scored = _forecasts(demand_series(monthly, end), F.lit(1)).where(F.col("observed").isNotNull())
    season, average = (F.sum(F.abs(F.col(c) - F.col("observed"))) for c in ("by_season", "by_average"))
    total = F.sum("observed")
    return scored.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("months_scored"), total.alias("total_demand"),
        F.try_divide(season, total).alias("season_error_ratio"), F.try_divide(average, total).alias("average_error_ratio"))
