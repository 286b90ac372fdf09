"""Demand forecasts, stock changes and reconciliations on small made-up rows."""

from datetime import date

import numpy as np
import pytest

from larder.operators import conform, demand, history, landing, warehouse
from larder.plans.history import seasonal_backtest
from larder.plans.inputs import inventory_conformer
from tests.helpers import feed, registry, sap, ts

ISSUES = ("issue_id long, tenant_id string, product_sku string, warehouse_code string, region string, country string, "
          "issued_at timestamp, quantity int")


def _valid(spark, messages):
    conformer = inventory_conformer(conform.load_object_specs(*registry(spark), "Inventory"))
    decoded = landing.decode_inventory(feed(spark, messages)).where(landing.reject_reason().isNull())
    return conform.valid_versions(spark, decoded, conformer, extra=("timestamp",)), conformer


def test_monthly_demand_counts_issues_once_and_books_reversals(spark):
    issues = spark.createDataFrame(
        [(1, "a", "P", "W", " EU", "Italy", ts("2026-03-01"), 6), (1, "a", "P", "W", " EU", "Italy", ts("2026-03-01"), 6),
         (2, "a", "P", "V", "eu", "italy ", ts("2026-03-31T23:59:59"), -2), (3, "a", "P", "W", "eu", "italy", ts("2026-03-09"), None),
         (4, "a", "P", "W", "eu", "italy", ts("2026-04-01"), -3), (5, "a", "P", "W", None, None, ts("2026-04-01"), None)], ISSUES)
    assert sorted(tuple(r)[2:] for r in demand.issued_demand(issues).where("region = 'eu'").collect()) == [
        ("eu", "italy", "2026-03", 3, 6, 2, 4), ("eu", "italy", "2026-04", 1, 0, 3, 0)]
    assert [tuple(r)[2:] for r in demand.issued_demand(issues).where("region IS NULL").collect()] == [
        (None, None, "2026-04", 1, 0, 0, 0)]


@pytest.mark.parametrize("months", [1, 2, 5, 28])
def test_factors_equal_a_regression_on_the_months_themselves(months):
    """Ridge regression solved as least squares with a row for each penalty."""
    demand_of = np.random.default_rng(months).uniform(0, 100, months)
    t = np.arange(-months, 0)
    rows = np.stack([np.ones(months), t / 12, np.cos(np.pi * t / 6), np.sin(np.pi * t / 6)], 1)
    penalties = np.sqrt(demand.PENALTY) * np.eye(4)[1:]
    fitted = np.linalg.lstsq(np.vstack([rows, penalties]), np.append(demand_of, np.zeros(3)), rcond=None)[0]
    assert np.dot(demand.season_factors(months), demand_of) == pytest.approx(fitted[0] + fitted[2])


def test_forecast_follows_trend_and_season(spark):
    def units(i):
        return round(1000 + 10 * i + 300 * np.cos(np.pi * i / 6))

    months = [(f"{2024 + i // 12}-{i % 12 + 1:02d}", i) for i in range(28)]
    rows = [("a", "P", "eu", "italy", m, units(i)) for m, i in months]
    # The running month is not over, a product may have ended, and another has a single month.
    rows += [("a", "P", "eu", "italy", "2026-05", 1), ("a", "old", "eu", "italy", "2024-01", 50),
             ("a", "new", "eu", "italy", "2026-04", 8), ("a", "P", None, "italy", "2026-04", 8)]
    monthly = spark.createDataFrame(rows, "tenant_id string, product_sku string, region string, country string, month string, demand long")
    found = {r.product_sku: r for r in demand.seasonal_forecast(monthly, ts("2026-05-06")).collect()}
    assert set(found) == {"P", "old", "new"} and {r.period for r in found.values()} == {"2026-05"}
    assert abs(found["P"].predicted_demand - units(28)) < 60 and found["P"].confidence > 0.9
    assert found["old"].predicted_demand <= 5 and found["old"].confidence is None
    assert found["new"].confidence is None and 0 < found["new"].predicted_demand <= 8
    assert demand.seasonal_forecast(monthly.limit(0), ts("2026-05-06")).count() == 0


def test_season_beats_the_average_on_months_held_out(spark, data_dir):
    rows = seasonal_backtest(spark, f"{data_dir}/sf0.01").collect()
    total = sum(r.total_demand for r in rows)
    season, average = (sum(r[c] * r.total_demand for r in rows if r.total_demand) / total
                       for c in ("season_error_ratio", "average_error_ratio"))
    assert season < 0.8 * average


def test_changes_between_two_times(spark):
    valid, conformer = _valid(spark, [
        (sap(wh="stays", qty=5, ext="2026-01-01T06:00:00"), "2026-01-01T07:00:00"),
        (sap(wh="stays", qty=9, ext="2026-01-03T06:00:00", country="Germany "), "2026-01-03T07:00:00"),
        (sap(wh="moves", qty=4, ext="2026-01-01T06:00:00"), "2026-01-01T07:00:00"),
        (sap(wh="moves", qty=3, ext="2026-01-03T06:00:00", country=None), "2026-01-03T07:00:00"),
        (sap(sku="B", qty=8, ext="2026-01-03T06:00:00"), "2026-01-03T07:00:00"),
        (sap(sku="C", qty=8, ext="2026-01-03T06:00:00"), "2026-01-05T00:00:00")])
    rows = history.stock_change_drivers(valid, conformer, ts("2026-01-02"), ts("2026-01-05")).collect()
    assert {tuple(r)[1:] for r in rows} == {
        ("germany", "SKU1", 9, 9, 0, 0, -4, 4, 2), ("germany", "B", 0, 8, 8, 8, 0, 0, 1), (None, "SKU1", 0, 3, 3, 3, 0, 0, 1)}


def test_stock_against_issues(spark):
    sent = [(9, "2026-01-10T06:00:00"), (7, "2026-01-10T06:30:00"), (8, "2026-01-10T08:00:00"), (5, "2026-03-01T00:00:00"),
            (1, "2026-05-01T00:00:00")]
    valid, _ = _valid(spark, [sap(qty=q, ext=t) for q, t in reversed(sent)] + [sap(qty=3, ext="soon")])
    issues = spark.createDataFrame(
        [(1, "acme", "SKU1", "WH1", "eu", "de", ts("2025-11-05"), 2), (2, "acme", "SKU1", "WH1", "eu", "de", ts("2026-03-05"), 4),
         (2, "acme", "SKU1", "WH1", "eu", "de", ts("2026-03-05"), 4), (3, "acme", "SKU1", "WH1", "eu", "de", ts("2026-03-06"), None),
         (4, "acme", "SKU1", "WH1", "eu", "de", ts("2026-05-01"), 4)], ISSUES)
    rows = history.stock_reconciliation(valid, issues, date(2026, 5, 1)).orderBy("month").collect()
    assert [tuple(r)[3:] for r in rows] == [
        ("2025-11", None, None, 0, 2, None), ("2026-01", None, 8, 2, 0, None), ("2026-02", 8, 8, 0, 0, 0),
        ("2026-03", 8, 5, 3, 4, 1), ("2026-04", 5, 5, 0, 0, 0)]


def test_warehouses_known_to_some_inputs_only(spark):
    units = spark.createDataFrame([("a", "W1", "warehouse", False), ("a", "W1", "warehouse", True), ("a", "W2", "warehouse", False),
                                   ("a", "Europe", "region", True)], "tenant_id string, name string, level string, is_active boolean")
    dimension = spark.createDataFrame([("a", "W1"), ("a", "w1")], "tenant_id string, code string")
    positions = spark.createDataFrame([("a", "w1", 4), ("a", "w1", -1), ("b", "W1", 2)],
                                      "tenant_id string, warehouse_code string, quantity int")
    assert {tuple(r) for r in warehouse.warehouse_reconciliation(units, dimension, positions).collect()} == {
        ("a", "W1", True, True, True, 0, 0), ("a", "W2", True, False, False, 0, 0), ("a", "w1", False, None, True, 2, 3),
        ("b", "W1", False, None, False, 1, 2)}
