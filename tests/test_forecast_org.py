from datetime import datetime, timezone

import pytest

from larder.operators import forecast, health

POS = "tenant_id string, product_sku string, warehouse_code string, quantity int, reserved_qty int, " \
      "available_qty int, _region string, _country string"
FC = "forecast_id long, tenant_id string, product_sku string, region string, country string, period string, " \
     "predicted_demand int, confidence float, model_version string, issued_at timestamp"


def _t(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def test_forecast_latest_and_coverage(spark):
    fc = spark.createDataFrame([
        (1, "a", "P", "Europe", " Germany", "2026-05", 100, 0.5, "m1", _t("2026-04-01T00:00:00")),
        (2, "a", "P", "europe", "germany", "2026-05", 60, 0.6, "m2", _t("2026-04-02T00:00:00")),   # re-issue wins
        (2, "a", "P", "europe", "germany", "2026-05", 60, 0.6, "m2", _t("2026-04-02T00:00:00")),   # delivered twice
        (3, "a", "Q", "europe", "germany", "2026-05", 0, None, None, _t("2026-04-02T00:00:00")),    # zero demand
        (4, "a", "R", None, "germany", "2026-05", 10, None, None, _t("2026-04-02T00:00:00")),
    ], FC)
    latest = {r.product_sku: r for r in forecast.forecast_latest(fc).collect()}
    assert latest["P"].forecast_id == 2 and set(latest) == {"P", "Q"}
    pos = spark.createDataFrame([("a", "P", "W1", 10, 0, 10, "europe", "germany"),
                                 ("a", "P", "W2", 20, 0, 20, "Europe", "Germany"),
                                 ("a", "Q", "W1", 5, 0, 5, "europe", "germany"),
                                 ("a", "Q", "W2", 0, 0, 0, "europe", "germany"),
                                 ("a", "S", "W1", 45, 0, 45, "europe", "germany")], POS)
    cov = {(r.product_sku, r.warehouse_code): r for r in
           forecast.forecast_coverage(health.inventory_health(pos), fc, "2026-05").collect()}
    # 60 units a period over 2 positions: 30 each, so 10 units last 10 days.
    assert cov[("P", "W1")].coverage_days == 10.0 and cov[("P", "W1")].stock_status == "LOW"
    assert cov[("P", "W2")].coverage_days == 20.0 and cov[("P", "W1")].positions_in_group == 2
    assert cov[("Q", "W1")].coverage_days is None and cov[("Q", "W1")].stock_status == "OVERSTOCKED"
    assert cov[("Q", "W1")].risk_flag is False and cov[("Q", "W2")].stock_status == "OUT_OF_STOCK"
    assert cov[("S", "W1")].coverage_days == 30.0 and cov[("S", "W1")].predicted_demand is None


UNITS = "id string, tenant_id string, name string, level string, parent_id string, region string, " \
        "country string, is_active boolean"


def _tree(spark):
    return spark.createDataFrame([
        ("g", "t", "t", "global", None, None, None, True),
        ("r", "t", "R", "region", "g", "eu", None, True),
        ("c", "t", "C", "country", "r", "eu", "de", True),
        ("w1", "t", "W1", "warehouse", "c", "eu", "de", True),
        ("w2", "t", "W2", "warehouse", "c", "eu", "de", False),
        ("w3", "t", "W3", "warehouse", "w2", "eu", "de", True),     # parent inactive: a root
        ("x", "u", "X", "global", "g", None, None, True),           # parent in another tenant: a root
    ], UNITS)


def test_demand_forecast_recovers_steady_consumption(spark):
    # Made-up history: 90 days drawing 10 units a day with a restock every 20 days.
    rows = []
    q = 1000
    for day in range(90):
        if day % 20 == 0:
            q += 400
        q -= 10
        ext = f"2026-{1 + day // 30:02d}-{1 + day % 30:02d}T06:00:00" if day % 30 < 28 else None
        if ext:
            rows.append(("a", "P", "W1", q, "Europe", "Germany", ext))
            rows.append(("a", "P", "W1", q, "Europe", "Germany", ext))   # a resend
    df = spark.createDataFrame(rows, "tenant_id string, product_sku string, warehouse_code string, quantity int, "
                                     "_region string, _country string, _extracted_at string")
    out = forecast.forecast_demand(df, _t("2026-04-01T00:00:00")).collect()
    assert len(out) == 1
    r = out[0]
    assert r.period == "2026-04" and (r.region, r.country) == ("europe", "germany")
    # Held-out check: the true rate is 10 a day, 300 a period; restock days hide one day's draw.
    assert 270 <= r.predicted_demand <= 310
    assert r.confidence > 0.9 and r.model_version == forecast.MODEL_VERSION


def test_backtest_brute_force(spark):
    rows = []
    for m, rate in ((1, 10), (2, 20), (3, 30)):
        q = 5000
        for d in range(1, 11):
            q -= rate
            rows.append(("a", "P", "W1", q, "eu", "de", f"2026-{m:02d}-{d:02d}T06:00:00"))
    df = spark.createDataFrame(rows, "tenant_id string, product_sku string, warehouse_code string, quantity int, "
                                     "_region string, _country string, _extracted_at string")
    monthly = {r.period: r.demand for r in forecast.monthly_demand(df).collect()}
    # Restocks at the start of a month tell nothing, so each month has the rate of its drops.
    assert {p: round(d, 6) for p, d in monthly.items()} == {"2026-01": 300, "2026-02": 600, "2026-03": 900}
    r = forecast.forecast_backtest(df).first()
    errors = [300 - 600, (600 * 2 + 300) / 3 - 900]
    assert r.months_scored == 2
    assert abs(r.mean_abs_error - sum(map(abs, errors)) / 2) < 1e-6 and abs(r.mean_bias - sum(errors) / 2) < 1e-6


def test_demand_does_not_depend_on_how_often_stock_is_seen(spark):
    schema = "tenant_id string, product_sku string, warehouse_code string, quantity int, _region string, _country string, " \
             "_extracted_at string"
    rows = [("a", sku, "W1", 1000 - 10 * d, "eu", "de", f"2026-01-{d:02d}T06:00:00")
            for sku, step in (("daily", 1), ("rare", 5)) for d in range(1, 32, step)]
    assert {r.product_sku: r.demand for r in forecast.monthly_demand(spark.createDataFrame(rows, schema)).collect()} == {
        "daily": 300, "rare": 300}
