"""Stock history, field profile and forecast accuracy on small made-up messages."""

from datetime import date, datetime

from tests.helpers import feed, registry, sap, ts
from larder.operators import audit, conform, forecast, history, landing
from larder.plans.inputs import inventory_conformer


def _valid(spark, messages):
    conformer = inventory_conformer(conform.load_object_specs(*registry(spark), "Inventory"))
    decoded = landing.decode_inventory(feed(spark, messages)).where(landing.reject_reason().isNull())
    return conform.valid_versions(spark, decoded, conformer, extra=("timestamp",)), conformer


def test_daily_history_keeps_resting_positions_and_ignores_late_old_versions(spark):
    valid, conformer = _valid(spark, [
        (sap(qty=5, ext="2026-01-01T06:00:00", country=" Germany"), "2026-01-01T23:59:59"),
        (sap(qty=0, ext="2026-01-03T06:00:00", country="france"), "2026-01-03T00:00:00"),
        (sap(qty=9, ext="2026-01-02T06:00:00"), "2026-01-04T01:00:00"),
        (sap(sku="B", qty=2, ext=None, country=None), "2026-01-04T01:00:00")])
    found = {(r.country, r.day.day): (r.positions, r.total_quantity, r.out_of_stock_positions)
             for r in history.daily_stock_history(valid, conformer, date(2026, 1, 5)).collect()}
    assert found == {("germany", 1): (1, 5, 0), ("germany", 2): (1, 5, 0), ("france", 3): (1, 0, 1),
                     ("france", 4): (1, 0, 1), ("france", 5): (1, 0, 1), (None, 4): (1, 2, 0), (None, 5): (1, 2, 0)}


def test_spells_without_stock(spark):
    sent = [(3, "06:00"), (0, "06:10"), (0, "06:10"), (0, "09:00"), (-1, "10:00"), (0, "11:00"), (0, "12:00"), (4, "12:00"), (0, "13:00")]
    messages = [sap(qty=q, ext=f"2026-01-01T{t}:00") for q, t in reversed(sent)] + [sap(qty=0, ext="soon"), sap(sku="B", qty=1)]
    valid, _ = _valid(spark, messages)
    rows = history.stockout_episodes(valid).orderBy("started_at").collect()

    def at(hour, minute=0):
        return datetime(2026, 1, 1, hour, minute)

    assert [(r.started_at, r.ended_at, r.versions) for r in rows] == [
        (at(6, 10), at(10), 2), (at(11), at(12), 1), (at(13), None, 1)]
    assert history.stockout_episodes(valid.limit(0)).count() == 0


def test_field_profile_counts_names_once_per_message(spark):
    bo, _, sm = registry(spark)
    messages = [('{"MATNR": null, "new": 1, "MATNR": "A", "x": {"MATNR": 2}}', "2026-01-01T00:00:00"),
                ('{"MATNR": "", "new": 1.5}', "2026-01-03T00:00:00"), ('{"MATNR": null}', "2026-01-02T00:00:00"),
                '{"MATNR": 1', '["MATNR"]', '{"MATNR": 1} more', None]
    found = {r.field: r for r in audit.field_profile(feed(spark, messages), bo, sm).collect()}
    assert set(found) == {"MATNR", "new", "x"}
    r = found["MATNR"]
    assert (r.messages, r.null_values, r.text_values, r.number_values, r.mapped) == (3, 1, 2, 0, True)
    assert (r.first_seen, r.last_seen) == (datetime(2026, 1, 1), datetime(2026, 1, 3))
    assert (found["new"].number_values, found["new"].mapped, found["x"].messages) == (2, False, 1)


def test_forecasts_against_issued_units(spark):
    forecasts = spark.createDataFrame(
        [(1, "a", "P", "EU", " Italy", "2026-03", 10, 0.5, "m", ts("2026-02-01")), (2, "a", "P", "eu", "italy", "2026-04", 7, 0.5, "m", ts("2026-02-01")),
         (3, "a", "P", "eu", "italy", "2026-02", 7, 0.5, "m", ts("2026-01-01")), (4, "a", "P", "eu", "italy", "2026-05", 7, 0.5, "m", ts("2026-01-01")),
         (5, "a", "Q", "eu", "italy", "2026-03", 7, 0.5, None, ts("2026-01-01"))],
        "forecast_id long, tenant_id string, product_sku string, region string, country string, period string, "
        "predicted_demand int, confidence double, model_version string, issued_at timestamp")
    issues = spark.createDataFrame(
        [(1, "a", "P", "W", "eu", "ITALY", ts("2026-03-01"), 6), (1, "a", "P", "W", "eu", "ITALY", ts("2026-03-01"), 6),
         (2, "a", "P", "W", "eu", "italy", ts("2026-04-01"), -3), (3, "a", "P", "W", "eu", "italy", ts("2026-03-31T23:59:59"), None)],
        "issue_id long, tenant_id string, product_sku string, warehouse_code string, region string, country string, "
        "issued_at timestamp, quantity int")
    rows = forecast.forecast_accuracy(forecasts, issues, date(2026, 5, 1)).collect()
    assert [tuple(r) for r in rows] == [("a", "m", 2, 17, 6, 11, 11 / 6)]
