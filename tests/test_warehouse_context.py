import json

from pyspark.sql import functions as F

from larder.operators import health, questions, warehouse
from tests.helpers import FEED_SCHEMA, ts

RUN = ts("2026-05-06T00:00:00")


def _wh(spark, items):
    rows = []
    for i, (tenant, body) in enumerate(items):
        value = body if isinstance(body, str) else json.dumps(body)
        rows.append((None, value.encode(), f"{tenant}.sap.warehouse", i % 2, i, ts("2026-01-02T00:00:00"), 0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_warehouse_landing_dimension_and_enrichment(spark):
    base = {"LGORT": "W1", "LGOBE": "Entrepôt Nord", "LAND1": "GERMANY", "REGIO": "europe", "LGTYP": "DC",
            "_tenant_id": "t", "_extracted_at": "2026-01-01T00:00:00"}
    feed = _wh(spark, [
        ("t", base),
        ("t", {**base, "LGOBE": "Renamed", "CAPAC": "120.5", "_extracted_at": "2026-02-01T00:00:00"}),
        ("t", {**base, "LGOBE": "Older", "CAPAC": 99, "_extracted_at": "2026-01-15T00:00:00"}),
        ("t", {**base, "LGORT": None}),                           # no code
        ("t", {**base, "_tenant_id": "x"}),                       # another tenant's record
        ("t", '{"LGORT": "W9", '),                                # made-up truncated payload
        ("t", {**base, "LGORT": "W2", "CAPAC": "lots"}),
    ])
    landed = warehouse.land_warehouses(feed, RUN)
    assert sorted(r.offset for r in landed.collect()) == [0, 1, 2, 6]
    caps = {r.offset: r.CAPAC for r in landed.collect()}
    assert caps == {0: None, 1: 120.5, 2: 99.0, 6: None}
    dim = {r.code: r for r in warehouse.warehouse_dimension(landed).collect()}
    assert dim["W1"].name == "Renamed" and dim["W1"].country == "germany" and dim["W1"].capacity_m3 == 120.5
    pos = spark.createDataFrame([("t", "P", "W1", 5), ("t", "P", "W7", 5), ("u", "P", "W1", 5)],
                                "tenant_id string, product_sku string, warehouse_code string, quantity int")
    out = {(r.tenant_id, r.warehouse_code): r.warehouse_name
           for r in warehouse.warehouse_enrichment(pos, warehouse.warehouse_dimension(landed)).collect()}
    assert out == {("t", "W1"): "Renamed", ("t", "W7"): None, ("u", "W1"): None}


def test_question_context_counts_every_row(spark):
    def context(last_quantity):
        rows = [("t", f"P{i}", f"W{i}", "europe", "germany", 10, float(i), "CRITICAL" if i < 30 else "HEALTHY")
                for i in range(39)] + [("t", "P39", "W39", "Europe", "France", last_quantity, 2.0, "CRITICAL")]
        h = spark.createDataFrame(rows, "tenant_id string, product_sku string, warehouse_code string, _region string, "
                                        "_country string, quantity int, coverage_days double, stock_status string")
        summary = h.select("tenant_id", "_region", "_country", F.col("quantity").alias("total_quantity"),
                           F.col("coverage_days").alias("min_coverage_days"), F.lit("LOW").alias("region_stock_status"))
        qs = spark.createDataFrame([(1, "t", None, "critical stock in germany"), (2, "t", "europe/germany", "surplus"),
                                    (3, "t", "asia", "hello")],
                                   "question_id long, tenant_id string, scope string, question string")
        routed = questions.route_questions(qs)
        ev = questions.question_evidence(routed, questions.evidence_cells(h, summary))
        return {r.question_id: r for r in questions.question_context(routed, ev, h, summary).collect()}

    found = context(7)
    assert found[1].sections == 2 and found[1].context.split("\n\n")[0].split("\n") == [
        "# stock_risk: 31 records", "france, critical: 1 records, 7 units, coverage 2.0 to 2.0 days",
        "germany, critical: 30 records, 300 units, coverage 0.0 to 29.0 days"]
    assert found[2].context.startswith("# overstocked: 39 records\ngermany, critical: 30 records")
    assert found[3].context == "# inventory: nothing in scope"
    assert context(8)[1].context != found[1].context
