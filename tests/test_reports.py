"""Values of the stock reports against plain Python, on made-up positions that reach every status."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larder.operators import conform, forecast, health, questions
from larder.plans import jobs, lake
from larder.plans.inputs import SECOND_RUN_TS
from larder.sources.feed import scan_feed
from tests.helpers import feed, registry, sap, ts

RUN = ts("2026-05-06T00:00:00")
FIELDS = ("tenant_id", "product_sku", "warehouse_code", "_region", "_country", "quantity", "available_qty", "reserved_qty",
          "coverage_days", "stock_status", "risk_flag")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    out = []
    for i in range(400):
        coverage = draw.choice([None, 0.0, 3.2, 7.0, 11.5, 40.0, 90.0, 95.3, 200.1])
        quantity = draw.randrange(1, 500) if coverage != 0 else 0
        status = ("OUT_OF_STOCK" if quantity == 0 else "OVERSTOCKED" if coverage is None or coverage >= 90 else
                  "CRITICAL" if coverage <= 7 else "LOW" if coverage <= 14 else "HEALTHY")
        out.append(dict(zip(FIELDS, (draw.choice("ab"), f"P{draw.randrange(12)}", f"W{i}", draw.choice(["eu", "asia", None]), draw.choice(["x", "y"]),
                                     quantity, quantity - 1, 1, coverage, status, status in ("CRITICAL", "OUT_OF_STOCK")))))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    schema = ("tenant_id string, product_sku string, warehouse_code string, _region string, _country string, quantity int, "
              "available_qty int, reserved_qty int, coverage_days double, stock_status string, risk_flag boolean")
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema).repartition(4)


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


def mean(rows):
    days = [Fraction(str(r["coverage_days"])) for r in rows if r["coverage_days"] is not None]
    return float(sum(days) / len(days)) if days else None


def near(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 0.051)


def test_overstock_summary_and_its_top(frame, rows):
    want = grouped([r for r in rows if r["stock_status"] == "OVERSTOCKED"], "tenant_id", "product_sku", "_region")
    found = {(r.tenant_id, r.product_sku, r._region): r for r in health.overstock_summary(frame).collect()}
    assert set(found) == set(want)
    for key, own in want.items():
        assert (found[key].total_qty, found[key].warehouses) == (sum(r["quantity"] for r in own), len(own))
        assert near(found[key].avg_coverage_days, mean(own))
    top = health.top_overstock(frame, 4).collect()
    assert len(top) == 8
    for tenant in "ab":
        ranked = sorted((r for k, r in found.items() if k[0] == tenant),
                        key=lambda r: (-(r.avg_coverage_days or -1), r.product_sku, r._region is None, r._region or ""))[:4]
        assert [(r.product_sku, r._region) for r in sorted((t for t in top if t.tenant_id == tenant), key=lambda t: t.rank)] == [
            (r.product_sku, r._region) for r in ranked]


def test_org_rollup_has_every_level(frame, rows):
    found = defaultdict(list)
    for r in health.org_rollup(frame).collect():
        found[r.level].append(r)
    assert len(found["global"]) == 2 and len(found["region"]) == 6 and len(found["country"]) == 12
    countries = grouped(rows, "tenant_id", "_region", "_country")
    for r in found["country"]:
        own = countries[r.tenant_id, r.region, r.country]
        assert (r.positions, r.total_quantity, r.total_available) == (len(own), sum(o["quantity"] for o in own), sum(o["available_qty"] for o in own))
        assert (r.critical_positions, r.out_of_stock_positions, r.overstocked_positions) == tuple(
            sum(o["stock_status"] == s for o in own) for s in ("CRITICAL", "OUT_OF_STOCK", "OVERSTOCKED"))
        assert near(r.avg_coverage_days, mean(own))
    assert sum(r.positions for r in found["region"]) == sum(r.positions for r in found["global"]) == len(rows)


def test_transfers_pair_the_neediest_with_the_fullest(frame, rows):
    want = set()
    for (tenant, sku, region), own in grouped([r for r in rows if r["_region"]], "tenant_id", "product_sku", "_region").items():
        short = sorted((r for r in own if r["risk_flag"]), key=lambda r: (r["coverage_days"], r["quantity"], r["warehouse_code"]))
        full = sorted((r for r in own if r["stock_status"] == "OVERSTOCKED"),
                      key=lambda r: (r["coverage_days"] is not None, -(r["coverage_days"] or 0), -r["quantity"], r["warehouse_code"]))
        want |= {(tenant, sku, region, i + 1, s["warehouse_code"], f["warehouse_code"]) for i, (s, f) in enumerate(zip(short, full))}
    found = {tuple(r)[:6] for r in forecast.transfer_candidates(frame).collect()}
    assert want and found == want


def test_coverage_quantiles_lie_at_their_ranks(frame, rows):
    for r in health.coverage_quantiles(frame).collect():
        own = sorted(o["coverage_days"] for o in rows if (o["tenant_id"], o["_region"]) == (r.tenant_id, r.region) and o["coverage_days"] is not None)
        assert r.positions == len(own)
        assert (r.p50, r.p90) == tuple(own[-(-len(own) * p // 100) - 1] for p in (50, 90))


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    """A small lake of two tenants after two runs."""
    root = str(tmp_path_factory.mktemp("lake"))
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    messages = {"a": [sap(tenant="a", sku="S1", country="Germany"), sap(tenant="a", sku="S2", country="germany", qty=0),
                      sap(tenant="a", sku="S3", country="Japan", region="asia")], "ab": [sap(tenant="ab", sku="S9", country="Germany")]}
    both = feed(spark, messages["a"], tenant="a").unionByName(feed(spark, messages["ab"], tenant="ab"))
    for run in (RUN, SECOND_RUN_TS):
        written = jobs.medallion_refresh(spark, both, specs, root, run)
    return root, written, both


def test_serving_reads_filter_exactly(spark, served):
    root = served[0]

    def skus(table, tenant="a", **filters):
        return sorted(r.product_sku for r in lake.filtered_gold(spark, root, tenant, table, filters).collect())

    assert skus("inventory_health") == ["S1", "S2", "S3"] and skus("inventory_health", "ab") == ["S9"]
    assert skus("inventory_health", _country="Germany") == ["S1"] and skus("inventory_health", _country="germany") == ["S2"]
    assert skus("inventory_health", _country="germany", quantity=0) == ["S2"] == skus("stock_risk")
    assert skus("regional_summary", _region="asia") == ["S3"] and skus("regional_summary", _region="Asia") == []
    with pytest.raises(ValueError):
        skus("inventory_health", no_such_column=1)


def test_scans_hold_each_run_of_one_tenant_and_source(spark, served):
    root, written, both = served
    assert {(w.tenant_id, w.layer): w.row_count for w in written}["a", "silver"] == 3
    silver = jobs.scan_layer(spark, root, "a", "silver", "Inventory")
    assert sorted((r.product_sku, r.month, r.day) for r in silver.collect()) == [(s, "05", d) for s in ("S1", "S2", "S3") for d in ("06", "07")]
    assert jobs.scan_layer(spark, root, "a", "bronze", "inventory", source="sap_erp").count() == 6
    assert jobs.scan_layer(spark, root, "a", "bronze", "inventory", source="wms_cloud").count() == 0
    with pytest.raises(ValueError):
        jobs.scan_layer(spark, root, "a", "silver", "inventory", source="sap_erp")
    assert scan_feed(both, "ab.sap.inventory").select(F.col("offset")).collect() == [(0,)]


def test_an_empty_region_is_a_scope_of_its_own(spark):

    made = spark.createDataFrame([("t", "P", "", "x", "HEALTHY"), ("t", "P", "eu", "", "HEALTHY"), ("t", "P", None, "x", "HEALTHY")],
                                 "tenant_id string, product_sku string, _region string, _country string, stock_status string")
    routed = questions.route_questions(spark.createDataFrame([(i, "t", s, "stock") for i, s in enumerate([None, "", "eu", "eu/", "/x"])],
                                                             "question_id long, tenant_id string, scope string, question string"))
    rows = questions.question_evidence(routed, questions.evidence_cells(made, made)).collect()
    assert sorted((r.question_id, r.evidence_rows) for r in rows) == [(0, 3), (1, 1), (2, 1), (3, 1), (4, 1)]
