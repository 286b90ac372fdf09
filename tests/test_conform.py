from functools import reduce

from pyspark.sql import functions as F

from larder.operators import conform, health, landing
from larder.plans import jobs
from larder.plans.inputs import inventory_conformer
from tests.helpers import feed, registry, sap, ts

RUN = ts("2026-05-06T00:00:00")


def _silver(spark, msgs, **reg):
    bronze = landing.land_inventory(feed(spark, msgs), RUN)
    specs = conform.load_object_specs(*registry(spark, **reg), "Inventory")
    return conform.silver_positions(spark, bronze, inventory_conformer(specs), RUN)


def test_newest_valid_version_wins(spark):
    msgs = [
        sap(qty=5, ext="2026-01-01T06:00:00"),
        sap(qty=7, ext="2026-01-02T06:00:00"),                 # newest valid
        sap(qty=None, ext="2026-01-03T06:00:00"),              # newer but invalid: never hides the valid one
        sap(qty=9, ext="not a time"),                          # unparseable time sorts last
        sap(qty=7, ext="2026-01-02T06:00:00"),                 # exact resend
        sap(sku="SKU2", qty=1, ext="2026-01-02T06:00:00"),
        sap(sku="SKU2", qty=3, ext="2026-01-02T06:00:00"),     # time tie: greater quantity wins
    ]
    rows = {r.product_sku: r for r in _silver(spark, msgs).collect()}
    assert rows["SKU1"].quantity == 7 and rows["SKU2"].quantity == 3
    assert rows["SKU1"]._silver_job == "silver_transform"


def test_available_fill_and_types(spark):
    msgs = [sap(available=None, qty=4, reserved=9), sap(sku="S2", available=None, reserved=None),
            sap(sku="S3", DLINL="2026-01-01 03:00:00Z")]
    rows = {r.product_sku: r for r in _silver(spark, msgs).collect()}
    assert rows["SKU1"].available_qty == -5
    assert rows["S2"].available_qty is None
    assert rows["S3"].last_counted.isoformat().startswith("2026-01-01T03:00")


def test_transform_applied_and_failure_gives_null(spark):
    tr = {("sap_erp", "LGORT"): "upper(trim(LGORT))", ("sap_erp", "DLINL"): "cast(DLINL as int)"}
    rows = _silver(spark, [sap(wh=" wh1 ")], transforms=tr).collect()
    assert rows[0].warehouse_code == "WH1" and rows[0].last_counted is None


def test_later_mapping_of_a_source_field_wins(spark):
    extra = [("sap_erp", "LABST", "quantity", "LABST * 2")]
    rows = _silver(spark, [sap(qty=4)], extra_mappings=extra).collect()
    assert rows[0].quantity == 8


def test_tenants_use_their_own_mappings(spark):
    bronze = landing.land_inventory(feed(spark, [sap(tenant="a", wh="x")], tenant="a")
                                    .unionByName(feed(spark, [sap(tenant="ab", wh="x")], tenant="ab")), RUN)
    bo, of, sm = registry(spark, tenants=("a", "ab"))
    from pyspark.sql import functions as F
    sm = sm.withColumn("transform", F.when((F.col("object_id") == 2) & (F.col("source_field") == "LGORT"),
                                           F.lit("upper(LGORT)")).otherwise(F.col("transform")))
    specs = conform.load_object_specs(bo, of, sm, "Inventory")
    rows = {r.tenant_id: r.warehouse_code for r in
            conform.silver_positions(spark, bronze, inventory_conformer(specs), RUN).collect()}
    assert rows == {"a": "x", "ab": "X"}


def test_defaults_fill_before_availability(spark):
    bronze = landing.land_inventory(feed(spark, [sap(reserved=None, available=None, qty=6)]), RUN)
    specs = conform.load_object_specs(*registry(spark), "Inventory")
    c = inventory_conformer(specs)
    typed = c.type_rows(c.map_rows(spark, bronze, keep=("tenant_id",)), keep=("tenant_id",))
    r = conform.fill_available(c.fill_defaults(typed)).first()
    assert (r.reserved_qty, r.available_qty) == (0, 6)


def test_tenants_keep_their_own_types(spark):
    bronze = landing.land_inventory(
        feed(spark, [sap(tenant="a", qty=4), sap(tenant="a", sku="S2", qty=5)], tenant="a")
        .unionByName(feed(spark, [sap(tenant="b", qty=6)], tenant="b")).unionByName(feed(spark, [sap(tenant="c")], tenant="c")), RUN)
    bo, of, sm = registry(spark, tenants=("a", "b", "c"))
    odd = (F.col("object_id") == 2) & (F.col("name") == "quantity")
    of = of.withColumn("data_type", F.when(odd, F.lit("float")).otherwise(F.col("data_type")))
    silver = conform.silver_positions(spark, bronze, inventory_conformer(conform.load_object_specs(bo, of, sm, "Inventory")), RUN)
    assert dict(silver.dtypes)["quantity"] == "int"
    assert sorted((r.tenant_id, r.quantity) for r in silver.collect()) == [("a", 4), ("a", 5), ("b", 6), ("c", 10)]


def test_transforms_may_say_from_but_hold_no_query(spark):
    ok = {("sap_erp", "LGORT"): "trim(both ' ' from LGORT)", ("sap_erp", "MATNR"): "concat(MATNR, ' from reflect')"}
    row = _silver(spark, [sap(wh=" x ")], transforms=ok).first()
    assert (row.warehouse_code, row.product_sku) == ("x", "SKU1 from reflect")
    bad = {("sap_erp", "DLINL"): "(select max(id) from range(9))", ("sap_erp", "EINME"): "reflect('java.lang.Math', 'abs', 1)"}
    row = _silver(spark, [sap()], transforms=bad).first()
    assert (row.last_counted, row.reserved_qty) == (None, None)


def test_refresh_of_many_tenants_leaves_the_session_alone(spark, scratch):
    tenants = tuple(f"t{i}" for i in range(12))
    specs = conform.load_object_specs(*registry(spark, tenants=tenants, transforms={("sap_erp", "DLINL"): "cast('x' as int)"}), "Inventory")
    messages = reduce(lambda a, b: a.unionByName(b), [feed(spark, [sap(tenant=t)], tenant=t) for t in tenants])
    before = spark.conf.get("spark.sql.ansi.enabled")
    written = jobs.medallion_refresh(spark, messages, specs, scratch, RUN)
    assert spark.conf.get("spark.sql.ansi.enabled") == before
    again = jobs.medallion_refresh(spark, messages, specs, scratch, ts("2026-05-07T00:00:00"))
    for run in (written, again):
        rows = {(w.tenant_id, w.layer): w.row_count for w in run}
        assert all(rows[t, layer] == 1 for t in tenants for layer in ("bronze", "silver", "inventory_health"))
    assert written[0].places == {("europe", "germany"): 1}
    assert jobs.read_gold(spark, scratch, "t3", "inventory_health").first().last_counted is None


def test_health_thresholds(spark):
    rows = [(q, cov) for q, cov in [(1, 7.0), (1, 7.1), (1, 14.0), (1, 14.1), (1, 89.9), (1, 90.0), (0, 0.0),
                                    (-3, -1.0)]]
    df = spark.createDataFrame(rows, "quantity int, coverage_days double")
    out = [r.stock_status for r in health.stock_status(df).collect()]
    assert out == ["CRITICAL", "LOW", "LOW", "HEALTHY", "HEALTHY", "OVERSTOCKED", "OUT_OF_STOCK", "CRITICAL"]
    flags = [r.risk_flag for r in health.stock_status(df).collect()]
    assert flags == [True, False, False, False, False, False, True, True]


def test_coverage_estimate_is_flat(spark):
    df = spark.createDataFrame([(45,), (0,), (-2,)], "quantity int")
    out = [(r.daily_demand_estimate, r.coverage_days) for r in health.coverage_estimate(df).collect()]
    assert out == [(1.5, 30.0), (0.0, 0.0), (0.0, 0.0)]


def test_rounding_half_up_and_half_even(spark):
    df = spark.createDataFrame([("a", "w", None, 1, 1, 2.25, "LOW")],
                               "tenant_id string, product_sku string, warehouse_code string, quantity int, "
                               "available_qty int, coverage_days double, stock_status string")
    r = health.report_projection(df.withColumnRenamed("warehouse_code", "_country")
                                 .withColumn("warehouse_code", df.product_sku)).first()
    assert r.coverage_days == 2.2


def test_tenants_with_their_own_unique_keys_share_a_frame(spark):
    bo, of, sm = registry(spark, tenants=("a", "b", "c"))
    keyed = F.when(F.col("object_id") == 2, F.col("name") == "product_sku").when(F.col("object_id") == 3, F.lit(False)).otherwise(F.col("is_unique_key"))
    specs = conform.load_object_specs(bo, of.withColumn("is_unique_key", keyed), sm, "Inventory")
    assert {t: len(s.unique_keys) for t, s in specs.items()} == {"a": 2, "b": 1, "c": 0}
    sent = [("W1", 1), ("W2", 2), ("W2", 3), ("W2", 3)]
    feeds = [feed(spark, [sap(tenant=t, wh=wh, qty=n, ext=f"2026-01-0{n}T00:00:00") for wh, n in sent], tenant=t) for t in "abc"]
    bronze = landing.land_inventory(reduce(lambda x, y: x.unionByName(y), feeds), RUN)
    rows = conform.silver_positions(spark, bronze, inventory_conformer(specs), RUN)
    found = sorted((r.tenant_id, r.warehouse_code, r.quantity) for r in rows.collect())
    assert found == [("a", "W1", 1), ("a", "W2", 3), ("b", "W2", 3), ("c", "W1", 1), ("c", "W2", 2), ("c", "W2", 3)]
    assert conform.OWN_KEY not in rows.columns
