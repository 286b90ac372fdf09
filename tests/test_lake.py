from pathlib import Path

import pytest

from larder.operators import conform, landing
from larder.plans import jobs
from larder.sources import lake
from tests.helpers import feed, registry, sap, ts

RUN1, RUN2 = ts("2026-05-06T00:00:00"), ts("2026-05-07T06:00:00")


def _feed(spark):
    a = feed(spark, [sap(tenant="a", country="Germany"), sap(tenant="a", sku="S2", country=None),
                     sap(tenant="a", sku="S3", country="germany")], tenant="a")
    ab = feed(spark, [sap(tenant="ab", country="France", region="europe")], tenant="ab")
    return a.unionByName(ab)


def test_bronze_append_twice_and_null_partition(spark, scratch):
    f = _feed(spark)
    for run in (RUN1, RUN2):
        written = jobs.land_bronze(spark, f, scratch, run)
    assert {(w.tenant_id, w.row_count) for w in written} == {("a", 3), ("ab", 1)}
    a = jobs.read_bronze(spark, scratch, "a")
    assert a.count() == 6
    parts = {(r.region, r.country, r.year, r.month, r.day) for r in a.select(*lake.BRONZE_PARTITIONS).collect()}
    assert ("europe", "germany", "2026", "05", "06") in parts and ("europe", None, "2026", "05", "07") in parts
    assert jobs.read_bronze(spark, scratch, "ab").count() == 2


def test_landing_writes_the_rows_of_all_tenants_once(spark, scratch):
    jobs.land_bronze(spark, _feed(spark), scratch, RUN1)
    # Spark names the files of one write by one id.
    writes = {p.name.split("-", 2)[2].split(".")[0] for p in Path(scratch, "bronze").rglob("part-*.parquet")}
    assert len(writes) == 1 and not list(Path(scratch, "_staging").iterdir())


def test_landing_keeps_places_whose_names_folders_cannot_hold(spark, scratch):
    places = ["A/B: c=d", "100 %", "Côte d'Ivoire", "x*?[y]", None]
    f = feed(spark, [sap(tenant="a", sku=f"S{i}", country=c) for i, c in enumerate(places)], tenant="a")
    for run in (RUN1, RUN1):
        written = jobs.land_bronze(spark, f, scratch, run)
    expected = {c and c.lower() for c in places}
    assert written[0].places == {("europe", c): 1 for c in expected}
    found = [(r._country, r.country, r.day) for r in jobs.read_bronze(spark, scratch, "a").collect()]
    assert sorted(found, key=str) == sorted([(c, c and c.lower(), "06") for c in places] * 2, key=str)


def test_silver_same_date_rerun_replaces_whole_date(spark, scratch):
    f = _feed(spark)
    jobs.land_bronze(spark, f, scratch, RUN1)
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    jobs.refresh_silver(spark, scratch, specs, ["a"], RUN1)
    jobs.refresh_silver(spark, scratch, specs, ["a"], RUN2)
    # Rewrite the first date with fewer rows: a country folder the new rows miss must go too.
    bronze = jobs.read_bronze(spark, scratch, "a").select(*landing.BRONZE_COLUMNS)
    rows = conform.silver_positions(spark, bronze.where("MATNR = 'S2'"),
                                    jobs.inventory_conformer({"a": specs["a"]}), RUN1)
    lake.write_silver_snapshot(rows.select(*jobs.SILVER_COLUMNS), scratch, "a", "inventory", RUN1)
    silver = lake.read_layer(spark, scratch, "silver", "a", "inventory", jobs.silver_schema())
    by_day = {r.day: r["count"] for r in silver.groupBy("day").count().collect()}
    assert by_day == {"06": 1, "07": 3}


def test_gold_publish_replaces_and_reads_newest_snapshot(spark, scratch):
    f = _feed(spark)
    jobs.land_bronze(spark, f, scratch, RUN1)
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    jobs.refresh_silver(spark, scratch, specs, ["a", "ab"], RUN1)
    jobs.refresh_silver(spark, scratch, specs, ["a", "ab"], RUN2)
    first = jobs.publish_gold(spark, scratch, ["a", "ab"], RUN1)
    second = jobs.publish_gold(spark, scratch, ["a", "ab"], RUN2)
    counts = {(w.tenant_id, w.layer): w.row_count for w in second.written}
    assert counts[("a", "inventory_health")] == 3 and counts[("ab", "inventory_health")] == 1
    assert {(w.tenant_id, w.layer, w.row_count) for w in first.written} == set(
        (w.tenant_id, w.layer, w.row_count) for w in second.written)
    health = jobs.read_gold(spark, scratch, "a", "inventory_health")
    assert health.count() == 3 and {r.tenant_id for r in health.collect()} == {"a"}


def test_unknown_gold_table_and_missing_table(spark, scratch):

    with pytest.raises(ValueError):
        jobs.read_gold(spark, scratch, "a", "platinum")
    assert jobs.read_gold(spark, scratch, "nobody", "stock_risk").count() == 0


def test_an_empty_newest_snapshot_keeps_gold_from_going_back(spark, scratch):
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    jobs.medallion_refresh(spark, _feed(spark), specs, scratch, RUN1)
    nothing = lake.read_layer(spark, scratch, "silver", "a", "inventory", jobs.silver_schema()).limit(0)
    lake.write_silver_snapshot(nothing.select(*jobs.SILVER_COLUMNS), scratch, "a", "inventory", RUN2)
    assert {w.tenant_id for w in jobs.publish_gold(spark, scratch, ["a", "ab"], RUN2).written} == {"ab"}


def test_files_that_no_entry_names_are_not_seen(spark, scratch):
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    jobs.medallion_refresh(spark, _feed(spark), specs, scratch, RUN1)
    health = jobs.read_gold(spark, scratch, "a", "inventory_health")
    before = health.count()
    written = lake.write_gold(health, scratch, "a", "inventory_health")
    lake.write_silver_version(health.select(*jobs.SILVER_COLUMNS), scratch, "a", "inventory", RUN2)
    assert jobs.read_gold(spark, scratch, "a", "inventory_health").count() == before
    assert jobs.scan_layer(spark, scratch, "a", "silver", "inventory").count() == before
    assert spark.read.parquet(written).count() == before


def test_a_refresh_reads_new_bronze_rows_only_until_the_mapping_changes(spark, scratch):
    specs = conform.load_object_specs(*registry(spark, tenants=("a", "ab")), "Inventory")
    jobs.medallion_refresh(spark, _feed(spark), specs, scratch, RUN1)
    # Old files that can't be read any more show that the second run leaves them alone.
    for path in Path(scratch, "bronze").glob("tenants/a/*/inventory/**/*.parquet"):
        path.write_bytes(b"not a Parquet file")
        Path(path.parent, f".{path.name}.crc").unlink()
    later = feed(spark, [sap(tenant="a", country="Germany", qty=77, ext="2026-05-06T18:00:00"), sap(tenant="a", sku="S9", country="Italy")], tenant="a")
    written = jobs.medallion_refresh(spark, later, specs, scratch, RUN2)
    assert {(w.layer, w.row_count) for w in written} >= {("bronze", 2), ("silver", 4), ("inventory_health", 4)}
    found = {r.product_sku: r for r in jobs.read_gold(spark, scratch, "a", "inventory_health").collect()}
    assert found["SKU1"].quantity == 77 and set(found) == {"SKU1", "S2", "S3", "S9"}
    assert {r._silver_processed_at.isoformat() for r in found.values()} == {"2026-05-07T06:00:00"}
    changed = conform.load_object_specs(*registry(spark, tenants=("a", "ab"), transforms={("sap_erp", "LGORT"): "lower(LGORT)"}), "Inventory")
    with pytest.raises(Exception, match="not a Parquet file|FAILED_READ_FILE|CANNOT_READ_FILE"):
        jobs.refresh_silver(spark, scratch, changed, ["a"], RUN2)


def test_merged_snapshots_equal_a_rebuild(spark, scratch):
    specs = conform.load_object_specs(*registry(spark, tenants=("a",)), "Inventory")
    messages = [sap(tenant="a", sku=f"S{i % 5}", qty=i, ext=f"2026-05-0{1 + i * 7 % 5}T00:00:00") for i in range(40)]
    for day, part in enumerate((messages[:15], messages[10:20], [], messages[20:]), 1):
        if part:
            jobs.land_bronze(spark, feed(spark, part, tenant="a"), scratch, ts(f"2026-05-1{day}T00:00:00"))
        jobs.refresh_silver(spark, scratch, specs, ["a"], ts(f"2026-05-1{day}T00:00:00"))
    merged = lake.read_layer(spark, scratch, "silver", "a", "inventory", jobs.silver_schema(), date="2026-05-14")
    bronze = jobs.read_bronze(spark, scratch, "a").select(*landing.BRONZE_COLUMNS)
    whole = conform.silver_positions(spark, bronze, jobs.inventory_conformer(specs), ts("2026-05-14T00:00:00")).select(*jobs.SILVER_COLUMNS)
    assert merged.count() == 5 and merged.select(*jobs.SILVER_COLUMNS).exceptAll(whole).count() == 0
