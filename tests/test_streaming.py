import random
from pathlib import Path

import pytest

from larder.operators import conform, health, landing
from larder.plans.inputs import inventory_conformer
from larder.sources import lake
from larder.sources.journal import Journal
from larder.streaming import ledger
from larder.streaming.incremental import IncrementalLanding, SnapshotMaintainer, feed_stream, run_available
from tests.helpers import FEED_SCHEMA, feed, registry, sap, ts

RUN = ts("2026-05-06T00:00:00")


def _messages():
    msgs = []
    for i in range(40):
        msgs.append(sap(sku=f"S{i % 7}", wh=f"W{i % 3}", qty=i * 3 % 17, ext=f"2026-01-{1 + i % 9:02d}T06:00:00"))
    msgs += [msgs[5], msgs[6], sap(sku="S1", qty=None, ext="2026-02-01T06:00:00")]
    return msgs


def _write_batches(spark, df, folder, n):
    rows = df.collect()
    random.Random(7).shuffle(rows)
    for i in range(n):
        part = rows[i::n]
        spark.createDataFrame(part, FEED_SCHEMA).write.parquet(f"{folder}/part-{i}")


def test_streamed_snapshot_equals_batch_for_any_order(spark, scratch):
    f = feed(spark, _messages())
    _write_batches(spark, f, f"{scratch}/in", 4)
    specs = conform.load_object_specs(*registry(spark), "Inventory")
    c = inventory_conformer(specs)
    stream = feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, max_files=1)
    m = SnapshotMaintainer(f"{scratch}/state", c)
    run_available(stream.transform(lambda s: landing.land_inventory(s, RUN)), m, f"{scratch}/ck")
    batch = conform.silver_positions(spark, landing.land_inventory(f, RUN), c, RUN)
    cols = ["tenant_id", "product_sku", "warehouse_code", "quantity", "reserved_qty", "available_qty", "_extracted_at",
            "last_counted", "_batch_id", "_silver_job", "_object_name"]
    assert sorted(m.current(spark).select(*cols).collect()) == sorted(batch.select(*cols).collect())
    want = sorted(health.status_counts(health.inventory_health(batch)).collect())
    assert sorted(m.current(spark, "status_counts").select("tenant_id", "stock_status", "n").collect()) == want
    s_cols = ["tenant_id", "_region", "_country", "product_sku", "total_quantity", "warehouse_count"]
    want_s = health.regional_summary(health.inventory_health(batch), RUN).select(*s_cols)
    assert sorted(m.current(spark, "regional_summary").select(*s_cols).collect()) == sorted(want_s.collect())


def test_incremental_landing_resumes_without_duplicates(spark, scratch):
    f = feed(spark, _messages())
    _write_batches(spark, f, f"{scratch}/in", 3)
    stream = feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, max_files=1)
    handler = IncrementalLanding(f"{scratch}/lake")
    run_available(stream, handler, f"{scratch}/ck")
    # A restart with nothing new, then a replayed batch id, land nothing twice.
    run_available(feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA), handler, f"{scratch}/ck")
    handler(landing_batch := f.limit(5), 0)
    from larder.plans import jobs
    got = jobs.read_bronze(spark, f"{scratch}/lake", "acme")
    assert got.count() == landing.land_inventory(f, RUN).count()
    assert got.select("offset").distinct().count() == got.count()
    assert landing_batch.count() == 5


def test_half_written_and_restarted_landings_land_once(spark, scratch):
    from larder.plans import jobs
    f = feed(spark, _messages())
    # Part of the first batch is there already, as after a stop in the middle of its commit.
    jobs.land_bronze(spark, f.where("offset < 11"), f"{scratch}/lake", RUN)
    _write_batches(spark, f, f"{scratch}/in", 2)
    for checkpoint in ("one", "two"):
        run_available(feed_stream(spark, f"{scratch}/in/*", FEED_SCHEMA, max_files=1), IncrementalLanding(f"{scratch}/lake"),
                      f"{scratch}/{checkpoint}")
    offsets = sorted(r.offset for r in jobs.read_bronze(spark, f"{scratch}/lake", "acme").collect())
    assert offsets == sorted(r.offset for r in landing.land_inventory(f, RUN).collect())


def test_a_batch_rewrites_only_the_buckets_of_its_products(spark, scratch):
    c = inventory_conformer(conform.load_object_specs(*registry(spark), "Inventory"))
    m = SnapshotMaintainer(f"{scratch}/state", c, buckets=16)

    def batch(messages, number):
        m(landing.land_inventory(feed(spark, messages), RUN), number)
        state = Journal(spark, f"{scratch}/state").last()
        return state["buckets"], {r._region: r._gold_processed_at for r in m.current(spark, "regional_summary").collect()}

    first, times = batch([sap(sku=f"S{i}", region=f"r{i}") for i in range(12)], 0)
    second, later = batch([sap(sku="S3", region="r3", qty=99, ext="2026-03-01T00:00:00")], 1)
    changed = {b for b in second if second[b] != first[b]}
    assert len(first) > 4 and len(changed) == 1
    assert {r for r in times if times[r] != later[r]} == {"r3"}
    # Replays and older versions change nothing, and a new handler goes on from the state it finds.
    m = SnapshotMaintainer(f"{scratch}/state", c, buckets=5)
    _, again = batch([sap(sku="S3", region="r9", qty=1, ext="2025-03-01T00:00:00"), sap(sku="S5", region="r5")], 0)
    assert again == later and m.current(spark).count() == 12
    assert {r.product_sku: r.quantity for r in m.current(spark).collect()}["S3"] == 99


def test_replaced_buckets_go_after_one_more_batch(spark, scratch):
    c = inventory_conformer(conform.load_object_specs(*registry(spark), "Inventory"))
    m = SnapshotMaintainer(f"{scratch}/state", c)
    for i in range(4):
        m(landing.land_inventory(feed(spark, [sap(qty=i, ext=f"2026-03-0{i + 1}T00:00:00")]), RUN), i)
    kept = [p for p in Path(scratch, "state", "positions").glob("v=*/bucket=*")]
    assert len(kept) == 2 and m.current(spark).first().quantity == 3


def test_a_stream_without_valid_rows_gives_empty_tables(spark, scratch):
    c = inventory_conformer(conform.load_object_specs(*registry(spark), "Inventory"))
    m = SnapshotMaintainer(f"{scratch}/state", c)
    m(landing.land_inventory(feed(spark, [sap(qty=None)]), RUN), 0)
    assert all(m.current(spark, what).count() == 0 for what in ("positions", "status_counts", "regional_summary"))


def test_intervals_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(ledger, "BLOCK", 10)
    offsets = [*range(5, 31), 33, 35, 36, 59, 60, 61]
    frame = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets + offsets[:4] if p == 0 or o > 40], "topic string, partition int, offset long")
    found = ledger.intervals_of(frame)
    assert found == {"t/0": [[5, 30], [33, 33], [35, 36], [59, 61]], "t/1": [[59, 61]]}
    assert ledger.merged(found, {"t/0": [[31, 32], [70, 71]]})["t/0"] == [[5, 33], [35, 36], [59, 61], [70, 71]]
    known = sorted(ledger.common(found, {"t/0": [[0, 6], [20, 34]], "u/0": [[1, 2]]}))
    assert known == [("t/0", 5, 6), ("t/0", 20, 30), ("t/0", 33, 33)]
    left = sorted(r.offset for r in ledger.without(frame.where("partition = 0"), known).distinct().collect())
    assert left == [*range(7, 20), 35, 36, 59, 60, 61]


def test_a_stopped_landing_goes_on_without_reading_old_rows(spark, scratch, monkeypatch):
    handler = IncrementalLanding(f"{scratch}/lake")
    first, second = (feed(spark, [sap(tenant=t, sku=f"S{i}") for i in range(6)], tenant=t) for t in ("a", "b"))
    handler(first.where("offset < 3"), 0)
    for path in Path(scratch, "lake", "bronze").glob("tenants/a/**/*.parquet"):
        path.write_bytes(b"not a Parquet file")
        Path(path.parent, f".{path.name}.crc").unlink()
    append = lake.append_bronze

    def stopped(rows, root, tenant, *rest):
        append(rows, root, tenant, *rest)
        if tenant == "b":
            raise RuntimeError("stopped")

    both = second.unionByName(first.where("offset < 3"))
    monkeypatch.setattr(lake, "append_bronze", stopped)
    with pytest.raises(RuntimeError):
        handler(both, 1)
    monkeypatch.setattr(lake, "append_bronze", append)
    handler(second, 1)
    schema = landing.land_inventory(second, RUN).schema
    assert lake.read_layer(spark, f"{scratch}/lake", "bronze", "b", "inventory", schema, source="sap_erp").count() == 6
