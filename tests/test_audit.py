import random
from datetime import datetime, timedelta, timezone

from larder.operators import audit, health

VALID = "tenant_id string, product_sku string, warehouse_code string, _extracted_at string, timestamp timestamp"


def test_late_arrivals_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(400):
        ext = base + timedelta(minutes=rng.randrange(0, 600, 7))
        text = None if rng.random() < 0.05 else ext.strftime("%Y-%m-%dT%H:%M:%S")
        broker = ext + timedelta(minutes=rng.randrange(0, 900))
        rows.append((rng.choice(["a", "b"]), rng.choice(["P", "Q"]), rng.choice(["W1", "W2"]), text, broker))
    got = {r.tenant_id: (r.valid_rows, r.late_rows, r.max_delay_seconds)
           for r in audit.late_arrivals(spark.createDataFrame(rows, VALID)).collect()}
    want = {}
    for t in ("a", "b"):
        mine = [r for r in rows if r[0] == t]
        late = []
        for r in mine:
            if r[3] is None:
                continue
            e = datetime.fromisoformat(r[3]).replace(tzinfo=timezone.utc)
            if any(s[:3] == r[:3] and s[3] is not None
                   and datetime.fromisoformat(s[3]).replace(tzinfo=timezone.utc) > e and s[4] < r[4] for s in mine):
                late.append(int((r[4] - e).total_seconds() // 1))
        want[t] = (len(mine), len(late), max(late) if late else None)
    assert got == want


def test_late_arrivals_of_one_hot_hour(spark):
    # 100,000 versions of one position within an hour, arriving in reverse.
    rows = spark.range(100_000).selectExpr(
        "'t' tenant_id", "'P' product_sku", "'W' warehouse_code",
        "date_format(timestamp_micros(1767225600000000 + id * 30000), \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\") _extracted_at",
        "timestamp_micros(1767312000000000 - id * 1000000) timestamp")
    assert audit.late_arrivals(rows).first().late_rows == 99_999


def test_mapping_problems(spark):
    bo = spark.createDataFrame([(1, "t", "Inventory", None, True), (2, "t", "Old", None, False)],
                               "id long, tenant_id string, name string, description string, is_active boolean")
    of = spark.createDataFrame([
        (1, 1, "sku", "string", True, True, None, None), (2, 1, "wh", "string", True, True, None, None),
        (3, 1, "qty", "Integer", True, False, None, None), (4, 1, "note", "decimal", False, False, None, None),
        (5, 2, "x", "weird", False, False, None, None)],
        "id long, object_id long, name string, data_type string, is_required boolean, is_unique_key boolean, "
        "default_value string, description string")
    sm = spark.createDataFrame([
        (1, 1, "sap", "A", "sku", None), (2, 1, "sap", "A", "sku", "upper(A)"), (3, 1, "sap", "B", "qty", None),
        (4, 1, "sap", "C", "qty", None), (5, 1, "sap", "D", "ghost", None), (6, 2, "sap", "E", "x", None)],
        "id long, object_id long, source_system string, source_field string, target_field string, transform string")
    got = {(r.source_system, r.field, r.problem) for r in audit.mapping_problems(bo, of, sm).collect()}
    assert got == {("sap", "A", "duplicate_source_field"), ("sap", "qty", "duplicate_target"),
                   ("sap", "ghost", "undeclared_target"), (None, "note", "unknown_type"),
                   ("sap", "wh", "unmapped_key")}


def test_distinct_sketch_exact_for_small_groups(spark):
    rows = [("t", f"P{i % 97}", f"W{i}", " Europe", "DE") for i in range(500)]
    rows += [("t", f"P{i}", "W", None, None) for i in range(3)]
    df = spark.createDataFrame(rows, "tenant_id string, product_sku string, warehouse_code string, "
                                     "_region string, _country string")
    got = {(r.region, r.country): (r.distinct_skus_estimate, r.positions) for r in health.distinct_skus(df).collect()}
    assert got == {("europe", "de"): (97.0, 500), (None, None): (3.0, 3)}
