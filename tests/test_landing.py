from pyspark.sql import functions as F

from larder.operators import landing
from tests.helpers import feed, sap, ts

RUN = ts("2026-05-06T00:00:00")


def test_decode_types_and_rejects(spark):
    # Made-up messages, including deliberately broken payloads.
    msgs = [
        sap(),
        sap(qty="12"),                      # quoted number in an integer field
        sap(qty=12.7),                      # decimal in an integer field
        '{"MATNR":"SKU1","LGO',             # truncated JSON
        "[1, 2]",                           # not an object
        sap(wh=None),                       # null key field
        sap(tenant="other"),                # payload names another tenant
        sap(extra_field="x" * 5000),        # unknown key with long text
    ]
    f = feed(spark, msgs)
    decoded = {r.offset: r for r in landing.decode_inventory(f).collect()}
    assert decoded[0].LABST == 10 and decoded[1].LABST is None and decoded[2].LABST is None
    assert decoded[1].MATNR == "SKU1"
    assert decoded[3]._is_object is False and decoded[4]._is_object is False
    assert all(decoded[i].item is None for i in decoded)
    reasons = {r.offset: r.reason for r in landing.landing_rejects(f).collect()}
    assert reasons == {3: "invalid_json", 4: "invalid_json", 5: "missing_key", 6: "tenant_mismatch"}
    landed = landing.land_inventory(f, RUN)
    assert sorted(r.offset for r in landed.collect()) == [0, 1, 2, 7]
    assert landed.count() + len(reasons) == f.count()
    assert {r._landed_at for r in landed.select("_landed_at").collect()} == {RUN.replace(tzinfo=None)}


def test_wms_fields_only_for_wms_topics(spark):
    msg = '{"item":"P-1","site":"es01","on_hand":"5","allocated":"1","free":"4","counted":"2026-01-01 03:00:00Z",' \
          '"_tenant_id":"acme","_region":"europe","_country":"spain","_extracted_at":"2026-01-01T06:00:00"}'
    f = feed(spark, [msg], source="wms")
    r = landing.land_inventory(f, RUN).first()
    assert (r.source_system, r.item, r.site, r.on_hand, r.MATNR) == ("wms_cloud", "P-1", "es01", "5", None)


def test_replay_and_isolation_audits(spark):
    a = sap()
    f = feed(spark, [a, a, sap(qty=3), sap(tenant="ghost"), sap(tenant=None)])
    r = landing.replay_audit(f).first()
    assert (r.messages, r.distinct_payloads, r.resent) == (5, 4, 1)
    pairs = {(x.topic_tenant, x.payload_tenant): x.n for x in landing.tenant_isolation_audit(f).collect()}
    assert pairs == {("acme", "ghost"): 1, ("acme", None): 1}


def test_key_filter_keeps_empty_strings(spark):
    f = feed(spark, [sap(sku=""), sap(sku=None)])
    kept = landing.key_filter(landing.decode_inventory(f)).select("offset", "sku").collect()
    assert [(r.offset, r.sku) for r in kept] == [(0, "")]


def test_topic_helpers(spark):
    df = spark.createDataFrame([("ab.sap.inventory",), ("a.wms.inventory",), ("a.sap.warehouse",)], "topic string")
    out = df.select(landing.topic_tenant().alias("t"), landing.topic_source().alias("s")).collect()
    assert [(r.t, r.s) for r in out] == [("ab", "sap_erp"), ("a", "wms_cloud"), ("a", None)]
    assert df.where(F.col("topic").startswith("a.")).count() == 2


def test_text_after_the_object_is_not_json(spark):
    good = sap()
    # Made-up payloads: the object is followed by something, or holds another object.
    texts = [good, good + " junk", good + good, good + "," + good, good + " \n", good + "}", sap(note={"a": "{"})]
    reasons = {r.offset: r.reason for r in landing.landing_rejects(feed(spark, texts)).collect()}
    assert reasons == {1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 5: "invalid_json"}
