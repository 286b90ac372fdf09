"""Builders of small made-up broker messages and registry rows for tests."""

import json
from datetime import datetime, timezone

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def sap(tenant="acme", sku="SKU1", wh="WH1", qty=10, reserved=1, available=9, ext="2026-01-01T06:00:00",
        region="europe", country="germany", **extra):
    body = {"MATNR": sku, "LGORT": wh, "LABST": qty, "EINME": reserved, "LBKUM": available,
            "DLINL": "2026-01-01T05:00:00", "_source_system": "sap_erp", "_tenant_id": tenant,
            "_region": region, "_country": country, "_extracted_at": ext, "_batch_id": "B1"}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def feed(spark, messages, tenant="acme", source="sap"):
    """(value text, broker time) pairs as messages of one topic, offsets in order."""
    rows = []
    for i, item in enumerate(messages):
        value, broker = item if isinstance(item, tuple) else (item, "2026-01-02T00:00:00")
        topic = value[1] if isinstance(value, tuple) else f"{tenant}.{source}.inventory"
        text = value[0] if isinstance(value, tuple) else value
        rows.append((None, text.encode() if text is not None else None, topic, 0, i, ts(broker), 0))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def registry(spark, tenants=("acme",), transforms=None, extra_mappings=()):
    """Inventory objects, fields and sap/wms mappings for the given tenants."""
    objs, fields, maps = [], [], []
    fid = mid = 1
    decl = [("product_sku", "string", True, True, None), ("warehouse_code", "string", True, True, None),
            ("quantity", "integer", True, False, None), ("reserved_qty", "integer", False, False, "0"),
            ("available_qty", "integer", False, False, None), ("last_counted", "timestamp", False, False, None)]
    sap_map = [("MATNR", "product_sku"), ("LGORT", "warehouse_code"), ("LABST", "quantity"),
               ("EINME", "reserved_qty"), ("LBKUM", "available_qty"), ("DLINL", "last_counted")]
    wms_map = [("item", "product_sku"), ("site", "warehouse_code"), ("on_hand", "quantity"),
               ("allocated", "reserved_qty"), ("free", "available_qty"), ("counted", "last_counted")]
    for oid, t in enumerate(tenants, start=1):
        objs.append((oid, t, "Inventory", None, True))
        for name, dtype, req, uniq, default in decl:
            fields.append((fid, oid, name, dtype, req, uniq, default, None))
            fid += 1
        for system, pairs in (("sap_erp", sap_map), ("wms_cloud", wms_map)):
            for src, tgt in pairs:
                tr = (transforms or {}).get((system, src))
                maps.append((mid, oid, system, src, tgt, tr))
                mid += 1
        for system, src, tgt, tr in extra_mappings:
            maps.append((mid, oid, system, src, tgt, tr))
            mid += 1
    bo = spark.createDataFrame(objs, "id long, tenant_id string, name string, description string, is_active boolean")
    of = spark.createDataFrame(fields, "id long, object_id long, name string, data_type string, is_required boolean, "
                                       "is_unique_key boolean, default_value string, description string")
    sm = spark.createDataFrame(maps, "id long, object_id long, source_system string, source_field string, "
                                     "target_field string, transform string")
    return bo, of, sm
