"""Bronze landing: decode broker messages into source-named rows.

A message is landed when its payload is a JSON object that carries both key
fields of its source and names the tenant of the topic it arrived on.  Every
other message is a reject with the first failing reason.  Resent copies are
separate messages and are landed again; Silver's latest-per-key step absorbs
them.

The payload is parsed once with a typed schema.  Only rows the parser flags
(broken JSON or a value of the wrong JSON type) are looked at a second time, to
tell a non-object payload from a bad field value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload fields of each inventory source, in the order they are sent.
SOURCE_FIELDS = {
    "sap_erp": ("MATNR", "LGORT", "LABST", "EINME", "LBKUM", "DLINL"),
    "wms_cloud": ("item", "site", "on_hand", "allocated", "free", "counted"),
}
# The two fields naming a stock position (sku, warehouse) in each source.
SOURCE_KEYS = {"sap_erp": ("MATNR", "LGORT"), "wms_cloud": ("item", "site")}
# Topic suffix of each inventory source.
TOPIC_SUFFIXES = {"sap_erp": ".sap.inventory", "wms_cloud": ".wms.inventory"}
# JSON integer fields; any other JSON value in them lands as null.
INTEGER_FIELDS = ("LABST", "EINME", "LBKUM")
# Provenance fields every producer adds to the payload.
META_FIELDS = ("_source_system", "_tenant_id", "_region", "_country", "_extracted_at", "_batch_id")

PAYLOAD_FIELDS = SOURCE_FIELDS["sap_erp"] + SOURCE_FIELDS["wms_cloud"]
_CORRUPT = "_unparsed"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f in INTEGER_FIELDS else T.StringType()) for f in PAYLOAD_FIELDS]
    + [T.StructField(f, T.StringType()) for f in META_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

BRONZE_COLUMNS = (
    ("tenant_id", "source_system", "topic", "partition", "offset")
    + PAYLOAD_FIELDS + META_FIELDS + ("_landed_at", "_job_name")
)


def topic_tenant(topic: Column | None = None) -> Column:
    """Tenant id of a topic: its first dot-separated segment."""
    return F.substring_index(topic if topic is not None else F.col("topic"), ".", 1)


def topic_source(topic: Column | None = None) -> Column:
    """Source system of an inventory topic, null for any other topic."""
    t = topic if topic is not None else F.col("topic")
    out = None
    for source, suffix in TOPIC_SUFFIXES.items():
        out = (F.when(t.endswith(suffix), F.lit(source)) if out is None
               else out.when(t.endswith(suffix), F.lit(source)))
    return out


def parse_json_objects(df: DataFrame, value: str, schema: T.StructType, corrupt: str,
                       keep: list[Column | str]) -> DataFrame:
    """``keep`` columns plus the parsed payload ``_p`` and an ``_is_object`` flag.

    ``schema`` must hold a string field ``corrupt``.  The parser fills it for
    broken payloads and for well-formed ones with a badly typed field; only
    those rows are checked again with ``json_object_keys``.  The parser stops
    at the end of the first object, so what follows is checked apart.

    The parse is produced by a one-element ``explode``: a filter on the
    payload cannot be pushed below the generator, so later predicates on the
    decoded fields never re-run the parser.
    """
    text = F.col(value).cast("string")
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": corrupt})
    out = df.withColumn("_whole", nothing_follows(text)).select(
        *keep, F.col(value).alias("_raw"), "_whole", F.explode(F.array(parsed)).alias("_p"))
    is_object = (
        F.when(F.col("_p").isNull(), F.lit(False))
        .when(F.col("_p")[corrupt].isNull(), F.lit(True))
        .otherwise(F.json_object_keys(F.col("_raw").cast("string")).isNotNull())
    )
    return out.withColumn("_is_object", is_object & F.col("_whole")).drop("_raw", "_whole")


def nothing_follows(text: Column) -> Column:
    """Whether a text that begins with a JSON object ends with it.

    If its first closing brace is its last character, nothing follows;
    otherwise the text must be the only element of an array around it.
    """
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    alone = trimmed.endswith("}") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    first = F.instr(text, "}")
    # Most texts have nothing to trim, and trimming costs more than comparing.
    return (F.when((first == F.length(text)) | (first == F.length(trimmed)), F.lit(True))
            .otherwise(F.coalesce(alone, F.lit(False))))


def decode_inventory(feed: DataFrame) -> DataFrame:
    """One row per message with its payload in source-named columns.

    Only the fields of the topic's source are filled.  Adds ``tenant_id``,
    ``source_system`` and ``_is_object``; keeps the broker columns.  Tenant and
    source are worked out before the parse, so that what reads them later reads
    a column instead of taking the topic apart again.
    """
    src = F.col("source_system")
    payload = []
    for source, fields in SOURCE_FIELDS.items():
        for f in fields:
            payload.append(F.when(src == source, F.col("_p")[f]).alias(f))
    parsed = parse_json_objects(
        feed.withColumns({"tenant_id": topic_tenant(), "source_system": topic_source()}), "value", PAYLOAD_SCHEMA, _CORRUPT,
        ["key", "value", "topic", "partition", "offset", "timestamp", "tenant_id", "source_system"])
    return parsed.select(
        "tenant_id", "source_system", "key", "value", "topic", "partition", "offset", "timestamp",
        "_is_object", *payload, *[F.col("_p")[f].alias(f) for f in META_FIELDS],
    )


def position_key(which: int) -> Column:
    """Decoded sku (``which=0``) or warehouse (``which=1``) of a message, by source."""
    out = None
    for source, keys in SOURCE_KEYS.items():
        cond = F.col("source_system") == source
        out = F.when(cond, F.col(keys[which])) if out is None else out.when(cond, F.col(keys[which]))
    return out


def reject_reason() -> Column:
    """First reason a decoded message is not landed, null when it is landed."""
    return (
        F.when(~F.col("_is_object"), F.lit("invalid_json"))
        .when(position_key(0).isNull() | position_key(1).isNull(), F.lit("missing_key"))
        .when(~F.col("_tenant_id").eqNullSafe(F.col("tenant_id")), F.lit("tenant_mismatch"))
    )


def key_filter(decoded: DataFrame) -> DataFrame:
    """Decoded messages carrying both position key fields (empty text counts)."""
    return (decoded.where(F.col("_is_object"))
            .withColumn("sku", position_key(0)).withColumn("warehouse", position_key(1))
            .where(F.col("sku").isNotNull() & F.col("warehouse").isNotNull()))


def stamp_lineage(df: DataFrame, columns: dict[str, object]) -> DataFrame:
    """Add run-constant lineage columns (landing time, job name, ...)."""
    return df.withColumns({name: F.lit(v) for name, v in columns.items()})


def land_inventory(feed: DataFrame, run_ts: datetime, job_name: str = "bronze_landing") -> DataFrame:
    """Bronze rows: valid messages of every tenant, stamped with the run."""
    decoded = decode_inventory(feed)
    landed = decoded.where(reject_reason().isNull())
    landed = stamp_lineage(landed, {"_landed_at": run_ts, "_job_name": job_name})
    return landed.select(*BRONZE_COLUMNS)


def landing_rejects(feed: DataFrame) -> DataFrame:
    """Messages landing drops, with the first failing reason and the raw bytes."""
    decoded = decode_inventory(feed)
    return (decoded.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("tenant_id", "topic", "partition", "offset", "reason", "value"))


def tenant_isolation_audit(feed: DataFrame) -> DataFrame:
    """Messages whose payload tenant differs from their topic's tenant, by pair.

    Null payload tenants count as differing.  Such messages are never landed.
    """
    decoded = decode_inventory(feed).where(F.col("_is_object"))
    return (decoded.where(~F.col("_tenant_id").eqNullSafe(F.col("tenant_id")))
            .groupBy(F.col("tenant_id").alias("topic_tenant"), F.col("_tenant_id").alias("payload_tenant"))
            .agg(F.count(F.lit(1)).alias("n")))


def replay_audit(feed: DataFrame) -> DataFrame:
    """Per topic: messages, distinct payload bytes and resends (their difference).

    Payloads compare byte for byte; a null payload counts as one value.
    """
    per_payload = feed.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"))
    return (per_payload.groupBy("topic")
            .agg(F.sum("copies").cast("long").alias("messages"),
                 F.count(F.lit(1)).cast("long").alias("distinct_payloads"))
            .withColumn("resent", F.col("messages") - F.col("distinct_payloads")))
