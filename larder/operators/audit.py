"""Data-quality reports over the feed and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.parse import KNOWN_TYPES, text_to_timestamp
from larder.operators.landing import nothing_follows, topic_source, topic_tenant

_HOUR_US = 3_600_000_000


POSITION = ("tenant_id", "product_sku", "warehouse_code")


def arrivals(valid: DataFrame, keys: tuple[str, ...] = POSITION) -> DataFrame:
    """Key, extraction time ``_ext`` and broker time ``_ts`` of valid rows, times in microseconds."""
    return valid.select(*keys, F.unix_micros(text_to_timestamp(F.col("_extracted_at"))).alias("_ext"),
                        F.unix_micros(F.col("timestamp")).alias("_ts"))


def late_arrivals(valid: DataFrame, keys: tuple[str, ...] = POSITION) -> DataFrame:
    """``overtaken_arrivals`` among valid rows."""
    return overtaken_arrivals(arrivals(valid, keys), keys)


def overtaken_arrivals(rows: DataFrame, keys: tuple[str, ...] = POSITION) -> DataFrame:
    """Per tenant: rows of ``arrivals``, those that arrived after a newer version, and the worst delay.

    A row is late when another row of its key has a later extraction time and
    an earlier broker time.  Rows are first reduced to the earliest broker time
    of each extraction time.  Going back from the newest one, a running minimum
    then gives the earliest arrival of anything newer, within each hour and
    across hours.  No window holds more than the distinct times of one key-hour.
    """
    k = list(keys)
    timed = rows.where(F.col("_ext").isNotNull())
    times = (timed.groupBy(*k, "_ext").agg(F.min("_ts").alias("_first"))
             .withColumn("_hour", F.floor(F.col("_ext") / F.lit(_HOUR_US))))
    newer = (Window.unboundedPreceding, -1)
    hours = times.groupBy(*k, "_hour").agg(F.min("_first").alias("_least")).select(*k, "_hour", F.min("_least").over(
        Window.partitionBy(*k).orderBy(F.col("_hour").desc()).rowsBetween(*newer)).alias("_later"))
    inside = F.min("_first").over(Window.partitionBy(*k, "_hour").orderBy(F.col("_ext").desc()).rowsBetween(*newer))
    overtaken = (times.withColumn("_inside", inside).join(hours, [*k, "_hour"])
                 .select(*k, "_ext", F.least("_inside", "_later").alias("_newer")))
    late = F.col("_newer") < F.col("_ts")
    found = timed.select(*k, "_ext", "_ts").join(overtaken, [*k, "_ext"]).where(late).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor((F.col("_ts") - F.col("_ext")) / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"))
    counts = rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("valid_rows"))
    return counts.join(found, "tenant_id", "left").select(
        "tenant_id", "valid_rows", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), "max_delay_seconds")


def field_profile(feed: DataFrame, business_objects: DataFrame, source_mappings: DataFrame,
                  object_name: str = "Inventory") -> DataFrame:
    """Per tenant, source and field name: how often messages hold it, with which kinds of value, and whether it is mapped.

    Every message that is a JSON object counts, whether or not it can be landed.
    Of a name that a message repeats, the last value counts.
    """
    text = F.col("value").cast("string")
    sent = (feed.select(topic_tenant().alias("tenant_id"), topic_source().alias("source_system"), "timestamp",
                        F.when(nothing_follows(text), F.map_entries(F.from_json(text, "map<string,variant>"))).alias("sent"))
            .withColumn("names", F.transform("sent", lambda e: e["key"])))
    last = F.filter("sent", lambda e, i: ~F.array_contains(F.slice("names", i + 2, F.size("names")), e["key"]))
    once = F.when(F.size(F.array_distinct("names")) == F.size("names"), F.col("sent")).otherwise(last)
    fields = (sent.select("tenant_id", "source_system", "timestamp", F.explode(once).alias("f"))
              .select("tenant_id", "source_system", F.col("f.key").alias("field"), "timestamp",
                      F.coalesce(F.schema_of_variant("f.value"), F.lit("VOID")).alias("kind")))
    counts = fields.groupBy("tenant_id", "source_system", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("kind") == "VOID").alias("null_values"),
        F.count_if(F.col("kind") == "STRING").alias("text_values"),
        F.count_if(F.col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")).alias("number_values"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    active = (business_objects.where((F.col("name") == object_name) & F.col("is_active"))
              .groupBy("tenant_id").agg(F.max("id").alias("object_id")))
    mapped = source_mappings.join(active, "object_id").select(
        "tenant_id", "source_system", F.col("source_field").alias("field"), F.lit(True).alias("mapped")).distinct()
    return counts.join(mapped, ["tenant_id", "source_system", "field"], "left").withColumn(
        "mapped", F.coalesce("mapped", F.lit(False)))


def mapping_problems(business_objects: DataFrame, object_fields: DataFrame, source_mappings: DataFrame) -> DataFrame:
    """Registry problems that make a mapping ambiguous or incomplete, one row each."""
    objs = business_objects.where(F.col("is_active")).select(
        F.col("id").alias("object_id"), "tenant_id", F.col("name").alias("object_name"))
    maps = source_mappings.join(objs, "object_id")
    fields = object_fields.join(objs, "object_id")
    base = ["tenant_id", "object_name", "object_id"]

    dup_source = (maps.groupBy(*base, "source_system", "source_field").count().where(F.col("count") > 1)
                  .select(*base, "source_system", F.col("source_field").alias("field"),
                          F.lit("duplicate_source_field").alias("problem")))
    dup_target = (maps.groupBy(*base, "source_system", "target_field")
                  .agg(F.count_distinct("source_field").alias("n")).where(F.col("n") > 1)
                  .select(*base, "source_system", F.col("target_field").alias("field"),
                          F.lit("duplicate_target").alias("problem")))
    declared = fields.select("object_id", F.col("name").alias("target_field"))
    undeclared = (maps.join(declared, ["object_id", "target_field"], "left_anti")
                  .select(*base, "source_system", F.col("target_field").alias("field"),
                          F.lit("undeclared_target").alias("problem")))
    unknown = (fields.where(~F.lower(F.col("data_type")).isin(*KNOWN_TYPES) | F.col("data_type").isNull())
               .select(*base, F.lit(None).cast("string").alias("source_system"), F.col("name").alias("field"),
                       F.lit("unknown_type").alias("problem")))
    systems = maps.select("object_id", "source_system").distinct()
    keys = fields.where(F.col("is_unique_key")).select(*base, F.col("name").alias("field"))
    reached = maps.select("object_id", "source_system", F.col("target_field").alias("field")).distinct()
    unmapped = (keys.join(systems, "object_id").join(reached, ["object_id", "source_system", "field"], "left_anti")
                .select(*base, "source_system", "field", F.lit("unmapped_key").alias("problem")))
    out = dup_source.unionByName(dup_target).unionByName(undeclared).unionByName(unknown).unionByName(unmapped)
    return out.drop("object_id").distinct()
