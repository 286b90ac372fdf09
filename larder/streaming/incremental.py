"""Incremental landing and an incrementally maintained Silver snapshot.

Both run as Structured Streaming queries with a checkpoint, usually with
``trigger(availableNow=True)`` so each scheduled run processes what has
arrived and stops.

* Landing appends each micro-batch to the tenants' Bronze roots, without the
  messages that are there already.  A ledger of offsets knows them, so each
  lands once, whether a batch is replayed after it was half written or a new
  checkpoint starts over on an existing lake.
* The snapshot lies in buckets.  A batch's valid rows are merged into the
  buckets of their products by the same newest-version rule as batch Silver,
  and the reports of those buckets are made again.  No watermark is used, so a
  late older version is simply outranked and a late key is still added.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import conform, health, landing
from larder.sources import lake
from larder.sources.journal import Journal
from larder.streaming import ledger

SILVER_JOB = "silver_transform"


class IncrementalLanding:
    """``foreachBatch`` handler appending each micro-batch to Bronze, once per message.

    A ledger says which offsets have landed.  Before a batch writes, it notes the
    run time it will stamp its rows with; if it is stopped half-way, the next
    batch reads back the rows of that one run.  Runs of batch jobs on the same
    lake are read once, too.  All other Bronze rows are left alone.
    """

    def __init__(self, root: str, obj: str = "inventory", job_name: str = "bronze_landing", parallel: int = 16):
        self.root, self.obj, self.job_name, self.parallel = root, obj, job_name, parallel

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_ts = datetime.now(timezone.utc)
        journal = Journal(spark, f"{self.root.rstrip('/')}/bronze/_{self.obj}_ledger")
        state = journal.last() or {"landed": {}, "runs": {}, "pending": None}
        batch = batch.dropDuplicates([*ledger.KEY, "offset"]).persist()
        decoded = landing.land_inventory(batch, run_ts, self.job_name).persist()
        try:
            sent = ledger.intervals_of(batch)
            slices = [tuple(r) for r in sorted(decoded.select("tenant_id", "source_system").distinct().collect())]
            known = ledger.merged(state["landed"], *self._in_parallel(lambda s: self._unknown_runs(spark, *s, state), slices))
            fresh = ledger.without(decoded, list(ledger.common(sent, known)))
            journal.add(state | {"landed": known, "pending": run_ts.isoformat()})
            self._in_parallel(lambda s: lake.append_bronze(
                fresh.where((F.col("tenant_id") == s[0]) & (F.col("source_system") == s[1])), self.root, *s, self.obj, run_ts), slices)
            runs = {"/".join(s): lake.runs_since(spark, self.root, *s, self.obj, 1 << 62)[0] for s in slices}
            journal.add({"landed": ledger.merged(known, sent), "runs": state["runs"] | runs, "pending": None})
        finally:
            decoded.unpersist()
            batch.unpersist()

    def _in_parallel(self, work, items: list) -> list:
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            return list(pool.map(work, items))

    def _unknown_runs(self, spark: SparkSession, tenant: str, source: str, state: dict) -> ledger.Intervals:
        """Offsets landed by runs that the ledger doesn't cover: other jobs' ones and one that was stopped."""
        _, runs = lake.runs_since(spark, self.root, tenant, source, self.obj, state["runs"].get(f"{tenant}/{source}", 0))
        if state["pending"]:
            runs.append(datetime.fromisoformat(state["pending"]))
        if not runs:
            return {}
        schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()), T.StructField("_landed_at", T.TimestampType())])
        return ledger.intervals_of(lake.read_layer(spark, self.root, "bronze", tenant, self.obj, schema, source=source)
                                   .where(lake.landed_in(runs)))


BUCKETS = 64
STATE_TABLES = ("positions", "status_counts", "regional_summary")


class SnapshotMaintainer:
    """``foreachBatch`` handler keeping current positions and two reports of them.

    Rows lie in buckets by a hash of tenant and product, so a batch reads and
    writes only the buckets of its own products.  A product's positions share a
    bucket with its summary groups, which are therefore made from that bucket
    alone.  New buckets are written beside the old ones, and one journal entry
    then names those that count for all three tables.

    Merging a batch again changes nothing.  So a replayed batch, or a new
    checkpoint on old state, goes on from what is there.
    """

    def __init__(self, state_root: str, conformer: conform.Conformer, job_name: str = SILVER_JOB,
                 summary_job: str = "streaming_regional_summary", buckets: int = BUCKETS):
        self.state_root = state_root.rstrip("/")
        self.conformer = conformer
        self.job_name = job_name
        self.summary_job = summary_job
        self.buckets = buckets
        # Folders written here that later batches replaced: (retired by the last batch, own and in use).
        self._retired: list[str] = []
        self._own: set[str] = set()

    def _folders(self, state: dict, what: str, buckets: set[int] | None = None) -> list[str]:
        return [f"{self.state_root}/{what}/v={version}/bucket={b}" for b, version in sorted(state["buckets"].items())
                if buckets is None or int(b) in buckets]

    def _read(self, spark: SparkSession, state: dict, what: str, buckets: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(state["schemas"][what])
        return lake.read_versions(spark, f"{self.state_root}/{what}", self._folders(state, what, buckets), schema)

    def current(self, spark: SparkSession, what: str = "positions") -> DataFrame | None:
        """Positions, ``status_counts`` or ``regional_summary`` after the last batch; None before the first."""
        state = Journal(spark, self.state_root).last()
        if not state:
            return None
        found = self._read(spark, state, what)
        if what == "status_counts":
            return found.groupBy("tenant_id", "stock_status").agg(F.sum("n").alias("n"))
        return found

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = datetime.now(timezone.utc)
        journal = Journal(spark, self.state_root)
        state = journal.last() or {"buckets": {}, "count": self.buckets, "schemas": {}}
        bucket = F.pmod(F.xxhash64("tenant_id", *[c for c in ("product_sku",) if c in self.conformer.targets()]), F.lit(state["count"]))
        fresh = conform.valid_versions(spark, batch, self.conformer).select(
            "tenant_id", *self.conformer.targets(), *conform.SILVER_META, F.lit(0).alias("_origin"),
            F.lit(now).alias("_silver_processed_at"), F.lit(self.job_name).alias("_silver_job"),
            F.lit("inventory").alias("_object_name")).persist()
        try:
            touched = {int(r.b) for r in fresh.select(bucket.alias("b")).distinct().collect()}
            candidates = fresh
            if state["schemas"]:
                candidates = self._read(spark, state, "positions", touched).withColumn("_origin", F.lit(1)).unionByName(fresh)
            candidates, keys = self.conformer.keyed(candidates)
            order, payload = conform.version_fields(self.conformer, keys)
            # Of equal versions the one that was there first stays.
            merged = conform.latest_per_key(candidates, keys, [*order, "_origin"], [
                *payload, "_silver_processed_at", "_silver_job", "_object_name"]).drop(conform.OWN_KEY)
            version = uuid.uuid4().hex
            positions = self._write(merged, bucket, "positions", version)
            checked = health.inventory_health(positions)
            counts = checked.groupBy("tenant_id", "stock_status", bucket.alias("bucket")).agg(F.count("*").alias("n"))
            self._write(counts, F.col("bucket"), "status_counts", version)
            summary = health.regional_summary(checked, now, job_name=self.summary_job)
            before = self._read(spark, state, "regional_summary", touched) if state["schemas"] else summary.limit(0)
            summaries = _with_time_of_change(before, summary)
            self._write(summaries, bucket, "regional_summary", version)
            schemas = {"positions": merged, "status_counts": counts.drop("bucket"), "regional_summary": summaries}
            journal.add({"buckets": state["buckets"] | {str(b): version for b in touched}, "count": state["count"],
                         "schemas": {what: json.loads(df.schema.json()) for what, df in schemas.items()}})
        finally:
            fresh.unpersist()
        self._retire(spark, state, touched, version)

    def _write(self, df: DataFrame, bucket: Column, what: str, version: str) -> DataFrame:
        """Write the touched buckets of one table, and return them read back."""
        path = f"{self.state_root}/{what}/v={version}"
        df.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

    def _retire(self, spark: SparkSession, state: dict, touched: set[int], version: str) -> None:
        """Remove what this handler wrote and the batch before this one replaced; its readers had a batch to finish."""
        for folder in self._retired:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        replaced = {f for what in STATE_TABLES for f in self._folders(state, what, touched)}
        self._retired = sorted(replaced & self._own)
        self._own -= replaced
        self._own |= {f"{self.state_root}/{what}/v={version}/bucket={b}" for what in STATE_TABLES for b in touched}


def _with_time_of_change(before: DataFrame, summary: DataFrame) -> DataFrame:
    """``summary`` in which groups that are just as in ``before`` keep their old time."""
    same = [c for c in summary.columns if c != "_gold_processed_at"]
    both = before.select(*summary.columns, F.lit(False).alias("_new")).unionByName(summary.withColumn("_new", F.lit(True)))
    return (both.groupBy(*same).agg(F.min("_gold_processed_at").alias("_gold_processed_at"), F.max("_new").alias("_new"))
            .where("_new").select(*summary.columns))


def feed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                base_path: str | None = None) -> DataFrame:
    """Broker messages exported as Parquet files, read as a stream.

    ``path`` may be a folder or a glob; give ``base_path`` when it names files
    inside a folder that holds other data too.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, pattern: str, max_offsets: int | None = None) -> DataFrame:
    """Broker topics matching ``pattern`` read as a stream from the earliest offset."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribePattern", pattern).option("startingOffsets", "earliest"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None):
    """Process everything available now through ``handler`` and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
