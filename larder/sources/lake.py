"""Tenant lake: write and read Bronze, Silver and Gold tables.

Each tenant's tables live under their own root, so a read of one tenant never
lists another tenant's files (``tenants/ab`` is not inside ``tenants/a``).
Partition values are lower-cased copies of ``_region`` and ``_country`` plus the
zero-padded UTC run date, and are always read back as text.

* Bronze is append-only: every run adds its rows under its run date, and an
  entry in the journal of that source tells later jobs which run to look for.
* Silver is a snapshot per run date, in a version folder of its own below the
  date.  The tenant's journal names the version that counts for each date, so a
  rerun replaces one date whole and leaves the others alone.
* Gold tables are version folders too.  All tables of one publish are named by
  one journal entry, so readers see them change together.

Replaced versions stay on disk until a retention rule of the storage removes them.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.layout import (BRONZE_PARTITIONS, GOLD_PARTITIONS, SILVER_PARTITIONS,
                                     object_root, partition_path, tenant_root, utc_date_parts)
from larder.sources.journal import Journal

GOLD_TABLES = ("inventory_health", "regional_summary", "stock_risk")
_TEXT = T.StringType()


def with_place_partitions(df: DataFrame) -> DataFrame:
    """Add ``region`` and ``country`` partition columns (lower-cased, null kept)."""
    return df.withColumns({"region": F.lower("_region"), "country": F.lower("_country")})


def with_date_partitions(df: DataFrame, run_ts: datetime) -> DataFrame:
    y, m, d = utc_date_parts(run_ts)
    return df.withColumns({"year": F.lit(y), "month": F.lit(m), "day": F.lit(d)})


def _rename_clashes(df: DataFrame, partitions: tuple[str, ...]) -> DataFrame:
    """Keep object fields named like a partition column under a prefixed name."""
    clashes = {c: f"_field_{c}" for c in df.columns if c in partitions}
    return df.withColumnsRenamed(clashes) if clashes else df


def _balanced(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Cluster rows by partition folder before a write.

    ``rebalance`` lets adaptive execution split a folder that holds a large
    share of the rows over several tasks and merge small ones, so files stay
    few without one task writing a hot country alone.
    """
    return df.hint("rebalance", *columns)


def append_bronze(rows: DataFrame, root: str, tenant: str, source: str, obj: str,
                  run_ts: datetime) -> str:
    """Append one tenant's rows of one source to Bronze under the run date, then note the run."""
    path = object_root(root, "bronze", tenant, obj, source)
    out = with_date_partitions(with_place_partitions(_rename_clashes(rows, BRONZE_PARTITIONS)), run_ts)
    (_balanced(out, BRONZE_PARTITIONS[:2])
     .write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(path))
    Journal(rows.sparkSession, path).add({"landed_at": _utc(run_ts).isoformat()})
    return path


def _slot(tenant: str, source: str) -> str:
    return hashlib.md5(f"{tenant}/{source}".encode()).hexdigest()


def stage_bronze(rows: DataFrame, staging: str, run_ts: datetime) -> DataFrame:
    """Write the rows of all tenants and sources to a new folder, in the files and partition folders that Bronze will hold.

    Returns the staged rows' tenant, source, region and country.
    """
    out = with_date_partitions(with_place_partitions(_rename_clashes(rows, BRONZE_PARTITIONS)), run_ts)
    out = out.withColumn("_slot", F.md5(F.concat_ws("/", "tenant_id", "source_system")))
    folders = ("_slot",) + BRONZE_PARTITIONS
    _balanced(out, folders[:3]).write.partitionBy(*folders).parquet(staging)
    columns = ("tenant_id", "source_system", "_region", "_country")
    schema = T.StructType([T.StructField(c, _TEXT) for c in columns + folders])
    return rows.sparkSession.read.schema(schema).parquet(staging).select(*columns)


def append_staged(spark: SparkSession, staging: str, root: str, tenant: str, source: str, obj: str, run_ts: datetime) -> str:
    """Move the staged files of one tenant and source to Bronze, then note the run."""
    path = object_root(root, "bronze", tenant, obj, source)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    staged, target = new_path(f"{staging}/_slot={_slot(tenant, source)}"), new_path(path)
    fs = staged.getFileSystem(spark._jsc.hadoopConfiguration())

    def move(item, to):
        """Move a folder whole where Bronze has none of that name yet, else what it holds."""
        if item.isDirectory() and fs.exists(to):
            for child in fs.listStatus(item.getPath()):
                move(child, new_path(to, child.getPath().getName()))
        elif not fs.rename(item.getPath(), to):
            raise RuntimeError(f"could not move {item.getPath()} to {to}")

    fs.mkdirs(target.getParent())
    move(fs.getFileStatus(staged), target)
    Journal(spark, path).add({"landed_at": _utc(run_ts).isoformat()})
    return path


def _utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def runs_since(spark: SparkSession, root: str, tenant: str, source: str, obj: str, number: int) -> tuple[int, list[datetime]]:
    """Number of the newest landing run of one source, and the run times of those after ``number``."""
    newest, entries = Journal(spark, object_root(root, "bronze", tenant, obj, source)).since(number)
    return newest, sorted({datetime.fromisoformat(e["landed_at"]) for e in entries})


def landed_in(runs: list[datetime]) -> Column:
    """Bronze rows of the given runs: partitions of other days are not listed, other runs' row groups not read."""
    found = F.lit(False)
    for run in runs:
        y, m, d = utc_date_parts(run)
        found = found | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) & (F.col("_landed_at") == F.lit(run)))
    return found


def _write_version(rows: DataFrame, folder: str, partitions: tuple[str, ...], reserved: tuple[str, ...]) -> str:
    """Write rows to a new version folder and return its name; nobody sees it until a journal names it."""
    version = f"v={uuid.uuid4().hex}"
    out = with_place_partitions(_rename_clashes(rows, reserved))
    _balanced(out, partitions).write.partitionBy(*partitions).parquet(f"{folder}{version}/")
    return version


def write_silver_version(rows: DataFrame, root: str, tenant: str, obj: str, run_ts: datetime) -> str:
    """Write one tenant's positions for the run date without showing them yet."""
    return _write_version(rows, partition_path(root, "silver", tenant, obj, run_date=run_ts), SILVER_PARTITIONS,
                          SILVER_PARTITIONS + ("year", "month", "day"))


def commit_silver(spark: SparkSession, root: str, tenant: str, obj: str, run_ts: datetime, version: str, rows: int,
                  **facts: object) -> None:
    """Make a written version the run date's snapshot; ``facts`` help the next run to build on it."""
    journal = Journal(spark, object_root(root, "silver", tenant, obj))
    dates = journal.last().get("dates", {})
    dates["-".join(utc_date_parts(run_ts))] = {"version": version, "rows": rows, **facts}
    journal.add({"dates": dates})


def write_silver_snapshot(rows: DataFrame, root: str, tenant: str, obj: str, run_ts: datetime) -> str:
    """Replace one tenant's Silver snapshot of the run date; other dates stay."""
    spark = rows.sparkSession
    path = partition_path(root, "silver", tenant, obj, run_date=run_ts)
    version = write_silver_version(rows, root, tenant, obj, run_ts)
    written = spark.read.schema(rows.schema).parquet(f"{path}{version}/").count()
    commit_silver(spark, root, tenant, obj, run_ts, version, written)
    return path


def newest_snapshot(spark: SparkSession, root: str, tenant: str, obj: str) -> tuple[str, dict] | None:
    """Date and facts of a tenant's newest Silver snapshot, an empty one included."""
    dates = Journal(spark, object_root(root, "silver", tenant, obj)).last().get("dates")
    return max(dates.items()) if dates else None


def write_gold(rows: DataFrame, root: str, tenant: str, table: str, period: str | None = None) -> str:
    """Write a tenant's Gold table without showing it yet; give the result to ``commit_gold``."""
    folder = object_root(root, "gold", tenant, table)
    if period is not None:
        if not period or "/" in period or ".." in period:
            raise ValueError(f"invalid period {period!r}")
        folder += f"period={period}/"
    return folder + _write_version(rows, folder, GOLD_PARTITIONS, GOLD_PARTITIONS + ("period",)) + "/"


def commit_gold(spark: SparkSession, root: str, tenant: str, tables: dict[str, str]) -> None:
    """Show the written tables of one publish together, each in place of its old version; other tables stay.

    Keys are table names, with ``/<period>`` for tables that have periods; values are written folders.
    """
    journal = Journal(spark, tenant_root(root, "gold", tenant))
    base = tenant_root(root, "gold", tenant)
    journal.add(journal.last() | {name: path.removeprefix(base) for name, path in tables.items()})


def _partition_fields(layer: str) -> tuple[str, ...]:
    if layer == "bronze":
        return BRONZE_PARTITIONS
    if layer == "silver":
        return ("year", "month", "day") + SILVER_PARTITIONS
    return GOLD_PARTITIONS


def _versions(spark: SparkSession, root: str, layer: str, tenant: str, obj: str, date: str | None) -> list[str]:
    """Folders that hold what readers may see of a Silver or Gold table."""
    if layer == "silver":
        folder = object_root(root, layer, tenant, obj)
        dates = Journal(spark, folder).last().get("dates", {})
        return [folder + "year={}/month={}/day={}/".format(*d.split("-")) + facts["version"]
                for d, facts in sorted(dates.items()) if date in (None, d)]
    base = tenant_root(root, layer, tenant)
    return [base + path for name, path in sorted(Journal(spark, base).last().items()) if name.partition("/")[0] == obj.lower()]


def read_layer(spark: SparkSession, root: str, layer: str, tenant: str, obj: str,
               data_schema: T.StructType, source: str | None = None,
               partitions: tuple[str, ...] | None = None, date: str | None = None) -> DataFrame:
    """All rows of one tenant's table, partition values as text; for Silver optionally one ``date`` (``YYYY-MM-DD``).

    A table never written reads as empty with the same columns.
    """
    path = object_root(root, layer, tenant, obj, source)
    parts = partitions if partitions is not None else _partition_fields(layer)
    schema = T.StructType([f for f in data_schema.fields if f.name not in parts]
                          + [T.StructField(p, _TEXT) for p in parts])
    if layer != "bronze":
        return read_versions(spark, path, _versions(spark, root, layer, tenant, obj, date), schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_versions(spark: SparkSession, base: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the given version folders below ``base``; partition folders on the way give columns."""
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("v", _TEXT)])).option("basePath", base)
    return reader.parquet(*folders).select(*schema.fieldNames())


def partition_filter(**values: str | None) -> Column:
    """AND of partition-column equalities for the given (non-null) values."""
    cond = F.lit(True)
    for name, v in values.items():
        if v is None:
            continue
        v = v.lower() if name in ("region", "country") else v
        cond = cond & (F.col(name) == v)
    return cond
