"""Landing queries: each takes a session and the folder of raw tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.operators import landing
from larder.plans.inputs import Inputs
from larder.sources.feed import scan_feed


def feed_scan(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Bounded read of one or all inventory topics, messages as stored."""
    return scan_feed(Inputs(spark, tables_dir).feed, topic)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload in source-named columns (none dropped)."""
    d = Inputs(spark, tables_dir).decoded
    return d.select("topic", "partition", "offset", *landing.PAYLOAD_FIELDS, *landing.META_FIELDS)


def landing_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages carrying both position key fields, with those values as sent."""
    return landing.key_filter(Inputs(spark, tables_dir).decoded).select(
        "topic", "partition", "offset", "sku", "warehouse")


def lineage_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages with the run's landing time and job name."""
    return Inputs(spark, tables_dir).bronze.select("topic", "partition", "offset", "_landed_at", "_job_name")


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landing drops, each with its first failing reason."""
    return landing.landing_rejects(Inputs(spark, tables_dir).feed).drop("tenant_id")


def tenant_isolation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload tenant differs from their topic's tenant."""
    return landing.tenant_isolation_audit(Inputs(spark, tables_dir).feed)


def replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, messages that resend a payload already sent."""
    return landing.replay_audit(Inputs(spark, tables_dir).feed)


# DuckDB statements stating what the audits return over the raw feed.
REPLAY_AUDIT_SQL = """
SELECT topic, count(*) AS messages, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
       AS distinct_payloads,
       count(*) - count(DISTINCT value) - max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS resent
FROM inventory_feed GROUP BY topic
"""

_DECODED_CTE = (Path(__file__).with_name("inventory_positions.sql")).read_text()

LANDING_REJECTS_SQL = _DECODED_CTE + """
SELECT topic, "partition", "offset",
       CASE WHEN NOT is_obj THEN 'invalid_json'
            WHEN (source_system = 'sap_erp' AND (MATNR IS NULL OR LGORT IS NULL))
              OR (source_system = 'wms_cloud' AND (item IS NULL OR site IS NULL))
              OR source_system IS NULL THEN 'missing_key'
            ELSE 'tenant_mismatch' END AS reason
FROM fields
WHERE NOT (is_obj
      AND ((source_system = 'sap_erp' AND MATNR IS NOT NULL AND LGORT IS NOT NULL)
        OR (source_system = 'wms_cloud' AND item IS NOT NULL AND site IS NOT NULL))
      AND _tenant_id IS NOT NULL AND _tenant_id = tenant_id)
"""

TENANT_ISOLATION_AUDIT_SQL = _DECODED_CTE + """
SELECT tenant_id AS topic_tenant, _tenant_id AS payload_tenant, count(*) AS n
FROM fields WHERE is_obj AND _tenant_id IS DISTINCT FROM tenant_id GROUP BY ALL
"""
