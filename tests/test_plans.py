"""Physical plans keep the properties the jobs rely on at scale."""

import io
from contextlib import redirect_stdout

import pytest

from larder.plans import gold, jobs, lake, questions, master_data, silver
from larder.plans.inputs import DEFAULT_RUN_TS, Inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("plan", [silver.silver_transform, gold.inventory_health, gold.regional_summary,
                                  gold.critical_positions, gold.org_rollup, master_data.forecast_coverage,
                                  master_data.late_arrival_report, master_data.role_scoped_summary,
                                  questions.question_context, master_data.transfer_candidates])
def test_no_python_or_cartesian(spark, tables, plan):
    text = plan_of(plan(spark, tables))
    for bad in FORBIDDEN:
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan_of(gold.status_counts(spark, tables))
    assert "ReadSchema: struct<value:binary,topic:string>" in text


def test_latest_version_aggregates_before_shuffle(spark, tables):
    text = plan_of(silver.latest_per_key(spark, tables))
    head = text.split("\n\n")[0]
    # A partial aggregate sits below the exchange on the key, a final one above it.
    assert head.count("Aggregate") >= 2


def test_top_k_limits_before_shuffle(spark, tables):
    text = plan_of(gold.critical_positions(spark, tables))
    assert text.count("WindowGroupLimit (") >= 2


def test_serving_read_prunes_partitions(spark, tables, scratch):
    inp = Inputs(spark, tables)
    jobs.land_bronze(spark, inp.raw_feed, scratch, DEFAULT_RUN_TS, tenants=["mimi"])
    jobs.refresh_silver(spark, scratch, inp.inventory_specs, ["mimi"], DEFAULT_RUN_TS)
    jobs.publish_gold(spark, scratch, ["mimi"], DEFAULT_RUN_TS)
    df = lake.filtered_gold(spark, scratch, "mimi", "inventory_health", {"_country": "spain"})
    text = plan_of(df)
    assert "PartitionFilters: [isnotnull(country" in text and "spain" in text.split("PartitionFilters")[1]
    assert df.count() == df.where("_country = 'spain'").count()
    with pytest.raises(ValueError):
        lake.filtered_gold(spark, scratch, "mimi", "inventory_health", {"no_such_column": 1})


def test_serving_reads_show_only_the_named_tenant(spark, tables):
    for read in (lake.health_by_country, lake.tenant_scoped_read, lake.summary_by_region, lake.layer_scan):
        assert {r.tenant_id for r in read(spark, tables, tenant="mimi").select("tenant_id").distinct().collect()} == {"mimi"}


@pytest.mark.parametrize("plan", [master_data.late_arrival_report, master_data.demand_forecast])
def test_result_does_not_decode_the_feed_again(spark, tables, plan):
    assert not [f for f in plan(spark, tables).inputFiles() if "inventory_feed" in f]
