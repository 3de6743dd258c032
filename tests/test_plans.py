"""Physical plans: pruning reaches the scan, reports stay in the JVM, and
top-k work happens before the shuffle."""

import pytest

from slabstat.plans import feed as FJ
from slabstat.plans import pages as PJ
from slabstat.plans import quality as QJ
from slabstat.plans import reports as RJ
from slabstat.plans import telemetry as TJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    """The physical plan as text, with scan metadata written out in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_report_range_read_prunes_months(spark, root):
    plan = _plan(RJ.reports_between_job(spark, root))
    assert "PartitionFilters: [isnotnull(snapshot_month" in plan
    assert "snapshot_month" in plan and ">= 2024_01" in plan and "<= 2024_12" in plan


JVM_ONLY = [RJ.grade_distribution_report, RJ.current_populations_report, RJ.totals_rollup_report,
            RJ.monthly_trend_report, FJ.grade_row_merge_job, FJ.snapshot_build_job,
            PJ.capture_freshness_job, PJ.needs_javascript_job, QJ.validation_summary_job,
            TJ.json_contains_job, TJ.operation_spans_job, TJ.recent_metrics_job]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_extraction_uses_one_arrow_pass(spark, root):
    plan = _plan(PJ.extract_grade_rows_job(spark, root))
    assert plan.count("MapInArrow") == 1


def test_topk_is_partial_before_shuffle(spark, root):
    plan = _plan(TJ.recent_metrics_job(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = _plan(RJ.card_history_report(spark, root))
    assert "PushedFilters: [IsNotNull(player), EqualTo(player,Rowan Castellano)" in plan
    assert "ReadSchema: struct<card_uid:string,set_id:bigint,player:string>" in plan
