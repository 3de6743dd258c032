import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slabstat.operators import telemetry as TM
from slabstat.plans import telemetry as J

SQL_CASES = [
    ("operation_spans", J.operation_spans_job, TM.OPERATION_SPANS_SQL),
    ("profile_summary", J.profile_summary_job, TM.PROFILE_SUMMARY_SQL),
    ("bottlenecks", J.bottlenecks_job, TM.BOTTLENECKS_SQL),
    ("labelled_counters", J.labelled_counters_job, TM.LABELLED_COUNTERS_SQL),
    ("duration_histogram", J.duration_histogram_job, TM.DURATION_HISTOGRAM_SQL),
    ("recent_metrics", J.recent_metrics_job, TM.RECENT_METRICS_SQL),
    ("run_stats", J.run_stats_job, TM.RUN_STATS_SQL),
    ("run_comparison", J.run_comparison_job, TM.RUN_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_telemetry_matches_sql(spark, name, job, sql, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, root), sql, root)


def test_span_pairing_example(spark):
    # start 0, start 2, end 5, end 6 give one span of 3 seconds
    rows = [(1, 1, "step", "start", 0), (2, 1, "step", "start", 2), (3, 1, "step", "end", 5),
            (4, 1, "step", "end", 6), (5, 1, "step", "checkpoint", 7)]
    ev = spark.createDataFrame(rows, "seq long, run_id long, name string, kind string, t long") \
        .withColumn("ts", F.timestamp_seconds("t")).drop("t")
    spans = TM.operation_spans(ev).collect()
    assert [(s.duration_ms, s.start_ts.second, s.end_ts.second) for s in spans] == [(3000.0, 2, 5)]
    stats = TM.run_stats(ev).collect()[0]
    assert stats.errors == 1 and stats.ended_at is None


def test_bottleneck_share_exactly_threshold_included(spark):
    prof = spark.createDataFrame([(1, "a", 10.0), (1, "b", 9.99)], "run_id long, name string, percentage double")
    assert [r.name for r in TM.bottlenecks(prof, 10.0).collect()] == ["a"]


def test_histogram_bucket_edges(spark):
    s = spark.createDataFrame([(1, "http_request_duration_seconds", 0.1, {"method": "GET"})],
                              "seq long, name string, value double, labels map<string,string>")
    got = {r.le: r.bucket_count for r in TM.duration_histogram(s).collect()}
    assert got[0.075] == 0 and got[0.1] == 1 and got[float("inf")] == 1 and len(got) == 15


def test_recent_metric_sample_exactly_300s_old(spark):
    as_of = datetime(2024, 1, 1, 0, 5, tzinfo=timezone.utc)
    s = spark.createDataFrame([(1, "m", datetime(2024, 1, 1, tzinfo=timezone.utc), 7.0)],
                              "seq long, name string, ts timestamp, value double")
    r = TM.recent_metrics(s, as_of).collect()[0]
    assert (r.current, r.recent_count, r.recent_avg) == (7.0, 0, None)


def test_run_comparison_and_report(spark, root):
    cmp = J.run_comparison_job(spark, root).collect()
    assert len(cmp) == 1 and cmp[0].runs >= cmp[0].successful
    assert J.run_report_job(spark, root).count() == J.run_stats_job(spark, root).count()
    assert J.query_log_summary_job(spark, root).collect()[0].total > 0


def test_checkpoint_offsets_split_groups(spark):
    from slabstat.operators.ordered import with_last_before
    # start 0, checkpoint 1, end 2, checkpoint 3, start 4, checkpoint 6
    rows = [(1, 1, "s", "start", 0), (2, 1, "s", "checkpoint", 1), (3, 1, "s", "end", 2),
            (4, 1, "s", "checkpoint", 3), (5, 1, "s", "start", 4), (6, 1, "s", "checkpoint", 6)]
    ev = spark.createDataFrame(rows, "seq long, run_id long, name string, kind string, t long") \
        .withColumn("ts", F.timestamp_seconds("t")).drop("t")
    got = sorted((r.ts.second, r.since_start_ms) for r in TM.checkpoint_offsets(ev).collect())
    assert got == [(1, 1000.0), (6, 2000.0)]
    df = spark.range(300).select((F.col("id") % 2).alias("g"), F.col("id").alias("o"),
                                 F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    out = with_last_before(df, ["g"], ["o"], F.col("v"), "last", n_partitions=5).collect()
    for r in out:
        prior = [x for x in range(r.o) if x % 2 == r.g and x % 7 == 0]
        assert r.last == (prior[-1] if prior else None)


def test_a_second_audit_ingest_changes_nothing(spark, small_root, scratch):
    from slabstat.plans import telemetry
    first = telemetry.audit_ingest_job(spark, small_root, scratch).count()
    assert telemetry.audit_ingest_job(spark, small_root, scratch).count() == first
    assert spark.read.parquet(f"{scratch}/audit_logs").count() == spark.read.text(f"{scratch}/audit_jsonl").count() == first
