"""Crawl telemetry: timed spans, run statistics and metric summaries.

``span_events(seq, run_id, name, kind, ts)`` holds start, checkpoint and end
marks of timed steps; ``metric_samples(seq, name, ts, value, labels)`` holds
counter and gauge samples. One run or one metric may hold a large share of
all rows, so pairing and ranking never sort a whole run in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import duration_ms, duration_seconds, hms_text
from slabstat.operators.ordered import top_k, with_last_before, with_previous

RUN_SPAN = "weekly_run"
LEVEL_SPANS = {"categories": "crawl_sports", "years": "crawl_years", "sets": "crawl_sets",
               "cards": "crawl_cards"}

# Label keys of each counter metric, in output order.
COUNTER_LABELS = {
    "http_requests_total": ["method", "status_code", "endpoint"],
    "db_operations_total": ["operation_type", "table"],
    "crawled_items_total": ["item_type", "status"],
    "crawl_errors_total": ["error_type", "component"],
}
HISTOGRAM_LABELS = {
    "http_request_duration_seconds": ["method", "endpoint"],
    "db_operation_duration_seconds": ["operation_type", "table"],
}
# Default histogram bucket bounds of the Prometheus client, in seconds.
DEFAULT_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   float("inf")]


def _marks(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("kind").isin("start", "end"))
            .select("run_id", "name", "seq", "ts", "kind"))


def operation_spans(events: DataFrame) -> DataFrame:
    """Pair start and end marks per (run_id, name), in ts order (ties by seq),
    checkpoints skipped: a start opens a span and replaces one already open;
    an end closes the open span. The open span at an end is the mark just
    before it when that mark is a start."""
    prev = with_previous(_marks(events), ["run_id", "name"], ["ts", "seq"], ["kind", "ts", "seq"])
    spans = prev.filter((F.col("kind") == "end") & (F.col("prev_kind") == "start"))
    return spans.select("run_id", "name", F.col("prev_ts").alias("start_ts"),
                        F.col("ts").alias("end_ts"),
                        duration_ms("prev_ts", "ts").alias("duration_ms"),
                        F.col("prev_seq").alias("start_seq"))


def checkpoint_offsets(events: DataFrame) -> DataFrame:
    """Milliseconds from the open start to each checkpoint of the same
    (run_id, name); checkpoints with no open start give nothing. The open
    start is the last start or end mark before the checkpoint when that mark
    is a start."""
    ev = events.select("run_id", "name", "seq", "ts", "kind")
    mark = F.when(F.col("kind") != "checkpoint", F.struct(F.col("kind").alias("k"), F.col("ts").alias("t")))
    out = with_last_before(ev, ["run_id", "name"], ["ts", "seq"], mark, "_mark")
    return (out.filter((F.col("kind") == "checkpoint") & (F.col("_mark.k") == "start"))
            .select("seq", "run_id", "name", "ts", duration_ms("_mark.t", "ts").alias("since_start_ms")))


def audit_trail(events: DataFrame) -> DataFrame:
    """Timed steps as audit rows: one per started call, completed or failed,
    and one per checkpoint within a call. A call that another start replaces,
    or that never ends, failed. Milliseconds are whole, truncated."""
    ended = operation_spans(events).select(F.col("start_seq").alias("seq"), "end_ts",
                                           F.floor("duration_ms").alias("ms"))
    calls = events.filter(F.col("kind") == "start").join(ended, "seq", "left")
    done = F.col("end_ts").isNotNull()
    none = F.lit(None)
    calls = calls.select(
        "seq", "run_id", F.col("name").alias("operation"),
        F.when(done, "INFO").otherwise("ERROR").alias("level"),
        F.when(done, "SUCCESS").otherwise("FAILURE").alias("status"),
        F.when(done, F.format_string("Performance: %s completed in %dms", "name", "ms"))
        .otherwise(F.format_string("Operation %s failed", "name")).alias("message"),
        F.col("ms").alias("execution_time_ms"), none.cast("bigint").alias("elapsed_ms"),
        F.coalesce("end_ts", "ts").alias("created_at"))
    checkpoints = checkpoint_offsets(events).select(
        "seq", "run_id", F.col("name").alias("operation"), F.lit("INFO").alias("level"),
        none.cast("string").alias("status"), F.concat(F.lit("Checkpoint: "), "name").alias("message"),
        none.cast("bigint").alias("execution_time_ms"), F.floor("since_start_ms").alias("elapsed_ms"),
        F.col("ts").alias("created_at"))
    return calls.unionByName(checkpoints)


def profile_summary(spans: DataFrame) -> DataFrame:
    """Per (run_id, name): calls, total, mean, min and max time and the share
    of the run's total time (0 when that is 0)."""
    per = (spans.groupBy("run_id", "name")
           .agg(F.count(F.lit(1)).alias("total_calls"), F.sum("duration_ms").alias("total_ms"),
                F.avg("duration_ms").alias("avg_ms"), F.min("duration_ms").alias("min_ms"),
                F.max("duration_ms").alias("max_ms")))
    run_total = F.sum("total_ms").over(Window.partitionBy("run_id"))
    return per.withColumn("percentage", F.when(run_total == 0, F.lit(0.0))
                          .otherwise(F.col("total_ms") / run_total * 100.0))


def bottlenecks(profile: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Steps whose share of the run reaches ``threshold`` percent, largest first."""
    return (profile.filter(F.col("percentage") >= threshold)
            .orderBy("run_id", F.desc("percentage"), "name"))


def run_stats(events: DataFrame) -> DataFrame:
    """Per run: start (earliest weekly_run start, else earliest mark), end
    (latest weekly_run end), runtime, spans completed per crawl level, and
    errors = starts of other steps that never got a span."""
    spans = operation_spans(events)
    is_run = F.col("name") == RUN_SPAN
    bounds = events.groupBy("run_id").agg(
        F.min(F.when(is_run & (F.col("kind") == "start"), F.col("ts"))).alias("_run_start"),
        F.min("ts").alias("_first"),
        F.max(F.when(is_run & (F.col("kind") == "end"), F.col("ts"))).alias("ended_at"))
    level_counts = spans.groupBy("run_id").agg(
        *[F.count_if(F.col("name") == n).alias(level) for level, n in LEVEL_SPANS.items()])
    starts = events.filter((F.col("kind") == "start") & ~is_run).select("run_id", "name", "seq")
    closed = spans.select("run_id", "name", F.col("start_seq").alias("seq"))
    errors = (starts.join(closed, ["run_id", "name", "seq"], "left_anti")
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("errors")))
    started = F.coalesce("_run_start", "_first")
    runtime = duration_seconds(started, "ended_at")
    return (bounds.join(level_counts, "run_id", "left").join(errors, "run_id", "left")
            .select("run_id", started.alias("started_at"), "ended_at",
                    runtime.alias("runtime_seconds"), hms_text(runtime).alias("runtime_text"),
                    *[F.coalesce(level, F.lit(0)).cast("bigint").alias(level) for level in LEVEL_SPANS],
                    F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors")))


def run_comparison(stats: DataFrame) -> DataFrame:
    """Runs, successful runs, fastest and slowest successful run (ties to the
    smaller id), improvement between them, and best cards per second."""
    ok = F.col("ended_at").isNotNull() & (F.col("runtime_seconds") > 0)
    rt = F.when(ok, F.col("runtime_seconds"))
    agg = stats.agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("successful"),
        F.min_by("run_id", F.when(ok, F.struct(rt, F.col("run_id")))).alias("fastest_run_id"),
        F.min_by("run_id", F.when(ok, F.struct(-rt, F.col("run_id")))).alias("slowest_run_id"),
        F.min(rt).alias("_min"), F.max(rt).alias("_max"),
        F.max(F.when(ok, F.col("cards") / F.col("runtime_seconds"))).alias("best_cards_per_second"))
    return agg.select("runs", "successful", "fastest_run_id", "slowest_run_id",
                      F.when(F.col("successful") >= 2,
                             (F.col("_max") - F.col("_min")) / F.col("_max") * 100.0)
                      .alias("improvement_pct"),
                      F.col("best_cards_per_second").cast("double"))


def _label(i: int, keys_by_metric: dict) -> Column:
    expr = F.lit(None).cast("string")
    for metric, keys in keys_by_metric.items():
        if i < len(keys):
            expr = F.when(F.col("name") == metric, F.col("labels")[keys[i]]).otherwise(expr)
    return expr


def labelled_counters(samples: DataFrame) -> DataFrame:
    """Events (samples) and summed value per counter metric and label values."""
    return (samples.filter(F.col("name").isin(list(COUNTER_LABELS)))
            .select(F.col("name").alias("metric"), _label(0, COUNTER_LABELS).alias("l1"),
                    _label(1, COUNTER_LABELS).alias("l2"), _label(2, COUNTER_LABELS).alias("l3"),
                    "value")
            .groupBy("metric", "l1", "l2", "l3")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("total")))


def duration_histogram(samples: DataFrame, buckets=DEFAULT_BUCKETS) -> DataFrame:
    """Cumulative histograms per request endpoint and per database
    operation: one row per group and bound with the samples at or below it,
    and the group's sum and count."""
    rows = (samples.filter(F.col("name").isin(list(HISTOGRAM_LABELS)))
            .select(F.col("name").alias("metric"), _label(0, HISTOGRAM_LABELS).alias("l1"),
                    _label(1, HISTOGRAM_LABELS).alias("l2"), "value"))
    counts = [F.count_if(F.col("value") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(buckets)]
    agg = rows.groupBy("metric", "l1", "l2").agg(*counts, F.sum("value").alias("sample_sum"),
                                                 F.count(F.lit(1)).alias("sample_count"))
    pairs = F.explode(F.array(*[F.struct(F.lit(b).cast("double").alias("le"),
                                         F.col(f"b{i}").alias("bucket_count"))
                                for i, b in enumerate(buckets)])).alias("_b")
    return (agg.select("metric", "l1", "l2", pairs, "sample_sum", "sample_count")
            .select("metric", "l1", "l2", "_b.le", "_b.bucket_count", "sample_sum", "sample_count"))


def recent_metrics(samples: DataFrame, as_of: datetime, window: int = 1000,
                   max_age_s: float = 300.0) -> DataFrame:
    """Per metric: the current value (greatest seq at or before ``as_of``) and
    count, mean, max and min over those of its last ``window`` samples that
    are younger than ``max_age_s`` (strictly). The last samples come from a
    map-side top-k, never a sort of a whole metric."""
    seen = samples.filter(F.col("ts") <= F.lit(as_of))
    current = seen.groupBy("name").agg(F.max_by("value", "seq").alias("current"))
    last = top_k(seen.select("name", "seq", "ts", "value"), ["name"], F.col("seq"), window)
    young = last.filter(F.col("ts") > F.lit(as_of - timedelta(seconds=max_age_s)))
    stats = young.groupBy("name").agg(F.count(F.lit(1)).alias("recent_count"),
                                      F.avg("value").alias("recent_avg"),
                                      F.max("value").alias("recent_max"),
                                      F.min("value").alias("recent_min"))
    return (current.join(stats, "name", "left")
            .select("name", "current", F.coalesce("recent_count", F.lit(0)).alias("recent_count"),
                    "recent_avg", "recent_max", "recent_min"))


def run_metric_summary(stats: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run, one entry per metric over the samples taken between the run's
    start and end (start + 1 day when the run never ended): samples, current
    value (greatest seq), mean, max and min. Samples meet runs through an
    equi-join on the hours a run spans, then the exact time filter."""
    end = F.coalesce("ended_at", F.col("started_at") + F.expr("INTERVAL 1 DAY"))
    runs = stats.select("run_id", "started_at", end.alias("_end")).withColumn(
        "_hour", F.explode(F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", F.greatest("started_at", "_end")),
                                      F.expr("INTERVAL 1 HOUR"))))
    s = samples.select("seq", "name", "ts", "value", F.date_trunc("hour", "ts").alias("_hour"))
    j = (s.join(runs, "_hour")
         .filter((F.col("ts") >= F.col("started_at")) & (F.col("ts") <= F.col("_end"))))
    per = (j.groupBy("run_id", "name")
           .agg(F.count(F.lit(1)).alias("samples"), F.max_by("value", "seq").alias("current"),
                F.avg("value").alias("avg"), F.max("value").alias("max"),
                F.min("value").alias("min")))
    return per.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(
        "name", "samples", "current", "avg", "max", "min"))).alias("metrics"))


# DuckDB statements of the results over span_events and metric_samples.
OPERATION_SPANS_SQL = """
WITH m AS (
  SELECT run_id, name, seq, ts, kind,
         lag(kind) OVER w AS prev_kind, lag(ts) OVER w AS prev_ts
  FROM span_events WHERE kind IN ('start', 'end')
  WINDOW w AS (PARTITION BY run_id, name ORDER BY ts, seq)
)
SELECT run_id, name, prev_ts AS start_ts, ts AS end_ts,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1000.0 AS duration_ms
FROM m WHERE kind = 'end' AND prev_kind = 'start'
"""
AUDIT_TRAIL_SQL = """
WITH marks AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(ts) OVER w AS next_ts
  FROM span_events WHERE kind IN ('start', 'end') WINDOW w AS (PARTITION BY run_id, name ORDER BY ts, seq)),
calls AS (
  SELECT *, next_kind IS NOT DISTINCT FROM 'end' AS done, (epoch_us(next_ts) - epoch_us(ts)) // 1000 AS ms
  FROM marks WHERE kind = 'start'),
opened AS (
  SELECT *, last_value(CASE WHEN kind = 'start' THEN ts WHEN kind = 'end' THEN TIMESTAMP '0001-01-01' END IGNORE NULLS)
              OVER (PARTITION BY run_id, name ORDER BY ts, seq) AS since
  FROM span_events)
SELECT seq, run_id, name AS operation, CASE WHEN done THEN 'INFO' ELSE 'ERROR' END AS level,
       CASE WHEN done THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
       CASE WHEN done THEN 'Performance: ' || name || ' completed in ' || ms || 'ms'
            ELSE 'Operation ' || name || ' failed' END AS message,
       CASE WHEN done THEN ms END AS execution_time_ms, NULL::BIGINT AS elapsed_ms,
       CASE WHEN done THEN next_ts ELSE ts END AS created_at
FROM calls
UNION ALL
SELECT seq, run_id, name, 'INFO', NULL, 'Checkpoint: ' || name, NULL, (epoch_us(ts) - epoch_us(since)) // 1000, ts
FROM opened WHERE kind = 'checkpoint' AND since > TIMESTAMP '0001-01-01'
"""
PROFILE_SUMMARY_SQL = """
WITH s AS (""" + OPERATION_SPANS_SQL + """),
p AS (
  SELECT run_id, name, count(*) AS total_calls, sum(duration_ms) AS total_ms, avg(duration_ms) AS avg_ms,
         min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
  FROM s GROUP BY run_id, name
)
SELECT *, CASE WHEN sum(total_ms) OVER (PARTITION BY run_id) = 0 THEN 0.0
               ELSE total_ms / sum(total_ms) OVER (PARTITION BY run_id) * 100.0 END AS percentage
FROM p
"""
BOTTLENECKS_SQL = ("SELECT * FROM (" + PROFILE_SUMMARY_SQL + ") WHERE percentage >= 10.0 "
                   "ORDER BY run_id, percentage DESC, name")
LABELLED_COUNTERS_SQL = """
SELECT name AS metric,
       CASE name WHEN 'http_requests_total' THEN labels['method'] WHEN 'db_operations_total' THEN labels['operation_type']
                 WHEN 'crawled_items_total' THEN labels['item_type'] ELSE labels['error_type'] END AS l1,
       CASE name WHEN 'http_requests_total' THEN labels['status_code'] WHEN 'db_operations_total' THEN labels['table']
                 WHEN 'crawled_items_total' THEN labels['status'] ELSE labels['component'] END AS l2,
       CASE name WHEN 'http_requests_total' THEN labels['endpoint'] END AS l3,
       count(*) AS events, sum(value) AS total
FROM metric_samples
WHERE name IN ('http_requests_total', 'db_operations_total', 'crawled_items_total', 'crawl_errors_total')
GROUP BY ALL
"""
DURATION_HISTOGRAM_SQL = """
WITH s AS (
  SELECT name AS metric,
         CASE name WHEN 'http_request_duration_seconds' THEN labels['method'] ELSE labels['operation_type'] END AS l1,
         CASE name WHEN 'http_request_duration_seconds' THEN labels['endpoint'] ELSE labels['table'] END AS l2,
         value
  FROM metric_samples WHERE name IN ('http_request_duration_seconds', 'db_operation_duration_seconds')
), b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                        'Infinity'::DOUBLE]) AS le)
SELECT metric, l1, l2, b.le, count(*) FILTER (WHERE value <= b.le) AS bucket_count,
       sum(value) AS sample_sum, count(*) AS sample_count
FROM s, b GROUP BY metric, l1, l2, b.le
"""
RECENT_METRICS_SQL = """
WITH seen AS (SELECT * FROM metric_samples WHERE ts <= TIMESTAMPTZ '2024-12-29 06:00:00+00'),
cur AS (SELECT name, arg_max(value, seq) AS current FROM seen GROUP BY name),
last AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn FROM seen),
win AS (SELECT name, count(*) AS recent_count, avg(value) AS recent_avg, max(value) AS recent_max,
               min(value) AS recent_min
        FROM last WHERE rn <= 1000 AND ts > TIMESTAMPTZ '2024-12-29 05:55:00+00' GROUP BY name)
SELECT c.name, c.current, coalesce(w.recent_count, 0) AS recent_count, w.recent_avg, w.recent_max, w.recent_min
FROM cur c LEFT JOIN win w USING (name)
"""
RUN_STATS_SQL = """
WITH m AS (
  SELECT run_id, name, seq, ts, kind, lead(kind) OVER w AS next_kind, lag(kind) OVER w AS prev_kind
  FROM span_events WHERE kind IN ('start', 'end')
  WINDOW w AS (PARTITION BY run_id, name ORDER BY ts, seq)),
spans AS (SELECT run_id, name FROM m WHERE kind = 'end' AND prev_kind = 'start'),
b AS (SELECT run_id, min(ts) FILTER (WHERE name = 'weekly_run' AND kind = 'start') AS rs, min(ts) AS first_ts,
             max(ts) FILTER (WHERE name = 'weekly_run' AND kind = 'end') AS ended_at
      FROM span_events GROUP BY run_id),
c AS (SELECT run_id, count(*) FILTER (WHERE name = 'crawl_sports') AS categories,
             count(*) FILTER (WHERE name = 'crawl_years') AS years,
             count(*) FILTER (WHERE name = 'crawl_sets') AS sets,
             count(*) FILTER (WHERE name = 'crawl_cards') AS cards
      FROM spans GROUP BY run_id),
e AS (SELECT run_id, count(*) AS errors FROM m
      WHERE kind = 'start' AND name <> 'weekly_run' AND coalesce(next_kind, '') <> 'end' GROUP BY run_id),
r AS (SELECT b.run_id, coalesce(rs, first_ts) AS started_at, ended_at,
             (epoch_us(ended_at) - epoch_us(coalesce(rs, first_ts))) / 1000000.0 AS runtime_seconds,
             coalesce(c.categories, 0) AS categories, coalesce(c.years, 0) AS years,
             coalesce(c.sets, 0) AS sets, coalesce(c.cards, 0) AS cards, coalesce(e.errors, 0) AS errors
      FROM b LEFT JOIN c USING (run_id) LEFT JOIN e USING (run_id))
SELECT run_id, started_at, ended_at, runtime_seconds,
       CASE WHEN runtime_seconds IS NOT NULL THEN printf('%d:%02d:%02d',
            CAST(floor(runtime_seconds) AS BIGINT) // 3600, (CAST(floor(runtime_seconds) AS BIGINT) % 3600) // 60,
            CAST(floor(runtime_seconds) AS BIGINT) % 60) END AS runtime_text,
       categories, years, sets, cards, errors
FROM r
"""
RUN_COMPARISON_SQL = """
WITH s AS (""" + RUN_STATS_SQL + """),
ok AS (SELECT * FROM s WHERE ended_at IS NOT NULL AND runtime_seconds > 0)
SELECT (SELECT count(*) FROM s) AS runs, (SELECT count(*) FROM ok) AS successful,
       (SELECT run_id FROM ok ORDER BY runtime_seconds, run_id LIMIT 1) AS fastest_run_id,
       (SELECT run_id FROM ok ORDER BY runtime_seconds DESC, run_id LIMIT 1) AS slowest_run_id,
       CASE WHEN (SELECT count(*) FROM ok) >= 2 THEN
            (SELECT (max(runtime_seconds) - min(runtime_seconds)) / max(runtime_seconds) * 100.0 FROM ok) END
         AS improvement_pct,
       (SELECT max(cards / runtime_seconds) FROM ok) AS best_cards_per_second
"""
