"""Audit-log and telemetry jobs over a table folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import audit as A
from slabstat.operators import telemetry as TM
from slabstat.operators.dimensions import stable_id
from slabstat.plans.feed import write_table
from slabstat.session import new_store
from slabstat.sources.tables import SPECS, read_table

AUDIT_AS_OF = datetime(2024, 12, 30, tzinfo=timezone.utc)
METRICS_AS_OF = datetime(2024, 12, 29, 6, tzinfo=timezone.utc)
DEFAULT_FRAGMENT = {"items": 42, "nested": {"level1": "value1"}}
RECENT_AUDIT_COLUMNS = ["id", "level", "operation", "status", "error_message", "created_at"]


def _audit(spark, root):
    return read_table(spark, root, "audit_logs")


def _spans(spark, root):
    return read_table(spark, root, "span_events")


def _samples(spark, root):
    return read_table(spark, root, "metric_samples")


def audit_ingest_job(spark: SparkSession, root: str, store: str | None = None,
                     batch: str | None = None) -> DataFrame:
    """Normalise one batch of raw audit events: accepted rows go to the audit
    table and to JSON-lines files, the rest to quarantine with the reason.
    Each batch has a folder of its own, named by ``batch`` or by a digest of
    its rows, so a repeated run replaces its own files. Returns the batch."""
    store = store or new_store(spark, "audit")
    raw = _audit(spark, root)
    if batch is None:
        n, digest = raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
        batch = f"{n}-{digest or 0}"
    ok, bad = A.audit_ingest(raw)
    ok.write.mode("overwrite").parquet(f"{store}/audit_logs/batch={batch}")
    stored = spark.read.schema(ok.schema).parquet(f"{store}/audit_logs/batch={batch}")
    A.audit_json_lines(stored).write.mode("overwrite").text(f"{store}/audit_jsonl/batch={batch}")
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine/batch={batch}")
    return stored


def audit_file_scan_job(spark: SparkSession, lines_path: str) -> DataFrame:
    """Rows from audit log files (text lines) under ``lines_path``."""
    return A.audit_file_scan(spark.read.text(lines_path))


def audit_level_summary_job(spark: SparkSession, root: str, as_of: datetime = AUDIT_AS_OF) -> DataFrame:
    return A.audit_level_summary(_audit(spark, root), as_of)


def slow_operations_job(spark: SparkSession, root: str) -> DataFrame:
    return A.slow_operations(_audit(spark, root))


def recent_audit_job(spark: SparkSession, root: str, as_of: datetime = AUDIT_AS_OF) -> DataFrame:
    return A.recent_audit(_audit(spark, root), as_of).select(*RECENT_AUDIT_COLUMNS)


def failed_operations_job(spark: SparkSession, root: str) -> DataFrame:
    return A.failed_operations(_audit(spark, root)).select(*RECENT_AUDIT_COLUMNS)


def constraint_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return A.constraint_errors(_audit(spark, root)).select(*RECENT_AUDIT_COLUMNS)


def json_contains_job(spark: SparkSession, root: str, fragment=None) -> DataFrame:
    frag = DEFAULT_FRAGMENT if fragment is None else fragment
    return A.json_contains(_audit(spark, root), frag).select("id", "context")


def json_has_job(spark: SparkSession, root: str, key: str = "url") -> DataFrame:
    return A.json_has(_audit(spark, root), key).select("id")


def json_path_filter_job(spark: SparkSession, root: str, path: str = "nested.level1",
                         value: str = "value1") -> DataFrame:
    return A.json_path_filter(_audit(spark, root), path, value).select("id")


def query_log_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the audit log read as the service's call log."""
    return A.query_log_summary(_audit(spark, root))


def player_search_job(spark: SparkSession, root: str, value: str = "rowan castellano",
                      mode: str = "equal") -> DataFrame:
    return A.player_search(read_table(spark, root, "cards"), value, mode).select("id", "player", "card_uid")


def cert_lookup_job(spark: SparkSession, root: str, digits: str | None = None) -> DataFrame:
    cards = read_table(spark, root, "cards")
    if digits is None:
        # The default lookup value is one row derived from the data itself.
        first = F.broadcast(A.first_cert_digits(cards))
        keyed = cards.filter(F.col("cert_number").isNotNull()).withColumn(
            "digits", F.regexp_replace("cert_number", "[^0-9]", ""))
        return keyed.join(first, "digits", "left_semi").select("id", "cert_number")
    return A.cert_lookup(cards, digits).select("id", "cert_number")


def search_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return A.search_keys(read_table(spark, root, "cards"))


def operation_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.operation_spans(_spans(spark, root)).drop("start_seq")


def audit_trail_job(spark: SparkSession, root: str, store: str | None = None, batch: str = "steps") -> DataFrame:
    """Turn the timed steps into audit rows and add them to the store's audit
    log as one batch. A repeated run replaces its own batch, so no row comes
    twice. Checkpoints keep their name and time in the JSON context."""
    store = store or new_store(spark, "audit")
    trail = write_table(TM.audit_trail(_spans(spark, root)), f"{store}/audit_trail/batch={batch}")
    known = {"id": stable_id(F.lit("span"), "seq"),
             "context": F.when(F.col("elapsed_ms").isNotNull(),
                               F.to_json(F.struct(F.col("operation").alias("checkpoint"), "elapsed_ms")))}
    log = [known.get(f.name, F.col(f.name) if f.name in trail.columns else F.lit(None)).cast(f.dataType).alias(f.name)
           for f in SPECS["audit_logs"].schema]
    trail.select(*log).write.mode("overwrite").parquet(f"{store}/audit_logs/batch={batch}")
    return trail


def profile_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.profile_summary(TM.operation_spans(_spans(spark, root)))


def bottlenecks_job(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    return TM.bottlenecks(TM.profile_summary(TM.operation_spans(_spans(spark, root))), threshold)


def run_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.run_stats(_spans(spark, root))


def run_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.run_comparison(TM.run_stats(_spans(spark, root)))


def labelled_counters_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.labelled_counters(_samples(spark, root))


def duration_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return TM.duration_histogram(_samples(spark, root))


def recent_metrics_job(spark: SparkSession, root: str, as_of: datetime = METRICS_AS_OF) -> DataFrame:
    return TM.recent_metrics(_samples(spark, root), as_of)


def run_report_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One JSON document per crawl run: run statistics, the summary of the
    metric samples taken during the run, the step profile and the
    bottlenecks. Written as JSON lines under the store; returns the written
    documents."""
    store = store or new_store(spark, "run_report")
    spans = _spans(spark, root)
    stats = TM.run_stats(spans)
    profile = TM.profile_summary(TM.operation_spans(spans))
    metrics = TM.run_metric_summary(stats, _samples(spark, root))
    prof = (profile.groupBy("run_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("percentage"), F.col("name"),
                                                      F.col("total_calls"), F.col("total_ms"),
                                                      F.col("avg_ms"), F.col("min_ms"),
                                                      F.col("max_ms"))), False).alias("profile")))
    report = (stats.join(prof, "run_id", "left").join(metrics, "run_id", "left")
              .withColumn("bottlenecks", F.filter("profile", lambda p: p["percentage"] >= 10.0)))
    report.write.mode("overwrite").json(f"{store}/reports")
    return spark.read.json(f"{store}/reports")
