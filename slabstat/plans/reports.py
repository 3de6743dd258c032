"""Report jobs: read the core tables from a folder and run one report.

Each function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, and returns the result DataFrame without
running it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.functions.columns import month_label
from slabstat.operators import reports as R
from slabstat.operators.timeline import population_timeline
from slabstat.session import new_store
from slabstat.sources import monthly
from slabstat.sources.tables import read_table
from slabstat.streaming.streams import read_version, versions


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def latest_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_snapshot(*_t(spark, root, "populations", "snapshots"))


def current_populations_report(spark: SparkSession, root: str) -> DataFrame:
    return R.current_populations(*_t(spark, root, "cards", "sets", "years", "categories",
                                     "populations", "grades", "snapshots"))


def sport_overview_report(spark: SparkSession, root: str) -> DataFrame:
    return R.sport_overview(*_t(spark, root, "categories", "years", "sets", "cards"))


def grade_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    return R.grade_distribution(*_t(spark, root, "populations", "grades", "snapshots"))


def set_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return R.set_performance(*_t(spark, root, "sets", "years", "categories", "cards",
                                 "populations", "snapshots"))


def player_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return R.player_analysis(*_t(spark, root, "cards", "sets", "years", "categories",
                                 "populations", "snapshots"))


def monthly_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_trend(*_t(spark, root, "snapshots", "populations", "cards", "sets",
                               "years", "categories"))


def grade_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    return R.grade_statistics(*_t(spark, root, "populations", "grades", "snapshots"))


def population_change_report(spark: SparkSession, root: str) -> DataFrame:
    return R.population_change(*_t(spark, root, "populations", "snapshots", "cards"))


def population_timeline_report(spark: SparkSession, root: str) -> DataFrame:
    return population_timeline(*_t(spark, root, "populations", "snapshots", "grades", "cards", "categories"))


def card_count_report(spark: SparkSession, root: str) -> DataFrame:
    return R.card_count(*_t(spark, root, "cards", "sets", "years", "categories"))


def common_grades_report(spark: SparkSession, root: str) -> DataFrame:
    return R.common_grades(*_t(spark, root, "grades", "populations", "cards", "sets", "years",
                               "categories"))


def player_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    return R.player_inventory(*_t(spark, root, "cards", "sets", "years", "populations", "grades"))


def card_history_report(spark: SparkSession, root: str) -> DataFrame:
    return R.card_history(*_t(spark, root, "snapshots", "populations", "cards", "sets", "years",
                              "grades"))


def set_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    return R.set_comparison(*_t(spark, root, "sets", "years", "categories", "cards",
                                "populations", "grades", "snapshots"))


def table_counts_report(spark: SparkSession, root: str) -> DataFrame:
    names = ("categories", "years", "sets", "cards", "grades", "snapshots", "populations")
    return R.table_counts(**{n: read_table(spark, root, n) for n in names})


def totals_rollup_report(spark: SparkSession, root: str, store: str | None = None,
                         as_of: datetime | None = None) -> DataFrame:
    """Totals at every scope. The per-sport, per-year and per-set totals and
    the rollup rows (metrics as a map) are upserted into the stored totals
    tables: those in ``root`` when present, written to ``store``."""
    store = store or new_store(spark, "totals")
    tree = R.card_totals_tree(*_t(spark, root, "categories", "years", "sets", "cards", "populations", "snapshots"))
    tree.write.mode("overwrite").parquet(f"{store}/_cards")
    tree = spark.read.parquet(f"{store}/_cards")
    R.totals_per_set(tree).write.mode("overwrite").parquet(f"{store}/_sets")
    return write_totals(spark, root, store, tree, spark.read.parquet(f"{store}/_sets"), as_of)


def write_totals(spark: SparkSession, root: str, store: str, tree: DataFrame, per_set: DataFrame,
                 as_of: datetime | None = None) -> DataFrame:
    """Upsert the four totals tables from totals per card and per set; returns
    the totals at every scope. Cards of a set that share a name share a row of
    totals_rollups."""
    from slabstat.operators import dimensions as D
    from slabstat.sources.tables import SPECS, table_exists
    as_of = as_of or datetime.now(timezone.utc)
    R.rollup_rows(tree, per_set).write.mode("overwrite").parquet(f"{store}/_rollup")
    rollup = spark.read.parquet(f"{store}/_rollup")

    def stored(name):
        return (read_table(spark, root, name) if table_exists(spark, root, name)
                else spark.createDataFrame([], SPECS[name].schema))

    for name, key, batch in zip(("category_totals", "year_totals", "set_totals"),
                                ("category_id", "year_id", "set_id"), R.totals_by_ids(per_set)):
        D.upsert_totals(stored(name), batch, key, as_of).write.mode("overwrite").parquet(
            f"{store}/{name}.parquet")
    counts = ("num_sets", "num_cards", "total_items", "total_graded")
    named = rollup.groupBy("scope", "sport", "year", "set_title", "card_name").agg(
        F.max("num_sets").alias("num_sets"), *[F.sum(c).alias(c) for c in counts[1:]])
    metrics = F.create_map(*[x for c in counts for x in (F.lit(c), F.col(c).cast("double"))])
    rows = named.select("scope", "sport", "year", "set_title", "card_name", metrics.alias("metrics"),
                        F.lit(0).alias("_seq"))
    D.upsert_totals_rollups(stored("totals_rollups"), rows, "_seq", as_of).write.mode(
        "overwrite").parquet(f"{store}/totals_rollups.parquet")
    return rollup.drop("card_name")


def refresh_population_reports(spark: SparkSession, root: str, store: str | None = None,
                               as_of: datetime | None = None,
                               history: str | None = None) -> tuple[DataFrame, str]:
    """Flatten populations into the monthly-partitioned history.

    With ``history`` naming an existing history folder, the rows are merged
    into it: only the months present are rewritten, stored keys keep their
    created_at and get updated_at = as_of. Otherwise a new history is written
    under ``store`` (a fresh folder in the shared folder by default).
    Quarantined rows go to ``<store>/_quarantine``. Returns the rows of the
    history and its folder."""
    store = store or new_store(spark, "population_reports")
    as_of = as_of or datetime.now(timezone.utc)
    valid, bad = R.population_reports(*_t(spark, root, "populations", "grades", "snapshots"))
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine")
    if history is not None and monthly.exists(spark, history):
        path = history
        upsert_population_reports(spark, path, valid, as_of)
    else:
        path = f"{store}/population_reports"
        stamped = (valid.withColumn("created_at", F.lit(as_of))
                   .withColumn("updated_at", F.lit(as_of)))
        monthly.write_months(stamped, path)
    written = monthly.read_months(spark, path)
    return (written.select("card_uid", "grade_label", "snapshot_date", "population_count",
                           "total_graded", "snapshot_month"), path)


def population_report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_population_reports(spark, root)[0]


def _of(populations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Counts of the given snapshots; their ids reach the scan as a filter."""
    return populations.filter(F.col("snapshot_id").isin([r.id for r in snapshots.select("id").distinct().collect()]))


def follow_history(spark: SparkSession, history: str, populations: DataFrame, grades: DataFrame,
                   snapshots: DataFrame, as_of: datetime | None = None) -> list[str]:
    """Bring the monthly history in ``history`` up to date and return the
    months rewritten. A digest per month, kept beside the history, tells which
    months have other counts than at the last run; the rest is neither built nor
    written, so its rows keep their updated_at. The digests are stored last: a
    run that failed is simply done again. Rows that break the count rules stay
    out, as in `refresh_population_reports`."""
    as_of = as_of or datetime.now(timezone.utc)
    digests = f"{history}/_digests"
    found = R.month_digests(populations, grades, snapshots).collect()  # one row per month
    stored = read_version(spark, digests)
    known = set() if stored is None else {tuple(r) for r in stored.collect()}
    months = sorted(r.snapshot_month for r in found if tuple(r) not in known)
    exists = monthly.exists(spark, history)
    if exists and not months:
        return []
    changed = snapshots.filter(month_label("captured_at").isin(months))
    valid, _ = R.population_reports(_of(populations, changed), grades, changed)
    if exists:
        upsert_population_reports(spark, history, valid, as_of)
    else:
        monthly.write_months(valid.withColumn("created_at", F.lit(as_of)).withColumn("updated_at", F.lit(as_of)), history)
    names = {r.snapshot_month for r in found}
    rows = [tuple(r) for r in found] + [r for r in known if r[0] not in names]
    version = (versions(spark, digests) or [-1])[-1] + 1
    spark.createDataFrame(rows, "snapshot_month string, rows long, digest decimal(30,0)").coalesce(1) \
        .write.mode("overwrite").parquet(f"{digests}/v={version:012d}")
    return months


HISTORY_COLUMNS = ["card_uid", "grade_label", "snapshot_date", "population_count", "total_graded", "snapshot_month"]


def report_history_follow_job(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """The report history after the latest snapshot. The history in ``history``
    is brought up to date; without any, it is first built from the snapshots
    before the latest."""
    history = history or new_store(spark, "report-history")
    populations, grades, snapshots = _t(spark, root, "populations", "grades", "snapshots")
    if not monthly.exists(spark, history):
        newest = snapshots.agg(F.max("captured_at")).first()[0]
        earlier = snapshots.filter(F.col("captured_at") < F.lit(newest))
        follow_history(spark, history, _of(populations, earlier), grades, earlier)
    follow_history(spark, history, populations, grades, snapshots)
    return monthly.read_months(spark, history).select(*HISTORY_COLUMNS)


def reports_between_job(spark: SparkSession, root: str,
                        start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
                        end: datetime = datetime(2024, 12, 31, tzinfo=timezone.utc),
                        history: str | None = None) -> DataFrame:
    """Population report rows with snapshot_date in [start, end]; only the
    monthly partitions that can hold the range are read. ``history`` names a
    stored history, which is read as it is; without one, the snapshots in the
    range are flattened first."""
    if history is None:
        history = new_store(spark, "reports-between")
        populations, grades, snapshots = _t(spark, root, "populations", "grades", "snapshots")
        within = snapshots.filter(F.col("captured_at").between(F.lit(start), F.lit(end)))
        follow_history(spark, history, _of(populations, within), grades, within)
    return monthly.read_between(spark, history, start, end).select(*HISTORY_COLUMNS)


def upsert_population_reports(spark: SparkSession, path: str, batch: DataFrame, as_of) -> DataFrame:
    """Merge a batch of report rows into the monthly history at ``path``:
    matched keys take both counts, keep created_at and get updated_at =
    as_of; new keys get both stamps. Only the months the batch touches are
    read and rewritten; the merged months are checkpointed first so the
    rewrite never reads the files it replaces."""
    from slabstat.operators.merge import KEEP, TOUCH, merge
    from slabstat.session import shared_dir
    shared_dir(spark)
    key = ["card_uid", "grade_label", "snapshot_date"]
    months = [r[0] for r in batch.select("snapshot_month").distinct().collect()]  # one short label a month
    target = monthly.read_months(spark, path).filter(F.col("snapshot_month").isin(months))
    staged = batch.withColumn("created_at", F.lit(as_of).cast("timestamp"))
    merged = merge(target.select(*monthly.REPORT_COLUMNS), staged, key,
                   {"created_at": KEEP, "updated_at": TOUCH}, as_of=as_of,
                   insert_defaults={"updated_at": F.lit(as_of).cast("timestamp")})
    merged = merged.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy_MM"))
    monthly.write_months(merged.checkpoint(eager=True), path)
    return monthly.read_months(spark, path).select(*[c for c in monthly.REPORT_COLUMNS
                                                     if c != "snapshot_month"])
