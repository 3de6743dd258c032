"""Validation jobs over a table folder."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from slabstat.operators import feed as FD
from slabstat.operators import quality as Q
from slabstat.plans import refresh, reports
from slabstat.session import new_store, shared_dir
from slabstat.sources import monthly
from slabstat.sources.tables import CORE_TABLES, read_table, table_path

CONTRACT_TABLES = CORE_TABLES + ("audit_logs",)


def _tables(spark, root, names=CORE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def orphan_check_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Count orphans per link and write each link's orphan rows to a
    quarantine folder."""
    store = store or new_store(spark, "orphans")
    t = _tables(spark, root)
    for child, col, parent, pcol in Q.FOREIGN_KEYS:
        (Q.orphan_rows(t[child], col, t[parent], pcol)
         .write.mode("overwrite").parquet(f"{store}/{child}.{col}"))
    return Q.orphan_check(t)


def lineage_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Natural-key lineage of the discovery tables built from the feed."""
    feed = read_table(spark, root, "grade_row_feed")
    rows, _ = FD.grade_row_merge(feed)
    tables = {"categories": read_table(spark, root, "categories"),
              "years_index": FD.years_index(feed), "sets_per_year": FD.sets_per_year(feed),
              "cards_per_set": FD.cards_per_set(feed), "card_grade_rows": rows}
    return Q.lineage_check(tables)


def written_tables_check_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the discovery, totals and report jobs and check the tables that they
    write. Failing rows go to a quarantine table with the checks they fail."""
    store = store or new_store(spark, "written-tables")
    refresh.discovery_ingest_job(spark, root, store)
    reports.totals_rollup_report(spark, root, store)
    _, history = reports.refresh_population_reports(spark, root, store)
    tables = _tables(spark, root, ("categories", "years", "sets"))
    tables |= _tables(spark, store, refresh.DISCOVERY + ("category_totals", "year_totals", "set_totals", "totals_rollups"))
    tables["population_reports"] = monthly.read_months(spark, history)
    quarantine = f"{store}/written_tables_quarantine"
    Q.written_failures(tables).write.parquet(quarantine)
    return Q.written_tables_check(spark.read.parquet(quarantine))


def unique_check_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.unique_check(_tables(spark, root))


def constraint_check_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Violations per rule; valid and quarantined rows of each checked table
    are written under the store."""
    store = store or new_store(spark, "rules")
    t = _tables(spark, root, ("years", "sets", "populations", "audit_logs"))
    for name, df in t.items():
        valid, bad = Q.split_by_rules(df, name)
        valid.write.mode("overwrite").parquet(f"{store}/{name}/valid")
        bad.write.mode("overwrite").parquet(f"{store}/{name}/quarantine")
    return Q.constraint_check(t)


def format_check_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.format_check(read_table(spark, root, "grade_row_feed"), read_table(spark, root, "grades"))


def stored_columns(spark: SparkSession, root: str, names) -> dict[str, list[str] | None]:
    """Column names of each stored table from its file footers; None when absent."""
    out = {}
    for n in names:
        path = table_path(root, n)
        try:
            out[n] = spark.read.parquet(path).columns
        except AnalysisException:
            out[n] = None
    return out


def schema_contract_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.schema_contract(spark, stored_columns(spark, root, CONTRACT_TABLES), CONTRACT_TABLES)


def _run(spark, root):
    t = _tables(spark, root, CORE_TABLES + ("audit_logs",))
    return Q.validation_summary(
        Q.orphan_check(t), Q.unique_check(t), Q.constraint_check(t),
        Q.format_check(read_table(spark, root, "grade_row_feed"), t["grades"]),
        schema_contract_job(spark, root))


def validation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root)[1]


def integrity_validation_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All schema, orphan, uniqueness, rule and format checks: one finding per
    check, with the run summary (pass/fail) written beside them and appended
    as a final finding."""
    store = store or new_store(spark, "validation")
    findings, summary = _run(spark, root)
    shared_dir(spark)
    findings = findings.checkpoint(eager=True)
    summary.write.mode("overwrite").json(f"{store}/summary")
    s = spark.read.json(f"{store}/summary")
    tail = s.select(F.lit("summary").alias("kind"), F.lit("run").alias("check"),
                    F.lit(None).cast("string").alias("table_name"),
                    F.when(F.col("failed"), F.lit("error")).otherwise(F.lit("info")).alias("severity"),
                    F.col("errors").cast("bigint").alias("violations"), (~F.col("failed")).alias("passed"))
    return findings.unionByName(tail)
