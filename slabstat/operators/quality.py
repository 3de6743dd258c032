"""Data-quality checks over the stored tables.

Parquet enforces no key or rule, so every check looks at the rows. Each check
is a lazy DataFrame of findings; a validation run unions them and runs them
as one job. Severity follows the declared link or rule: broken foreign keys
and repeated keys are errors, text formats and natural-key lineage warnings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.functions.columns import FOUR_DIGITS, GRADE_PATTERN, full_match
from slabstat.sources.tables import FOREIGN_KEY_COLUMNS, SPECS

# Declared single-column links: (child table, column, parent table, column).
FOREIGN_KEYS = [
    ("years", "category_id", "categories", "id"),
    ("sets", "category_id", "categories", "id"),
    ("cards", "category_id", "categories", "id"),
    ("sets", "year_id", "years", "id"),
    ("cards", "year_id", "years", "id"),
    ("cards", "set_id", "sets", "id"),
    ("populations", "snapshot_id", "snapshots", "id"),
    ("populations", "card_uid", "cards", "card_uid"),
    ("populations", "grade_id", "grades", "id"),
]

# Natural keys checked for repeats.
NATURAL_KEYS = {
    "categories": ["name"], "years": ["category_id", "year"], "sets": ["year_id", "set_name"],
    "cards": ["card_uid"], "grades": ["grade_label"], "snapshots": ["captured_at"],
    "populations": ["snapshot_id", "card_uid", "grade_id"],
}

# Natural-key lineage of the discovery tables: (child, columns, parent, columns).
LINEAGE = [
    ("years_index", ["sport"], "categories", ["name"]),
    ("sets_per_year", ["sport", "year"], "years_index", ["sport", "year"]),
    ("cards_per_set", ["sport", "year", "set_title"], "sets_per_year", ["sport", "year", "set_title"]),
    ("card_grade_rows", ["sport", "year", "set_title", "card_name"], "cards_per_set",
     ["sport", "year", "set_title", "card_name"]),
]

LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]
STATUSES = ["SUCCESS", "FAILURE", "PARTIAL"]


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    """Declared row rules per table: (rule name, test). A test that is NULL
    (a NULL operand) passes."""
    c = F.col
    return {
        "years": [("years_year_range", c("year").between(1800, 2100))],
        "sets": [("sets_num_sets", c("num_sets") >= 0), ("sets_total_items", c("total_items") >= 0)],
        "populations": [("populations_count", c("count") >= 0),
                        ("populations_total_graded", c("total_graded") >= c("count"))],
        "audit_logs": [("audit_level", c("level").isin(LEVELS)),
                       ("audit_status", c("status").isin(STATUSES)),
                       ("audit_execution_time", c("execution_time_ms") >= 0)],
    }


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value matches no parent row; a NULL value never matches."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.join(keys, column, "left_anti")


def orphan_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One finding per declared link: child rows without a parent (a NULL
    value counts; repeats counted each time), severity error. Each child
    table is read once: it is left-joined to the distinct keys of each of its
    parents and all its links are counted in one aggregate."""
    parts = []
    children = {}
    for child, col, parent, pcol in FOREIGN_KEYS:
        children.setdefault(child, []).append((col, parent, pcol))
    for child, links in children.items():
        df = tables[child].select(*{col for col, _, _ in links})
        for i, (col, parent, pcol) in enumerate(links):
            keys = (tables[parent].select(F.col(pcol).alias(f"_k{i}")).distinct()
                    .withColumn(f"_hit{i}", F.lit(True)))
            df = df.join(keys, df[col] == keys[f"_k{i}"], "left")
        counts = df.agg(*[F.count_if(F.col(f"_hit{i}").isNull()).alias(f"n{i}")
                          for i in range(len(links))])
        rows = F.explode(F.array(*[F.struct(F.lit(f"{child}.{col}").alias("check"),
                                            F.lit(f"{parent}.{pcol}").alias("parent"),
                                            F.col(f"n{i}").cast("bigint").alias("violations"))
                                   for i, (col, parent, pcol) in enumerate(links)]))
        parts.append(counts.select(rows.alias("r")).select("r.*", F.lit("error").alias("severity")))
    return _union(parts)


def lineage_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Discovery rows whose natural-key parent row is missing, severity warning."""
    parts = []
    for child, cols, parent, pcols in LINEAGE:
        keys = tables[parent].select(*[F.col(p).alias(c) for c, p in zip(cols, pcols)]).distinct()
        n = tables[child].select(*cols).join(keys, cols, "left_anti").agg(
            F.count(F.lit(1)).alias("violations"))
        parts.append(n.select(F.lit(f"{child}({', '.join(cols)})").alias("check"),
                              F.lit(f"{parent}({', '.join(pcols)})").alias("parent"), "violations",
                              F.lit("warning").alias("severity")))
    return _union(parts)


def unique_check(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] = NATURAL_KEYS) -> DataFrame:
    """Per table: key values on two or more rows and the rows beyond the first
    of each. The whole key is compared at once; NULL parts equal NULL."""
    parts = []
    for name, key in keys.items():
        counts = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"),
                                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0))
                                .cast("bigint").alias("excess_rows"))
                     .select(F.lit(name).alias("table_name"), "duplicate_keys", "excess_rows",
                             F.lit("error").alias("severity")))
    return _union(parts)


def constraint_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per declared row rule (repeats counted each time)."""
    parts = []
    for table, rules in row_rules().items():
        aggs = [F.count_if(F.coalesce(~test, F.lit(False))).alias(name) for name, test in rules]
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
        parts.append(counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")
                     .select(F.lit(table).alias("table_name"), "rule",
                             F.col("violations").cast("bigint").alias("violations")))
    return _union(parts)


def split_by_rules(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the names of the rules they break)."""
    broken = F.array_compact(F.array(*[F.when(F.coalesce(~test, F.lit(False)), F.lit(name))
                                       for name, test in row_rules()[table]]))
    flagged = df.withColumn("broken_rules", broken)
    return (flagged.filter(F.size("broken_rules") == 0).drop("broken_rules"),
            flagged.filter(F.size("broken_rules") > 0))


def format_check(feed: DataFrame, grades: DataFrame) -> DataFrame:
    """Text formats: four-digit feed years, and grade labels of digits with at
    most one decimal place, in the feed and the grades table. Nothing is
    trimmed; NULL passes. The feed is read once for both of its rules."""
    def rule(c: str, pattern: str):
        col = F.col(c)
        return F.count(col), F.count_if(col.isNotNull() & ~full_match(col, pattern))

    y_checked, y_bad = rule("year", FOUR_DIGITS)
    g_checked, g_bad = rule("tag_grade", GRADE_PATTERN)
    f = feed.agg(y_checked.alias("yc"), y_bad.alias("yb"), g_checked.alias("gc"), g_bad.alias("gb"))
    l_checked, l_bad = rule("grade_label", GRADE_PATTERN)
    g = grades.agg(l_checked.alias("checked"), l_bad.alias("violations"))
    warn = F.lit("warning").alias("severity")
    feed_rows = F.explode(F.array(
        F.struct(F.lit("feed_year").alias("rule"), F.col("yc").alias("checked"), F.col("yb").alias("violations")),
        F.struct(F.lit("feed_grade").alias("rule"), F.col("gc").alias("checked"), F.col("gb").alias("violations"))))
    return _union([f.select(feed_rows.alias("r")).select("r.*", warn),
                   g.select(F.lit("grade_label").alias("rule"), "checked", "violations", warn)])


def schema_contract(spark: SparkSession, present: Mapping[str, Sequence[str] | None],
                    expected: Sequence[str]) -> DataFrame:
    """Expected tables and columns missing from the stored tables. A missing
    table is a warning (its columns are not checked); a missing foreign-key
    column an error; any other missing column a warning. ``present`` maps a
    table name to its stored column names, or None when the table is absent."""
    rows = []
    for table in expected:
        cols = present.get(table)
        if cols is None:
            rows.append((table, None, "warning"))
            continue
        for c in SPECS[table].columns:
            if c not in cols:
                rows.append((table, c, "error" if c in FOREIGN_KEY_COLUMNS else "warning"))
    return spark.createDataFrame(rows, "table_name string, column_name string, severity string")


def validation_summary(orphans: DataFrame, uniques: DataFrame, constraints: DataFrame,
                       formats: DataFrame, schema: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings of one validation run and its summary.

    A check with zero violations passes; otherwise it counts under its
    severity. Schema findings never pass. success_rate = passed / all x 100
    (0 with no checks); the run fails iff some error remains."""
    findings = _union([
        orphans.select(F.lit("orphan").alias("kind"), "check", F.lit(None).cast("string").alias("table_name"),
                       "severity", "violations"),
        uniques.select(F.lit("unique").alias("kind"), F.concat(F.col("table_name"), F.lit(" key"))
                       .alias("check"), "table_name", "severity",
                       F.col("duplicate_keys").alias("violations")),
        constraints.select(F.lit("rule").alias("kind"), F.col("rule").alias("check"), "table_name",
                           F.lit("error").alias("severity"), "violations"),
        formats.select(F.lit("format").alias("kind"), F.col("rule").alias("check"),
                       F.lit(None).cast("string").alias("table_name"), "severity", "violations"),
        schema.select(F.lit("schema").alias("kind"),
                      F.coalesce(F.concat_ws(".", "table_name", "column_name"), F.col("table_name"))
                      .alias("check"), "table_name", "severity",
                      F.lit(1).cast("bigint").alias("violations")),
    ]).withColumn("passed", F.col("violations") == 0)
    summary = findings.agg(
        F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed") & (F.col("severity") == "error")).alias("errors"),
        F.count_if(~F.col("passed") & (F.col("severity") == "warning")).alias("warnings"),
        F.count_if(~F.col("passed") & (F.col("severity") == "info")).alias("info"),
        F.count(F.lit(1)).alias("_all"))
    summary = summary.select(
        "passed", "errors", "warnings", "info",
        F.when(F.col("_all") == 0, F.lit(0.0))
        .otherwise(F.col("passed") * 100.0 / F.col("_all")).alias("success_rate"),
        (F.col("errors") > 0).alias("failed"))
    return findings, summary


def _written_rules() -> dict[str, Column]:
    """The test that every row of a table written by a job must pass."""
    c = F.col
    year = full_match("year", FOUR_DIGITS)
    counted = lambda *names: F.forall(F.array_compact(F.array(*names)), lambda n: n >= 0)
    return {
        "years_index": year, "sets_per_year": year, "cards_per_set": year,
        "card_grade_rows": F.coalesce(year, F.lit(True)) & full_match("tag_grade", GRADE_PATTERN),
        "totals_rollups": F.coalesce(year, F.lit(True)) & c("scope").isin("sport", "year", "set", "card"),
        "category_totals": counted("num_sets", "total_items", "total_graded"),
        "year_totals": counted("num_sets", "total_items", "total_graded"),
        "set_totals": counted("num_cards", "total_items", "total_graded"),
        "population_reports": (c("population_count") >= 0) & (c("population_count") <= c("total_graded")),
    }


def written_parents() -> dict[str, tuple[list[str], str, list[str]]]:
    """Parent of each written table that has one: (columns, parent, parent columns)."""
    lineage = {child: (cols, parent, pcols) for child, cols, parent, pcols in LINEAGE}
    totals = {name: ([col], parent, [pcol]) for name in ("category_totals", "year_totals", "set_totals")
              for col, parent, pcol in SPECS[name].parents}
    return lineage | totals


def written_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row, failed): every different failing row of the tables that
    jobs write, as JSON, with how many of its copies fail each check.

    unique: copies beyond the first of their key, where NULL equals NULL.
    parent: rows whose key columns stand in no parent row. rule: rows that
    break a row rule; a NULL operand passes. Only rows with a repeated key are
    grouped, by aggregation, so a key repeated without end stays small.
    """
    parents, broken, repeats = written_parents(), [], []
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
    for name, rule in _written_rules().items():
        table, key, label = tables[name], list(SPECS[name].key), F.lit(name).alias("table_name")
        broken.append(table.filter(~rule).select(label, text, F.lit("rule").alias("check")))
        if name in parents:
            cols, parent, pcols = parents[name]
            known = tables[parent].select(*[F.col(p).alias(c) for c, p in zip(cols, pcols)]).distinct()
            broken.append(table.join(known, cols, "left_anti").select(*table.columns)
                          .select(label, text, F.lit("parent").alias("check")))
        again = table.groupBy(*key).count().filter("count > 1").select(*[F.col(k).alias(f"again_{k}") for k in key])
        same = F.lit(True)
        for k in key:
            same = same & F.col(k).eqNullSafe(F.col(f"again_{k}"))
        repeats.append(table.join(again, same, "left_semi").select(label, text, F.to_json(F.struct(*key)).alias("key")))
    rows = _union(repeats).groupBy("table_name", "key", "row").agg(F.count("*").alias("n"))
    beyond = rows.join(rows.groupBy("table_name", "key").agg(F.min("row").alias("first")), ["table_name", "key"]).select(
        "table_name", "row", F.lit("unique").alias("check"),
        (F.col("n") - (F.col("row") == F.col("first")).cast("long")).alias("copies")).filter("copies > 0")
    counted = _union(broken).groupBy("table_name", "row", "check").agg(F.count("*").alias("copies")).unionByName(beyond)
    return counted.groupBy("table_name", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("check", "copies"))).alias("failed"))


def written_tables_check(failures: DataFrame) -> DataFrame:
    """Violations per written table and check, from `written_failures`. Broken
    discovery tables are warnings, as the site may list what it never shows."""
    discovery = {child for child, *_ in LINEAGE}
    checks = [(name, check, "warning" if name in discovery else "error") for name in _written_rules()
              for check in ("unique", "parent", "rule") if check != "parent" or name in written_parents()]
    found = failures.select("table_name", F.explode("failed").alias("check", "copies")) \
        .groupBy("table_name", "check").agg(F.sum("copies").alias("copies"))
    every = failures.sparkSession.createDataFrame(checks, "table_name string, check string, severity string")
    return every.join(found, ["table_name", "check"], "left").select(
        "table_name", "check", F.coalesce("copies", F.lit(0)).cast("long").alias("violations"), "severity")


# DuckDB statements of the check results over the tables registered as views.
ORPHAN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS \"check\", '{p}.{pc}' AS parent, count(*) AS violations, 'error' AS severity "
    f"FROM {c} WHERE {col} IS NULL OR {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in FOREIGN_KEYS)

UNIQUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
    f"CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS excess_rows, 'error' AS severity "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(k)})"
    for t, k in NATURAL_KEYS.items())

CONSTRAINT_CHECK_SQL = """
SELECT 'years' AS table_name, 'years_year_range' AS rule, count(*) FILTER (WHERE NOT (year BETWEEN 1800 AND 2100)) AS violations FROM years
UNION ALL SELECT 'sets', 'sets_num_sets', count(*) FILTER (WHERE num_sets < 0) FROM sets
UNION ALL SELECT 'sets', 'sets_total_items', count(*) FILTER (WHERE total_items < 0) FROM sets
UNION ALL SELECT 'populations', 'populations_count', count(*) FILTER (WHERE count < 0) FROM populations
UNION ALL SELECT 'populations', 'populations_total_graded', count(*) FILTER (WHERE total_graded < count) FROM populations
UNION ALL SELECT 'audit_logs', 'audit_level', count(*) FILTER (WHERE level NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')) FROM audit_logs
UNION ALL SELECT 'audit_logs', 'audit_status', count(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILURE', 'PARTIAL')) FROM audit_logs
UNION ALL SELECT 'audit_logs', 'audit_execution_time', count(*) FILTER (WHERE execution_time_ms < 0) FROM audit_logs
"""

FORMAT_CHECK_SQL = """
SELECT 'feed_year' AS rule, count(year) AS checked,
       count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_full_match(year, '[0-9]{4}')) AS violations,
       'warning' AS severity FROM grade_row_feed
UNION ALL SELECT 'feed_grade', count(tag_grade),
       count(*) FILTER (WHERE tag_grade IS NOT NULL AND NOT regexp_full_match(tag_grade, '[0-9]+(\\.[0-9])?')),
       'warning' FROM grade_row_feed
UNION ALL SELECT 'grade_label', count(grade_label),
       count(*) FILTER (WHERE grade_label IS NOT NULL AND NOT regexp_full_match(grade_label, '[0-9]+(\\.[0-9])?')),
       'warning' FROM grades
"""

SCHEMA_CONTRACT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS severity WHERE false
"""

VALIDATION_SUMMARY_SQL = """
WITH checks AS (
  SELECT severity, violations FROM (""" + ORPHAN_CHECK_SQL + """)
  UNION ALL SELECT severity, duplicate_keys FROM (""" + UNIQUE_CHECK_SQL + """)
  UNION ALL SELECT 'error', violations FROM (""" + CONSTRAINT_CHECK_SQL + """)
  UNION ALL SELECT severity, violations FROM (""" + FORMAT_CHECK_SQL + """)
)
SELECT count(*) FILTER (WHERE violations = 0) AS passed,
       count(*) FILTER (WHERE violations > 0 AND severity = 'error') AS errors,
       count(*) FILTER (WHERE violations > 0 AND severity = 'warning') AS warnings,
       CAST(0 AS BIGINT) AS info,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE violations = 0) * 100.0 / count(*) END AS success_rate,
       count(*) FILTER (WHERE violations > 0 AND severity = 'error') > 0 AS failed
FROM checks
"""
