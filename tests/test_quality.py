import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slabstat.operators import quality as Q
from slabstat.plans import quality as J

SQL_CASES = [
    ("orphan_check", J.orphan_check_job, Q.ORPHAN_CHECK_SQL),
    ("unique_check", J.unique_check_job, Q.UNIQUE_CHECK_SQL),
    ("constraint_check", J.constraint_check_job, Q.CONSTRAINT_CHECK_SQL),
    ("format_check", J.format_check_job, Q.FORMAT_CHECK_SQL),
    ("schema_contract", J.schema_contract_job, Q.SCHEMA_CONTRACT_SQL),
    ("validation_summary", J.validation_summary_job, Q.VALIDATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, name, job, sql, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, root), sql, root)


def test_rules_edge_values(spark):
    years = spark.createDataFrame([(y,) for y in (1799, 1800, 2100, 2101, None)], "year int")
    valid, bad = Q.split_by_rules(years, "years")
    assert sorted(r.year for r in bad.collect()) == [1799, 2101]
    pops = spark.createDataFrame([(5, 4), (5, 5), (5, None), (-1, 3)], "count bigint, total_graded bigint")
    valid, bad = Q.split_by_rules(pops, "populations")
    got = sorted((r["count"], r.total_graded, tuple(r.broken_rules)) for r in bad.collect())
    assert got == [(-1, 3, ("populations_count",)), (5, 4, ("populations_total_graded",))]
    assert valid.count() == 2


def test_format_rules_edges(spark):
    feed = spark.createDataFrame([("1952", "10"), ("1952 ", "9.5"), ("52", "9.55"), (None, "AUTH"),
                                  ("1952\n", None)], "year string, tag_grade string")
    grades = spark.createDataFrame([("10",)], "grade_label string")
    got = {r.rule: (r.checked, r.violations) for r in Q.format_check(feed, grades).collect()}
    assert got == {"feed_year": (4, 3), "feed_grade": (4, 2), "grade_label": (1, 0)}


def test_schema_contract_reports_missing(spark, scratch):
    cats = spark.createDataFrame([(1, "a")], "id bigint, name string")
    cats.write.parquet(os.path.join(scratch, "categories.parquet"))
    present = J.stored_columns(spark, scratch, ["categories", "cards"])
    got = sorted(tuple(r) for r in Q.schema_contract(spark, present, ["categories", "cards"]).collect())
    assert ("cards", None, "warning") in got
    assert ("categories", "is_active", "warning") in got
    assert all(t == "categories" or c is None for t, c, _ in got)


def test_lineage_and_integrity_run(spark, root):
    lin = J.lineage_check_job(spark, root).collect()
    assert len(lin) == 4 and all(r.severity == "warning" for r in lin)
    out = J.integrity_validation_job(spark, root)
    last = out.filter(F.col("kind") == "summary").collect()
    assert len(last) == 1


def test_written_tables_report_repeats_orphans_and_broken_rules(spark):
    """Tables made up for the test: each fault stands once or twice."""
    import json
    from datetime import datetime

    from slabstat.sources.tables import SPECS
    at = datetime(2024, 1, 1)
    make = lambda name, rows: spark.createDataFrame(rows, SPECS[name].schema)
    tables = {n: make(n, []) for n in SPECS}
    tables["categories"] = make("categories", [(1, "Golf", None, True, at, None, None)] * 2)
    year = ("Golf", "1999", "u", True, at)
    tables["years_index"] = make("years_index", [year, year, year, ("Golf", "1999", "v", True, at), ("Chess", "99", "u", True, at)])
    tables["category_totals"] = make("category_totals", [(1, 2, None, -1, at), (7, 1, 1, 1, at)])
    roll = ("sport", "Golf", None, None, None, {"num_sets": 1.0}, at)
    tables["totals_rollups"] = make("totals_rollups", [roll, roll, ("world", "Golf", "19", None, None, {}, at)])
    tables["population_reports"] = make("population_reports", [(None, "c", g, at, n, t, at, at, "2024_01")
                                                               for g, n, t in (("9", 2, 1), ("8", 2, None), ("7", -1, None))])
    failures = Q.written_failures(tables)
    report = {(r.table_name, r.check): r.violations for r in Q.written_tables_check(failures).collect()}
    assert len(report) == 25
    assert {k: n for k, n in report.items() if n} == {
        ("years_index", "unique"): 3, ("years_index", "parent"): 1, ("years_index", "rule"): 1,
        ("category_totals", "parent"): 1, ("category_totals", "rule"): 1,
        ("totals_rollups", "unique"): 1, ("totals_rollups", "rule"): 1, ("population_reports", "rule"): 2}
    chess = [r.failed for r in failures.collect() if json.loads(r.row).get("sport") == "Chess"]
    assert chess == [{"parent": 1, "rule": 1}]
