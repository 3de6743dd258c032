import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from slabstat.operators import reports as R
from slabstat.operators.timeline import POPULATION_TIMELINE_SQL
from slabstat.plans import reports as J
from slabstat.sources import monthly
from slabstat.sources.tables import read_table

CASES = [
    ("latest_snapshot", J.latest_snapshot_report, R.LATEST_SNAPSHOT_SQL, None),
    ("current_populations", J.current_populations_report, R.CURRENT_POPULATIONS_SQL, None),
    ("sport_overview", J.sport_overview_report, R.SPORT_OVERVIEW_SQL, ["total_cards", "sport"]),
    ("grade_distribution", J.grade_distribution_report, R.GRADE_DISTRIBUTION_SQL,
     ["total_population", "grade_label"]),
    ("set_performance", J.set_performance_report, R.SET_PERFORMANCE_SQL, None),
    ("player_analysis", J.player_analysis_report, R.PLAYER_ANALYSIS_SQL,
     ["total_population", "player", "sport"]),
    ("monthly_trend", J.monthly_trend_report, R.MONTHLY_TREND_SQL, ["month", "sport"]),
    ("grade_statistics", J.grade_statistics_report, R.GRADE_STATISTICS_SQL, ["grade_label"]),
    ("population_change", J.population_change_report, R.POPULATION_CHANGE_SQL, None),
    ("population_timeline", J.population_timeline_report, POPULATION_TIMELINE_SQL, None),
    ("card_count", J.card_count_report, R.CARD_COUNT_SQL, None),
    ("common_grades", J.common_grades_report, R.COMMON_GRADES_SQL, ["grade_label"]),
    ("player_inventory", J.player_inventory_report, R.PLAYER_INVENTORY_SQL, ["year", "set_name"]),
    ("card_history", J.card_history_report, R.CARD_HISTORY_SQL, ["captured_at", "grade_label"]),
    ("set_comparison", J.set_comparison_report, R.SET_COMPARISON_SQL, None),
    ("table_counts", J.table_counts_report, R.TABLE_COUNTS_SQL, None),
    ("totals_rollup", J.totals_rollup_report, R.TOTALS_ROLLUP_SQL, None),
    ("population_report_refresh", J.population_report_refresh_job, R.POPULATION_REPORTS_SQL, None),
    ("report_history_follow", J.report_history_follow_job, R.POPULATION_REPORTS_SQL, None),
    ("reports_between", J.reports_between_job, R.REPORTS_BETWEEN_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, job, sql, order, sf):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, root), sql, root, ordered_by=order)


def test_rollup_levels_add_up(spark, root):
    rows = J.totals_rollup_report(spark, root).collect()
    by = {}
    for r in rows:
        by.setdefault(r.scope, []).append(r)
    parent_of = {"card": ("set", lambda r: (r.sport, r.year, r.set_title)),
                 "set": ("year", lambda r: (r.sport, r.year)),
                 "year": ("sport", lambda r: (r.sport,))}
    key_of = {"set": lambda r: (r.sport, r.year, r.set_title), "year": lambda r: (r.sport, r.year),
              "sport": lambda r: (r.sport,)}
    for child, (parent, key) in parent_of.items():
        sums = {}
        for r in by[child]:
            s = sums.setdefault(key(r), [0, 0])
            s[0] += r.num_cards
            s[1] += r.total_graded
        for p in by[parent]:
            assert sums[key_of[parent](p)] == [p.num_cards, p.total_graded], (parent, p)


def test_results_do_not_depend_on_partitioning(spark, odd_root):
    from oracle import normalize
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [normalize(j(spark, odd_root).collect()) for j in
               (J.grade_distribution_report, J.population_change_report, J.totals_rollup_report)]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [normalize(j(spark, odd_root).collect()) for j in
                (J.grade_distribution_report, J.population_change_report, J.totals_rollup_report)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_refresh_into_existing_history_keeps_created_at(spark, small_root, scratch):
    from datetime import datetime, timezone
    from slabstat.sources import monthly
    first = datetime(2025, 1, 1, tzinfo=timezone.utc)
    later = datetime(2025, 2, 1, tzinfo=timezone.utc)
    _, path = J.refresh_population_reports(spark, small_root, store=scratch + "/a", as_of=first)
    before = monthly.read_months(spark, path).count()
    J.refresh_population_reports(spark, small_root, store=scratch + "/b", as_of=later, history=path)
    after = monthly.read_months(spark, path)
    assert after.count() == before
    assert after.filter(F.col("created_at") != F.lit(first)).count() == 0
    assert after.filter(F.col("updated_at") != F.lit(later)).count() == 0


def test_totals_rollup_writes_totals_tables(spark, small_root, scratch):
    out = J.totals_rollup_report(spark, small_root, store=scratch + "/totals")
    n_sports = out.filter(F.col("scope") == "sport").count()
    rollups = spark.read.parquet(scratch + "/totals/totals_rollups.parquet")
    assert rollups.count() == out.count()
    assert rollups.filter(F.size("metrics") != 4).count() == 0
    cats = spark.read.parquet(scratch + "/totals/category_totals.parquet")
    assert cats.count() >= 1 and cats.filter(F.col("last_updated").isNull()).count() == 0
    assert n_sports >= 1


def test_views_answer_sql(spark, small_root):
    from slabstat.sources.tables import register_views
    names = register_views(spark, small_root)
    assert {"cards", "populations", "grades", "snapshots"} <= set(names)
    n = spark.sql("SELECT count(*) AS n FROM populations p JOIN grades g ON g.id = p.grade_id").first().n
    assert n > 0


def test_only_months_with_other_counts_are_rewritten(spark, root, scratch):
    history = scratch + "/history"
    populations, grades, snapshots = [read_table(spark, root, t) for t in ("populations", "grades", "snapshots")]
    months = J.follow_history(spark, history, populations, grades, snapshots)
    assert len(months) > 1
    files = lambda: set(monthly.read_months(spark, history).inputFiles())
    first = files()
    # The same rows in another order and layout are no change.
    assert J.follow_history(spark, history, populations.repartition(3, "count"), grades, snapshots) == []
    assert files() == first
    # One count made up for the test changes one month.
    one = snapshots.orderBy("captured_at").join(populations.select(F.col("snapshot_id").alias("id")), "id", "left_semi").first()
    at = populations.filter(F.col("snapshot_id") == one.id).agg(F.min("card_uid")).first()[0]
    hit = (F.col("snapshot_id") == one.id) & (F.col("card_uid") == at)
    altered = populations.withColumn("count", F.when(hit, F.lit(0)).otherwise(F.col("count")))
    month = one.captured_at.strftime("%Y_%m")
    assert J.follow_history(spark, history, altered, grades, snapshots) == [month]
    assert {f.split("snapshot_month=")[1][:7] for f in files() - first} == {month}
    got = J.reports_between_job(spark, "no tables are read", history=history)
    want = R.population_reports(altered, grades, snapshots)[0].filter(
        "snapshot_date BETWEEN TIMESTAMP'2024-01-01' AND TIMESTAMP'2024-12-31'").select(*got.columns)
    assert got.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
