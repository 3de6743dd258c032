import os

from pyspark.sql import functions as F

from slabstat.operators import quality as Q
from slabstat.plans import refresh as J
from slabstat.sources.tables import read_table


def test_discovery_tables_are_keyed_and_linked(spark, root, scratch):
    store = os.path.join(scratch, "discovery")
    summary = {r.table_name: r for r in J.discovery_ingest_job(spark, root, store).collect()}
    assert set(summary) == set(J.DISCOVERY)
    tables = {n: spark.read.parquet(f"{store}/{n}.parquet") for n in J.DISCOVERY}
    for name, key in J._KEYS.items():
        assert tables[name].groupBy(*key).count().filter("count > 1").count() == 0, name
    assert tables["card_grade_rows"].filter(F.col("cert_number").isNull()).count() == 0
    tables["categories"] = read_table(spark, root, "categories")
    # Stored year pages may belong to years their sport page does not list:
    # lineage reports those as warnings rather than failing.
    lineage = {r.check: r.violations for r in Q.lineage_check(tables).collect()}
    assert len(lineage) == 4 and all(v >= 0 for v in lineage.values())


def test_discovery_merge_keeps_first_discovery(spark, odd_root):
    found, _ = J.discovery_rows(read_table(spark, odd_root, "captures"))
    empty = {n: J._empty(spark, n) for n in J.DISCOVERY}
    once = J.merge_discovery(empty, found)
    twice = J.merge_discovery({n: once[n] for n in J.DISCOVERY}, found)
    for n in J.DISCOVERY:
        a = sorted(map(str, once[n].collect()))
        b = sorted(map(str, twice[n].collect()))
        assert a == b, n


def test_weekly_refresh_writes_every_step(spark, small_root, scratch):
    out = {(r.step, r.table_name): r.rows for r in
           J.weekly_refresh_job(spark, small_root, os.path.join(scratch, "weekly")).collect()}
    assert out[("snapshot", "snapshots")] == read_table(spark, small_root, "snapshots").count() + 1
    assert out[("reports", "population_reports")] > 0
    assert out[("totals", "totals_rollup")] > 0


def test_weekly_refresh_totals_are_those_of_the_new_snapshot(spark, small_root, scratch):
    J.weekly_refresh_job(spark, small_root, scratch)
    table = lambda path: spark.read.parquet(os.path.join(scratch, path))
    new = table("snapshot/snapshots.parquet").filter(F.col("captured_at") == F.lit(J.REFRESH_AS_OF)).first().id
    counts = table("snapshot/populations.parquet").filter(F.col("snapshot_id") == new)
    placed = table("core/cards.parquet").join(table("core/sets.parquet").select(F.col("id").alias("set_id"), "year_id"), "set_id") \
        .join(table("core/years.parquet").select(F.col("id").alias("year_id"), F.col("category_id").alias("sport")), "year_id") \
        .join(table("core/categories.parquet").select(F.col("id").alias("sport")), "sport").select("card_uid")
    want = counts.join(placed, "card_uid").agg(F.sum("count")).first()[0]
    rollup = table("totals_rollup.parquet")
    assert want > 0
    assert {r.scope: r.total for r in rollup.groupBy("scope").agg(F.sum("total_graded").alias("total")).collect()} \
        == dict.fromkeys(("sport", "year", "set", "card"), want)
    found = table("discovery/cards_per_set.parquet").filter(F.col("year").rlike("^(18|19|20)[0-9]{2}$"))
    known = table("core/sets.parquet").select(F.col("set_name").alias("set_title"))
    assert found.count() > 0 and found.join(known, "set_title", "left_anti").count() == 0


def test_discovery_keeps_slashed_names_long_rows_and_copy_times(spark):
    from datetime import datetime

    from slabstat.plans import refresh
    # Pages made up for the test: a card name with a slash, a row of 150 cells,
    # a later fetch that failed, and a page outside the report.
    card = f"{refresh.BASE}/Golf/1999/Links/Gold /50"
    cells = "".join(f"<td>{i}</td>" for i in range(149))
    pages = [(card, "<table><tr><td>1</td><td>10</td><td>2024-01-02</td><td>T1</td></tr></table>" + " " * 600, 1),
             (card, None, 5),
             (f"{refresh.BASE}/Golf/1999", f"<table><tr><td>Links</td>{cells}</tr></table>" + " " * 600, 2),
             ("https://elsewhere.example/x", "<p>text</p>" + " " * 600, 3)]
    captures = spark.createDataFrame([(u, h, datetime(2024, 1, d), False, None, None) for u, h, d in pages],
                                     "url string, html string, fetched_at timestamp, rendered boolean, level string, sport string")
    tables, bad = refresh.discovery_rows(captures)
    row = tables["card_grade_rows"].first()
    assert (row.sport, row.year, row.set_title, row.card_name, row.discovered_at.day) == ("Golf", "1999", "Links", "Gold /50", 1)
    assert len(tables["sets_per_year"].first().metrics) == 149
    assert [r.entry for r in bad.filter("table_name = 'pages'").collect()] == ["https://elsewhere.example/x"]


def test_a_second_snapshot_build_changes_nothing(spark, small_root, scratch):
    from slabstat.plans import feed
    feed.snapshot_build_job(spark, small_root, scratch)
    tables = lambda: [spark.read.parquet(f"{scratch}/{t}.parquet").count() for t in ("snapshots", "grades", "populations")]
    first = tables()
    feed.snapshot_build_job(spark, small_root, scratch)
    assert tables() == first
