import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from oracle import assert_same
from slabstat.operators import pages as P
from slabstat.plans import pages as J

SQL_CASES = [
    ("needs_javascript", J.needs_javascript_job, P.NEEDS_JAVASCRIPT_SQL),
    ("url_frontier", J.url_frontier_job, P.URL_FRONTIER_SQL),
    ("capture_freshness", J.capture_freshness_job, P.CAPTURE_FRESHNESS_SQL),
    ("capture_stats", J.capture_stats_job, P.CAPTURE_STATS_SQL),
    ("content_changes", J.content_changes_job, P.CONTENT_CHANGES_SQL),
    ("page_lookup", J.page_lookup_job, P.PAGE_LOOKUP_SQL),
    ("invalidate_captures", J.invalidate_captures_job, P.INVALIDATE_CAPTURES_SQL),
    ("fetch_list", J.fetch_list_job, P.FETCH_LIST_SQL),
    ("choose_capture", J.choose_capture_job, P.CHOOSE_CAPTURE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pages_match_sql(spark, name, job, sql, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, root), sql, root)


# Report pages below are made up for the test.
LISTING_WITH_LINKS = """<table>
<tr><th>Sport</th><th>Sets</th><th>Items</th><th>Graded</th></tr>
<tr><td><a href="/pop-report/Baseball"><img src="/b.png">Baseball</a></td><td>12</td><td>340</td><td>1,200</td></tr>
<tr><td><a href="/pop-report/all">Totals</a></td><td>12</td><td>340</td><td>1200</td></tr>
</table>"""

LISTING_ROWS = """<table>
<tr><td>1989</td><td>12</td><td>34</td></tr>
<tr><td>0090<td>1<td>2<td>3
<tr><td>TOTALS</td><td>12</td><td>34</td></tr>
</table>"""

CARD_PAGE = """<h1> Sam Rivera </h1><img src="/logo.png"><img src="/card/7.jpg"><span class="subset">Rookies</span>
<script>var x = "<table><tr><td>1</td><td>2</td><td>3</td></tr></table>";</script>
<table>
<tr><th>Rank</th><th>Grade</th><th>Completed</th><th>Cert</th></tr>
<tr><td>1</td><td><b>10</b></td><td>3/5/2024</td><td>T-1001</td></tr>
<tr><td>2</td><td>9.5</td><td>soon</td></tr>
<tr><td>3</td><td>9</td></tr>
</table>
<table><tr><td>4</td><td>8</td><td>3/6/2024</td><td>T-1002</td></tr></table>"""


def _captures(spark, rows):
    return spark.createDataFrame(
        [Row(url=u, html=h, fetched_at=None, rendered=False, level=lv, sport=s) for u, h, lv, s in rows],
        "url string, html string, fetched_at timestamp, rendered boolean, level string, sport string")


def test_listing_with_links(spark):
    caps = _captures(spark, [("u1", LISTING_WITH_LINKS, "categories", None),
                             ("u2", None, "categories", None), ("u3", "", "categories", None)])
    rows = P.extract_categories(caps).collect()
    assert [(r.pos, r.name, r.image_url, r.num_sets, r.total_items, r.total_graded) for r in rows] == [
        (0, "Baseball", "/b.png", 12, 340, None)]


def test_listing_rows_years(spark):
    caps = _captures(spark, [("u", LISTING_ROWS, "years", "Baseball")])
    rows = P.extract_years(caps).orderBy("pos").collect()
    assert [(r.pos, r.year, r.num_sets, r.total_items, r.total_graded) for r in rows] == [
        (0, "1989", 12, 34, None), (1, "90", 1, 2, 3)]


def test_sets_grades(spark):
    caps = _captures(spark, [("u", LISTING_ROWS, "sets", "Baseball")])
    rows = P.extract_sets(caps).orderBy("pos").collect()
    assert [(r.set_name, r.grades) for r in rows] == [("1989", ["12", "34"]), ("0090", ["1", "2", "3"])]


def test_cards_links_resolve_against_site_root(spark):
    html = ('<a href="/pop-report/Baseball/1989/Set%20A/Sam-1">Sam &amp; Co #1</a>'
            '<a href="https://other.example/pop-report/x">Other</a><a href="/about">About</a>')
    rows = P.extract_cards(_captures(spark, [("u", html, "cards", None)])).orderBy("pos").collect()
    assert [(r.pos, r.card_name, r.card_url) for r in rows] == [
        (0, "Sam & Co #1", "https://grading.example/pop-report/Baseball/1989/Set%20A/Sam-1"),
        (1, "Other", "https://other.example/pop-report/x")]


def test_card_page_header_and_first_table_only(spark):
    caps = _captures(spark, [("u", CARD_PAGE, "details", None)])
    h = P.extract_card_header(caps).collect()[0]
    assert (h.player_name, h.card_image_url, h.subset_name) == ("Sam Rivera", "/card/7.jpg", "Rookies")
    rows = P.extract_grade_rows(caps).orderBy("pos").collect()
    assert [(r.pos, r.rank, r.tag_grade, r.completed, r.cert_number) for r in rows] == [
        (0, "1", "10", "3/5/2024", "T-1001"), (1, "2", "9.5", "soon", None)]


def test_needs_javascript_edges(spark):
    body = "<ul><li>x</li></ul>"
    short = "x" * 999
    plain = body + "y" * (1000 - len(body))
    longterm = body + "long-term" + "y" * (1000 - len(body) - 9)
    bare = "z" * 1000
    caps = _captures(spark, [(str(i), h, "details", None) for i, h in enumerate([short, plain, longterm, bare])])
    got = {r.url: (r.needs_js, r.reason) for r in P.needs_javascript(caps).collect()}
    assert got == {"0": (True, "short"), "1": (False, None), "2": (True, "marker"),
                   "3": (True, "no_content")}


def test_choose_capture_rules(spark):
    page = "<table><tr><td>a</td></tr></table>" + "x" * 1000
    shell = "<div id=\"app\"></div>"
    rows = [("a", page, "2024-01-01 00:00:00", False), ("a", shell, "2024-01-02 00:00:00", True),
            ("b", shell, "2024-01-01 00:00:00", False), ("b", page, "2024-01-01 00:00:05", True),
            ("c", None, "2024-01-01 00:00:00", False),
            ("d", shell, "2024-01-01 00:00:00", False)]
    caps = spark.createDataFrame(rows, "url string, html string, fetched_at string, rendered boolean") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.url: (r.source, r.needs_render) for r in P.choose_capture(caps).collect()}
    assert got == {"a": ("plain", False), "b": ("rendered", False), "c": (None, True),
                   "d": (None, True)}
    forced = {r.url: r.source for r in P.choose_capture(caps, force=True).collect()}
    assert forced["a"] == "rendered"


def test_freshness_age_equal_to_ttl_is_stale(spark):
    from datetime import datetime, timezone
    as_of = datetime(2024, 1, 1, 2, tzinfo=timezone.utc)
    caps = spark.createDataFrame([("https://h/x y", "<p>", datetime(2024, 1, 1, 1, tzinfo=timezone.utc))],
                                 "url string, html string, fetched_at timestamp")
    req = spark.createDataFrame([("https://h/x%20y", "details"), ("https://h/x y", "cards"),
                                 ("https://h/z", "cards")], "url string, level string")
    got = {(r.url, r.level): r.status for r in P.capture_freshness(req, caps, as_of).collect()}
    assert got == {("https://h/x%20y", "details"): "stale", ("https://h/x y", "cards"): "fresh",
                   ("https://h/z", "cards"): "missing"}


def test_ranked_within_matches_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(5000).select((F.col("id") % 3 == 0).cast("string").alias("g"),
                                  F.format_string("u%05d", "id").alias("u"))
    from slabstat.operators.ordered import ranked_within
    got = ranked_within(df, "g", "u", n_partitions=7)
    exp = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("u")) - 1)
    assert sorted(map(tuple, got.select("g", "u", "rank").collect())) == sorted(map(tuple, exp.collect()))


def test_hierarchy_walk_reaches_levels(spark, root):
    out = J.hierarchy_walk_job(spark, root)
    levels = {r.level for r in out.collect()}
    assert {"categories", "years", "sets", "cards"} <= levels
    assert out.groupBy("level", "url").count().filter("count > 1").count() == 0


def test_scan_html_files(spark, scratch):
    from slabstat.sources.captures import scan_html_files
    # Pages saved as files; made up for the test.
    files = {"index.html": LISTING_WITH_LINKS, "Baseball/index.html": LISTING_ROWS,
             "Baseball/1989/Set A.html": "<table><tr><td>x</td></tr></table>"}
    for rel, html in files.items():
        path = os.path.join(scratch, "pages", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(html)
    got = {r.url: (r.level, r.sport) for r in scan_html_files(spark, os.path.join(scratch, "pages")).collect()}
    base = "https://grading.example/pop-report"
    assert got == {base: ("categories", None), base + "/Baseball": ("years", "Baseball"),
                   base + "/Baseball/1989/Set A": ("cards", "Baseball")}
    rows = P.extract_categories(scan_html_files(spark, os.path.join(scratch, "pages"))).collect()
    assert [r.name for r in rows] == ["Baseball"]


def test_rendered_listing_pages_round_trip(spark, root):
    """Render one listing page per (category, year) from the sets table,
    read it back, and get the same set names and counts."""
    import html as H
    import pyarrow.parquet as pq
    sets = pq.read_table(os.path.join(root, "sets.parquet")).to_pylist()
    pages, expected = {}, []
    for s in sets:
        url = f"https://grading.example/pop-report/{s['category_id']}/{s['year_id']}"
        nums = ["" if s["num_sets"] is None else str(s["num_sets"]),
                "" if s["total_items"] is None else f"{s['total_items']:,}"]
        href = H.escape(f"/pop-report/{s['category_id']}/{s['year_id']}/{s['set_name']}", quote=True)
        row = (f"<tr><td><a href=\"{href}\">{H.escape(s['set_name'])}</a></td>"
               f"<td>{nums[0]}</td><td>{nums[1]}</td>")
        pages.setdefault(url, []).append(row)
        grades = [x for x in nums if x]
        if s["set_name"].strip() and s["set_name"].strip().upper() != "TOTALS":
            expected.append((url, s["set_name"].strip(), grades))
    caps = _captures(spark, [(u, "<table><tr><th>Set</th></tr>" + "".join(rows) + "</table>", "sets", "x")
                             for u, rows in pages.items()])
    got = [(r.url, r.set_name, list(r.grades)) for r in P.extract_sets(caps).collect()]
    assert sorted(got) == sorted(expected)


def test_rendered_card_pages_round_trip(spark, odd_root):
    """Render one card page per card URL from feed rows (a header row, then
    one row per certificate, the cert cell left out when there is none), read
    the first table back, and get the same cells in order."""
    import html as H
    import pyarrow.parquet as pq
    feed = pq.read_table(os.path.join(odd_root, "grade_row_feed.parquet")).to_pylist()
    pages, expected = {}, {}
    for r in feed:
        cells = [r["rank"] or "", r["tag_grade"] or "", r["completed_date_raw"] or ""]
        if r["cert_number"] is not None:
            cells.append(r["cert_number"])
        pages.setdefault(r["card_url"], []).append("<tr>" + "".join(
            f"<td>{H.escape(c)}</td>" for c in cells) + "</tr>")
        expected.setdefault(r["card_url"], []).append(tuple(
            [c.strip() for c in cells[:3]] + [cells[3].strip() if len(cells) > 3 else None]))
    header = "<h1>x</h1><table><tr><th>Rank</th><th>Grade</th><th>Completed</th><th>Cert</th></tr>"
    caps = _captures(spark, [(u, header + "".join(rows) + "</table><table><tr><td>9</td><td>9</td>"
                              "<td>9</td></tr></table>", "details", None) for u, rows in pages.items()])
    got = {}
    for r in P.extract_grade_rows(caps).orderBy("url", "pos").collect():
        got.setdefault(r.url, []).append((r.rank, r.tag_grade, r.completed, r.cert_number))
    assert got == expected
