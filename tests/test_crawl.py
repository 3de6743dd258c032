from datetime import datetime

import pytest

from slabstat.operators import crawl as C
from slabstat.operators.pages import REPORT_BASE as BASE
from slabstat.sources.tables import SPECS

# Pages and tables made up for the test.
PAGE = "url string, html string, fetched_at timestamp, rendered boolean, level string, sport string"


def table(*rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"


def copies(spark, rows):
    return spark.createDataFrame([(BASE + path, html, datetime(2024, *day), False, level, None)
                                  for path, html, day, level in rows], PAGE)


def stored(spark, name, *rows):
    """Rows of a discovery table, from the columns given."""
    fields = {f.name: f for f in SPECS[name].schema.fields}
    fill = {"discovered_at": datetime(2024, 1, 1), "is_active": True, "set_urls": [], "card_urls": []}
    return spark.createDataFrame([tuple(r.get(c, fill.get(c, None if f.nullable else "")) for c, f in fields.items())
                                  for r in rows], SPECS[name].schema)


@pytest.fixture(scope="module")
def discovered(spark):
    one = {"sport": "Golf", "year": "1999", "set_title": "Links"}
    card = lambda name, url: {**one, "card_name": name, "card_urls": [BASE + url] if url else []}
    return {"sets_per_year": stored(spark, "sets_per_year", one, {**one, "set_title": "Empty"}),
            "cards_per_set": stored(spark, "cards_per_set", card("A", "/Golf/1999/Links/A%20a"), card("B", "/B"), card("C", None)),
            "card_grade_rows": stored(spark, "card_grade_rows", {**one, "card_name": "A", "cert_number": "T1"},
                                      {**one, "card_name": "A", "cert_number": "T2"},
                                      {"sport": "Chess", "year": "2000", "set_title": "Lost", "card_name": "L", "cert_number": "T3"})}


def test_coverage_counts_pages_with_certificates(spark, discovered):
    read = [("/Golf/1999/Links/A a", table((1, 10, "d", "T1")), (1, 1), "details"),
            ("/Golf/1999/Links/A%20a", table((1, 10, "d")), (1, 2), "details"),
            ("/Golf/1999/Links/A a", None, (1, 3), "details"), ("/B", "<p>none</p>", (1, 4), "details")]
    got = {r.set_title: tuple(r)[3:] for r in C.crawl_coverage(discovered, copies(spark, read + read)).collect()}
    assert got == {"Links": (3, 2, 1, 2, 50.0, datetime(2024, 1, 2)), "Empty": (0, 0, 0, 0, None, None)}


def test_changes_compare_the_last_readable_copies(spark):
    page = "/Golf/1999"
    rows = [(page, table(("Old", 1), ("Same", 2), ("Same", 3), ("TOTALS", 9)), (1, 1), "sets"),
            (page, table(("Older", 1)), (1, 1), "sets"),
            (page, table(("Same", 3), ("New", 4), ("New", "")), (3, 1), "sets"),
            (page, "<p>failed</p>", (3, 2), "sets"), (page, table(("Ignored", 1)), (3, 3), None),
            ("/gone", table(("X", 1)), (1, 1), "sets"),
            ("/a%20b", table((1, 9, "d1", "T1"), (2, 8, "d2")), (1, 1), "details"),
            ("/a b", table((1, 10, "d1", "T1"), (2, 8, "d2", "")), (3, 1), "details"),
            ("/Golf", table(("0099", 1), ("Misc", 2)), (3, 1), "years")]
    got = {(r.url[len(BASE):], r.entry, r.change, tuple(r.old_values or ()), tuple(r.new_values or ()))
           for r in C.site_changes(copies(spark, rows + rows), datetime(2024, 2, 1)).collect()}
    # Of the two copies of 1 January, the one with the greater HTML counts.
    assert got == {(page, "Older", "removed", ("1",), ()), (page, "Same", "added", (), ("3",)), (page, "New", "added", (), ("",)),
                   ("/a b", "T1", "changed", ("1", "9", "d1"), ("1", "10", "d1")), ("/Golf", "99", "added", (), ("1",))}


def test_published_totals_beside_what_was_collected(spark, discovered):
    rows = [("", table(("Golf", 7, 5, "1,204")), (1, 1), "categories"), ("", table(("Golf", 9, "x", "1,204")), (1, 2), "categories"),
            ("/Golf", table(("1999", 3, 4, 5), ("TOTALS", 8, 8, 8)), (1, 1), "years")]
    got = {(r.sport, r.year, r.measure): (r.published, r.collected, r.difference)
           for r in C.published_totals_check(copies(spark, rows + rows), discovered).collect()}
    assert got == {
        ("Golf", None, "num_sets"): (9, 2, 7), ("Golf", None, "total_items"): (None, 3, None),
        ("Golf", None, "total_graded"): (1204, 2, 1202), ("Golf", "1999", "num_sets"): (3, 2, 1),
        ("Golf", "1999", "total_items"): (4, 3, 1), ("Golf", "1999", "total_graded"): (5, 2, 3),
        **{("Chess", y, m): (None, int(m == "total_graded"), None) for y in (None, "2000") for m in C.MEASURES}}


def test_nothing_stored(spark, discovered):
    none = copies(spark, [("", None, (1, 1), None)]).limit(0)
    assert C.site_changes(none, datetime(2024, 1, 1)).count() == 0
    assert C.published_totals(none).count() == 0
    assert C.crawl_coverage({k: v.limit(0) for k, v in discovered.items()}, none).count() == 0
