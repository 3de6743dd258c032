from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slabstat.operators import pages as P
from slabstat.sources import page_store as S
from slabstat.sources.tables import read_table

NOON = datetime(2024, 5, 1, 12)


def captures_of(spark, rows):
    """Made-up copies of (url, html, minutes after noon, rendered)."""
    return spark.createDataFrame([(u, h, NOON + timedelta(minutes=m), r, "cards", None) for u, h, m, r in rows],
                                 "url string, html string, fetched_at timestamp, rendered boolean, level string, sport string")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_content_is_stored_once(spark):
    store = P.stored_pages(captures_of(spark, [("a", "x", 0, False), ("a", "x", 5, False), ("b", "x", 0, True), ("b", None, 1, True)]))
    assert [tuple(r) for r in store.html().select("html").collect()] == [("x",)]
    assert store.index.count() == 4 and "html" not in store.index.columns


def test_copies_of_one_moment_keep_the_order_of_their_html(spark):
    rows = [("a b", "m", 0, False), ("a%20b", "z", 0, False), ("a b", "c", 0, False), ("a b", None, 0, False), ("a b", "c", 0, False)]
    store = P.stored_pages(captures_of(spark, rows))
    got = store.with_html(P.latest_copies(store.index)).select("page_url", "html").collect()
    assert [tuple(r) for r in got] == [("a b", "z")]
    chosen = {r.url: r.html for r in store.with_html(P.choose_copies(store.index, fallback=False)).collect()}
    assert chosen == {"a b": None, "a%20b": None}  # short pages need a browser


def test_adding_pages_equals_storing_all_at_once(spark, odd_root):
    captures = read_table(spark, odd_root, "captures")
    late = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3)) == 0
    first = P.stored_pages(captures.filter(~late))
    both = S.build_page_store(captures.filter(late), P.js_reason("html"), known=first)
    whole = P.stored_pages(captures)
    assert both.html().count() == whole.html().count() == both.html().distinct().count()
    assert both.index.exceptAll(whole.index).count() == whole.index.exceptAll(both.index).count() == 0


def test_reading_html_moves_no_page(spark, root, scratch):
    """The HTML side of the join has no exchange; few pages read few buckets."""
    store = S.build_page_store(read_table(spark, root, "captures"), P.js_reason("html"), scratch)
    latest = P.latest_copies(store.index)
    again = S.open_page_store(spark, scratch)
    for pages in (store, again):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            plan = plan_of(pages.with_html(latest))
            few = plan_of(pages.with_html_of_few(latest.limit(3)))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        html_side = plan[plan.index("html#"):][plan[plan.index("html#"):].rindex("+- Sort"):] if "+- Sort" in plan else plan
        assert "Bucketed: true" in html_side and "Exchange" not in html_side
        assert "SelectedBucketsCount: 3 out of 64" in few or "SelectedBucketsCount: 2 out of 64" in few
    assert again.with_html(latest).filter("html is null").count() == 0
