"""Stored report pages: extraction, render choice, lookup, crawl frontier,
freshness and the level-by-level walk of the site.

Pages are rows of ``captures(url, html, fetched_at, rendered, level, sport)``.
Filters and projections run before the one Python pass over HTML, so only
the pages a job needs are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import (canonical_year, digits_to_int, duration_seconds,
                                        spaced_url, url_host)
from slabstat.operators.html import read_pages
from slabstat.operators.ordered import ranked_within, with_previous
from slabstat.session import shared_dir
from slabstat.sources.page_store import PageStore, build_page_store

REPORT_BASE = "https://grading.example/pop-report"
LEVELS = ("categories", "years", "sets", "cards", "details")

# Freshness time-to-live per page level, in hours; any other level gets 1.
TTL_HOURS = {"categories": 24, "years": 12, "sets": 6, "cards": 2, "details": 1}
DEFAULT_TTL_HOURS = 1


def ttl_seconds(level) -> Column:
    """Time-to-live of a page level in seconds (1 h for an unknown or NULL level)."""
    lv = F.col(level) if isinstance(level, str) else level
    expr = F.lit(DEFAULT_TTL_HOURS * 3600)
    for name, hours in TTL_HOURS.items():
        expr = F.when(lv == name, F.lit(hours * 3600)).otherwise(expr)
    return expr.cast("double")


# Markers of pages that need a browser to render: a script element, then
# bare substrings, all compared ignoring case.
JS_SCRIPT = r"<script[^>]*>.*?</script>"
JS_MARKERS = ["ng-", "v-", "data-react", "__NEXT_DATA__", "window.__INITIAL_STATE__",
              "<noscript>", 'class="loading"', 'id="app"']
CONTENT_MARKERS = [r"<table[^>]*>.*?</table>", r'<div[^>]*class="[^"]*card[^"]*"[^>]*>',
                   r"<ul[^>]*>.*?</ul>"]


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def js_reason(html) -> Column:
    """Why a page likely needs a browser render: 'short' under 1,000
    characters, 'marker' when a script or framework marker appears,
    'no_content' without a table, list or card-class div; NULL otherwise."""
    h = F.col(html) if isinstance(html, str) else html
    marker = "(?is)" + "|".join([JS_SCRIPT] + [_quote_regex(m) for m in JS_MARKERS])
    content = "(?is)" + "|".join(CONTENT_MARKERS)
    return (F.when(F.char_length(h) < 1000, F.lit("short"))
            .when(h.rlike(marker), F.lit("marker"))
            .when(~h.rlike(content), F.lit("no_content")))


def needs_javascript(captures: DataFrame) -> DataFrame:
    """Flag each stored page with HTML that likely needs a browser render."""
    r = js_reason("html")
    return (captures.filter(F.col("html").isNotNull())
            .select("url", "fetched_at", "rendered", r.isNotNull().alias("needs_js"),
                    r.alias("reason")))


def drop_totals_rows(df: DataFrame, col: str = "name") -> DataFrame:
    """Drop entries with an empty name or the name TOTALS in any case."""
    return df.filter((F.col(col) != "") & (F.upper(col) != "TOTALS"))


def page_elements(captures: DataFrame, level: str, with_sport: bool = False) -> DataFrame:
    """Report entries of the stored pages of one level, one row per element
    that survives the drops (empty names and TOTALS in any case); ``pos`` is
    the element's index before the drops."""
    cols = ["url", "fetched_at", "rendered"] + (["sport"] if with_sport else [])
    pages = (captures.filter((F.col("level") == level) & F.col("html").isNotNull())
             .select(*cols, "html"))
    read = read_pages(pages, scanned=True, fields=["elements"]).select(*cols, F.explode("elements").alias("e"))
    return drop_totals_rows(read.select(*cols, "e.*"))


def _metric(i: int) -> Column:
    return F.when(F.size("cells") > i, digits_to_int(F.get(F.col("cells"), i)))


def metrics() -> list[Column]:
    """The published counts of a page entry, from the cells of its row."""
    three = F.size("cells") >= 3
    return [F.when(three, _metric(1)).alias("num_sets"),
            F.when(three, _metric(2)).alias("total_items"),
            F.when(F.size("cells") >= 4, _metric(3)).alias("total_graded")]


def extract_categories(captures: DataFrame) -> DataFrame:
    """Sports with image and counts from stored root pages."""
    e = page_elements(captures, "categories")
    return e.select("url", "fetched_at", "rendered", "pos", "name",
                    F.col("img").alias("image_url"), *metrics())


def extract_years(captures: DataFrame) -> DataFrame:
    """A sport's years with counts; only all-digit names are years, written
    without leading zeros."""
    e = page_elements(captures, "years", with_sport=True)
    return (e.withColumn("year", canonical_year("name"))
            .filter(F.col("year").isNotNull())
            .select("url", "fetched_at", "rendered", "pos", "sport", "year", *metrics()))


def extract_sets(captures: DataFrame) -> DataFrame:
    """A year's sets with the non-empty texts of their cells after the first."""
    e = page_elements(captures, "sets", with_sport=True)
    grades = F.filter(F.slice("cells", 2, F.greatest(F.size("cells"), F.lit(1))), lambda x: x != "")
    return e.select("url", "fetched_at", "rendered", "pos", "sport",
                    F.col("name").alias("set_name"),
                    F.when(F.size("cells") > 1, grades).otherwise(F.array().cast("array<string>"))
                    .alias("grades"))


def extract_cards(captures: DataFrame) -> DataFrame:
    """A set's cards with their detail links resolved against the site root
    (NULL for a table-row entry)."""
    e = page_elements(captures, "cards")
    return e.select("url", "fetched_at", "rendered", "pos", F.col("name").alias("card_name"),
                    F.col("link").alias("card_url"))


def _detail_pages(captures: DataFrame, *fields: str) -> DataFrame:
    pages = (captures.filter((F.col("level") == "details") & F.col("html").isNotNull())
             .select("url", "fetched_at", "rendered", "html"))
    return read_pages(pages, scanned=True, fields=fields)


def extract_card_header(captures: DataFrame) -> DataFrame:
    """Player, card image and subset of each stored card page."""
    header = ["player_name", "card_image_url", "subset_name"]
    return _detail_pages(captures, *header).select("url", "fetched_at", "rendered", *header)


def extract_grade_rows(captures: DataFrame) -> DataFrame:
    """Certificate rows from the first table of each stored card page: rank,
    grade, completed and certificate (NULL with only three cells)."""
    rows = _detail_pages(captures, "grade_rows").select("url", "fetched_at", "rendered",
                                          F.posexplode("grade_rows").alias("pos", "cells"))
    return rows.select("url", "fetched_at", "rendered", F.col("pos").cast("int").alias("pos"),
                       F.get("cells", 0).alias("rank"), F.get("cells", 1).alias("tag_grade"),
                       F.get("cells", 2).alias("completed"), F.get("cells", 3).alias("cert_number"))


def stored_pages(captures: DataFrame) -> PageStore:
    """`captures` as a page store that knows which pages need a browser."""
    return build_page_store(captures, js_reason("html"))


def choose_copies(index: DataFrame, force: bool = False, fallback: bool = True) -> DataFrame:
    """Per URL, pick the plain or rendered copy to extract from, by the index
    of a page store: (url, source, checksum, needs_render, fetched_at).

    plain/rendered = the latest copy of that kind (greatest fetched_at, ties
    to the greater html, NULL html last). The rendered copy is wanted when
    forced, when plain html is missing and fallback is on, or when plain html
    needs a browser. ``needs_render`` lists URLs that want a render but have
    no rendered html."""
    copy, order = F.struct("checksum", "render_reason", "fetched_at"), F.struct("fetched_at", "place")
    latest = index.groupBy("url").agg(F.max_by(copy, F.when(~F.col("rendered"), order)).alias("plain"),
                                      F.max_by(copy, F.when(F.col("rendered"), order)).alias("render"))
    has_plain, has_render = F.col("plain.checksum").isNotNull(), F.col("render.checksum").isNotNull()
    wanted = F.lit(force) | (~has_plain & F.lit(fallback)) | F.col("plain.render_reason").isNotNull()
    source = F.when(wanted & has_render, F.lit("rendered")).when(~wanted & has_plain, F.lit("plain"))
    chosen = F.when(source == "rendered", F.col("render")).when(source == "plain", F.col("plain"))
    return latest.select("url", source.alias("source"), chosen.alias("chosen"), (wanted & ~has_render).alias("needs_render")) \
        .select("url", "source", "chosen.checksum", "needs_render", "chosen.fetched_at")


def choose_capture(captures: DataFrame, force: bool = False, fallback: bool = True) -> DataFrame:
    """The copy of each URL to extract from (see `choose_copies`), with its html."""
    store = stored_pages(captures)
    return store.with_html(choose_copies(store.index, force, fallback)).select("url", "source", "html", "needs_render")


def latest_copies(index: DataFrame) -> DataFrame:
    """The page of each URL: its copy with HTML and the greatest fetched_at
    (ties: rendered copy first, then greater html), URLs matched after every
    ``%20`` becomes a space: (page_url, checksum, fetched_at)."""
    return index.filter(F.col("checksum").isNotNull()).groupBy("page_url").agg(
        F.max_by(F.struct("checksum", "fetched_at"), F.struct("fetched_at", "rendered", "place")).alias("p")) \
        .select("page_url", "p.*")


def page_lookup(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """The stored HTML of each requested URL, one row per request; html and
    fetched_at are NULL on a miss. Requests carry ``pos`` and ``url``."""
    wanted = requests.select(spaced_url("url").alias("wanted_url")).distinct()
    store = stored_pages(captures.join(wanted, spaced_url("url") == F.col("wanted_url"), "left_semi"))
    found = requests.withColumn("page_url", spaced_url("url")).join(latest_copies(store.index), "page_url", "left")
    return store.with_html(found).select("pos", "url", "html", "fetched_at")


def url_frontier(categories: DataFrame, years: DataFrame, sets: DataFrame, cards: DataFrame,
                 base: str = REPORT_BASE) -> DataFrame:
    """URLs to crawl at each level, built from the core tables with parent
    names carried along (unescaped)."""
    cat = categories.select(F.col("id").alias("category_id"), F.col("name").alias("sport"))
    yr = (years.select(F.col("id").alias("year_id"), "category_id",
                       F.col("year").cast("string").alias("year"))
          .join(F.broadcast(cat), "category_id"))
    st = (sets.select(F.col("id").alias("set_id"), "year_id", F.col("set_name").alias("set_title"))
          .join(F.broadcast(yr.select("year_id", "sport", "year")), "year_id"))
    cd = (cards.filter(F.col("detail_url").isNotNull() & (F.col("detail_url") != ""))
          .select("set_id", "detail_url")
          .join(st.select("set_id", "sport", "year", "set_title"), "set_id"))
    null = F.lit(None).cast("string")
    return (cat.select(F.lit("years").alias("level"),
                       F.concat_ws("/", F.lit(base), "sport").alias("url"), "sport",
                       null.alias("year"), null.alias("set_title"))
            .unionByName(yr.select(F.lit("sets").alias("level"),
                                   F.concat_ws("/", F.lit(base), "sport", "year").alias("url"),
                                   "sport", "year", null.alias("set_title")))
            .unionByName(st.select(F.lit("cards").alias("level"),
                                   F.concat_ws("/", F.lit(base), "sport", "year", "set_title")
                                   .alias("url"), "sport", "year", "set_title"))
            .unionByName(cd.select(F.lit("details").alias("level"), F.col("detail_url").alias("url"),
                                   "sport", "year", "set_title")))


def capture_freshness(requests: DataFrame, captures: DataFrame, as_of: datetime) -> DataFrame:
    """Label each requested (url, level) fresh, stale or missing from its
    latest stored capture at ``as_of`` (last write wins) and the level's TTL;
    fresh while the age is strictly under the TTL."""
    last = (captures.filter(F.col("html").isNotNull() & (F.col("fetched_at") <= F.lit(as_of)))
            .withColumn("page_url", spaced_url("url"))
            .groupBy("page_url").agg(F.max("fetched_at").alias("fetched_at")))
    age = duration_seconds("fetched_at", F.lit(as_of))
    status = (F.when(F.col("fetched_at").isNull(), F.lit("missing"))
              .when(age < ttl_seconds("level"), F.lit("fresh")).otherwise(F.lit("stale")))
    return (requests.select("url", "level").distinct()
            .withColumn("page_url", spaced_url("url"))
            .join(last, "page_url", "left")
            .select("url", "level", status.alias("status"), "fetched_at", age.alias("age_seconds")))


def crawl_requests(frontier: DataFrame, base: str = REPORT_BASE) -> DataFrame:
    """Frontier (url, level) pairs plus the root listing page."""
    root = frontier.sparkSession.createDataFrame([(base, "categories")], "url string, level string")
    return frontier.select("url", "level").unionByName(root)


def fetch_list(due_urls: DataFrame, rate_limit: float = 1.0) -> DataFrame:
    """URLs due for fetching with host and the earliest start offset that
    keeps requests to one host ``rate_limit`` seconds apart (no spacing when
    ``rate_limit <= 0``). A crawl usually targets one host, so the rank
    within a host is computed without gathering the host in one task."""
    urls = due_urls.select("url").distinct().withColumn("host", url_host("url"))
    ranked = ranked_within(urls, "host", "url")
    spacing = F.lit(float(rate_limit) if rate_limit > 0 else 0.0)
    return ranked.select("url", "host", (F.col("rank") * spacing).cast("double").alias("offset_seconds"))


def invalidation_hit(base: str = REPORT_BASE):
    """A function of a sport name giving the test for captures in its scope:
    the sport column, or a URL (after ``%20`` becomes a space) equal to the
    sport's page or below it."""
    def hit(sport: str) -> Column:
        prefix = f"{base}/{sport}"
        u = spaced_url("url")
        return F.coalesce((F.col("sport") == sport) | (u == prefix) | u.startswith(prefix + "/"),
                          F.lit(False))
    return hit


def invalidate_captures(captures: DataFrame, sport: str, base: str = REPORT_BASE):
    """Split captures into (kept, removed) for exactly one sport's scope."""
    hit = invalidation_hit(base)(sport)
    return captures.filter(~hit), captures.filter(hit)


def capture_stats(captures: DataFrame, as_of: datetime) -> DataFrame:
    """Entries valid or expired at ``as_of`` by their level's TTL (rows
    fetched after as_of are valid) and total UTF-8 size in MiB."""
    age = duration_seconds("fetched_at", F.lit(as_of))
    valid = age < ttl_seconds("level")
    return captures.agg(
        F.count(F.lit(1)).alias("total_entries"),
        F.count_if(valid).alias("valid_entries"),
        F.count_if(~valid).alias("expired_entries"),
        (F.coalesce(F.sum(F.octet_length("html")), F.lit(0)) / F.lit(1048576.0)).alias("size_mib"))


def content_changes(captures: DataFrame) -> DataFrame:
    """Compare consecutive stored copies of each (url, rendered) by md5
    checksum: new, changed or unchanged. Exact repeats collapse first. A page
    fetched very often is split across tasks rather than sorted in one. Only
    the HTML of different copies fetched at the same time moves, to order them."""
    stored = captures.filter(F.col("html").isNotNull()).withColumn("checksum", F.md5("html"))
    copies = stored.drop("html").distinct()
    moment = ["url", "rendered", "fetched_at"]
    tied = copies.groupBy(*moment).agg(F.min("checksum").alias("_least"), F.max("checksum").alias("_most")) \
        .filter("_least != _most").select(*moment)
    places = stored.join(tied, moment, "left_semi").select(*moment, "checksum", "html").distinct().select(
        *moment, "checksum", F.row_number().over(Window.partitionBy(*moment).orderBy("html")).alias("place"))
    rows = copies.join(places, [*moment, "checksum"], "left").select(
        *moment, "checksum", F.coalesce("place", F.lit(0)).alias("place"))
    prev = with_previous(rows, ["url", "rendered"], ["fetched_at", "place"], ["checksum"])
    change = (F.when(~F.col("has_prev"), F.lit("new"))
              .when(F.col("prev_checksum") != F.col("checksum"), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return prev.select("url", "rendered", "fetched_at", "checksum", change.alias("change"))


def hierarchy_walk(captures: DataFrame, sports: Sequence[str] = (),
                   base: str = REPORT_BASE) -> DataFrame:
    """Walk the stored site level by level from the root page and list every
    (level, url) reached with whether a page is stored for it. Each round
    handles a whole level: find the level's URLs in the index of stored pages,
    read the HTML of those pages alone, and build the next level's URLs from the
    entries found."""
    store = stored_pages(captures)
    spark = captures.sparkSession
    shared_dir(spark)
    pages = latest_copies(store.index).select("page_url", "checksum")
    frontier = spark.createDataFrame([(base, "categories", None, None)],
                                     "url string, level string, sport string, year string")
    reached = []
    for level in LEVELS:
        here = (frontier.withColumn("page_url", spaced_url("url"))
                .join(pages, "page_url", "left"))
        reached.append(here.select("level", "url", F.col("checksum").isNotNull().alias("stored")))
        if level == "details":
            break
        found = read_pages(store.with_html_of_few(here).select("url", "sport", "year", "html"))
        e = drop_totals_rows(found.select("url", "sport", "year", F.explode("elements").alias("e"))
                             .select("url", "sport", "year", "e.*"))
        if level == "categories":
            if sports:
                e = e.filter(F.col("name").isin(list(sports)))
            frontier = e.select(F.concat_ws("/", F.lit(base), "name").alias("url"),
                                F.lit("years").alias("level"), F.col("name").alias("sport"),
                                F.lit(None).cast("string").alias("year"))
        elif level == "years":
            frontier = (e.withColumn("y", canonical_year("name")).filter(F.col("y").isNotNull())
                        .select(F.concat_ws("/", F.lit(base), "sport", "y").alias("url"),
                                F.lit("sets").alias("level"), "sport", F.col("y").alias("year")))
        elif level == "sets":
            frontier = e.select(F.concat_ws("/", F.lit(base), "sport", "year", "name").alias("url"),
                                F.lit("cards").alias("level"), "sport", "year")
        else:
            frontier = (e.filter(F.col("link").isNotNull())
                        .select(F.col("link").alias("url"), F.lit("details").alias("level"),
                                "sport", "year"))
        # A page counts once however often it is linked. The checkpoint cuts the
        # lineage between rounds and lives in the shared folder.
        frontier = (frontier.groupBy("url", "level").agg(F.min(F.struct("sport", "year")).alias("of"))
                    .select("url", "level", "of.sport", "of.year").checkpoint(eager=True))
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    return out.groupBy("level", "url").agg(F.max("stored").alias("stored"))


# DuckDB statements of the results, over captures and the core tables
# registered as views under their own names.
_JS_REASON_SQL = """CASE
  WHEN length(html) < 1000 THEN 'short'
  WHEN regexp_matches(html, '(?is)<script[^>]*>.*?</script>')
       OR contains(lower(html), 'ng-') OR contains(lower(html), 'v-')
       OR contains(lower(html), 'data-react') OR contains(lower(html), '__next_data__')
       OR contains(lower(html), 'window.__initial_state__') OR contains(lower(html), '<noscript>')
       OR contains(lower(html), 'class="loading"') OR contains(lower(html), 'id="app"') THEN 'marker'
  WHEN NOT regexp_matches(html, '(?is)<table[^>]*>.*?</table>|<div[^>]*class="[^"]*card[^"]*"[^>]*>|<ul[^>]*>.*?</ul>')
       THEN 'no_content'
END"""

NEEDS_JAVASCRIPT_SQL = """
SELECT url, fetched_at, rendered, (""" + _JS_REASON_SQL + """) IS NOT NULL AS needs_js,
       """ + _JS_REASON_SQL + """ AS reason
FROM captures WHERE html IS NOT NULL
"""

URL_FRONTIER_SQL = """
SELECT 'years' AS level, 'https://grading.example/pop-report/' || c.name AS url, c.name AS sport,
       CAST(NULL AS VARCHAR) AS year, CAST(NULL AS VARCHAR) AS set_title
FROM categories c
UNION ALL
SELECT 'sets', 'https://grading.example/pop-report/' || c.name || '/' || CAST(y.year AS VARCHAR),
       c.name, CAST(y.year AS VARCHAR), NULL
FROM years y JOIN categories c ON c.id = y.category_id
UNION ALL
SELECT 'cards', 'https://grading.example/pop-report/' || c.name || '/' || CAST(y.year AS VARCHAR) || '/' || s.set_name,
       c.name, CAST(y.year AS VARCHAR), s.set_name
FROM sets s JOIN years y ON y.id = s.year_id JOIN categories c ON c.id = y.category_id
UNION ALL
SELECT 'details', cd.detail_url, c.name, CAST(y.year AS VARCHAR), s.set_name
FROM cards cd JOIN sets s ON s.id = cd.set_id JOIN years y ON y.id = s.year_id
JOIN categories c ON c.id = y.category_id
WHERE cd.detail_url IS NOT NULL AND cd.detail_url <> ''
"""

_AS_OF_SQL = "TIMESTAMPTZ '2024-12-29 06:00:00+00'"
_TTL_SQL = """(CASE {lv} WHEN 'categories' THEN 24 WHEN 'years' THEN 12 WHEN 'sets' THEN 6
             WHEN 'cards' THEN 2 WHEN 'details' THEN 1 ELSE 1 END) * 3600.0"""

CAPTURE_FRESHNESS_SQL = """
WITH req2 AS (
  SELECT DISTINCT url, level FROM (
    SELECT url, level FROM (""" + URL_FRONTIER_SQL + """) f
    UNION ALL SELECT 'https://grading.example/pop-report', 'categories')
), last AS (
  SELECT replace(url, '%20', ' ') AS page_url, max(fetched_at) AS fetched_at FROM captures
  WHERE html IS NOT NULL AND fetched_at <= """ + _AS_OF_SQL + """ GROUP BY 1
)
SELECT r.url, r.level,
       CASE WHEN l.fetched_at IS NULL THEN 'missing'
            WHEN epoch(""" + _AS_OF_SQL + """) - epoch(l.fetched_at) < """ + _TTL_SQL.format(lv="r.level") + """ THEN 'fresh'
            ELSE 'stale' END AS status,
       l.fetched_at, epoch(""" + _AS_OF_SQL + """) - epoch(l.fetched_at) AS age_seconds
FROM req2 r LEFT JOIN last l ON l.page_url = replace(r.url, '%20', ' ')
"""

CAPTURE_STATS_SQL = """
SELECT count(*) AS total_entries,
       count(*) FILTER (WHERE epoch(""" + _AS_OF_SQL + """) - epoch(fetched_at) < """ + _TTL_SQL.format(lv="level") + """) AS valid_entries,
       count(*) FILTER (WHERE NOT (epoch(""" + _AS_OF_SQL + """) - epoch(fetched_at) < """ + _TTL_SQL.format(lv="level") + """)) AS expired_entries,
       coalesce(sum(octet_length(encode(html))), 0) / 1048576.0 AS size_mib
FROM captures
"""

CONTENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM captures WHERE html IS NOT NULL),
r AS (
  SELECT url, rendered, fetched_at, md5(html) AS checksum,
         row_number() OVER w AS rn, lag(md5(html)) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY url, rendered ORDER BY fetched_at, html)
)
SELECT url, rendered, fetched_at, checksum,
       CASE WHEN rn = 1 THEN 'new' WHEN prev <> checksum THEN 'changed' ELSE 'unchanged' END AS change
FROM r
"""

PAGE_LOOKUP_SQL = """
WITH pages AS (
  SELECT replace(url, '%20', ' ') AS page_url,
         arg_max(html, (fetched_at, rendered, html)) AS html,
         max(fetched_at) AS fetched_at
  FROM captures WHERE html IS NOT NULL GROUP BY 1
)
SELECT c.id AS pos, c.detail_url AS url, p.html, p.fetched_at
FROM cards c LEFT JOIN pages p ON p.page_url = replace(c.detail_url, '%20', ' ')
WHERE c.detail_url IS NOT NULL
"""

INVALIDATE_CAPTURES_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE coalesce(sport = 'Golf' OR replace(url, '%20', ' ') = 'https://grading.example/pop-report/Golf'
                        OR starts_with(replace(url, '%20', ' '), 'https://grading.example/pop-report/Golf/'), false)) AS rows_removed,
       count(*) FILTER (WHERE NOT coalesce(sport = 'Golf' OR replace(url, '%20', ' ') = 'https://grading.example/pop-report/Golf'
                        OR starts_with(replace(url, '%20', ' '), 'https://grading.example/pop-report/Golf/'), false)) AS rows_after
FROM captures
"""

FETCH_LIST_SQL = """
WITH fresh AS (""" + CAPTURE_FRESHNESS_SQL + """),
due AS (
  SELECT DISTINCT f.url FROM (""" + URL_FRONTIER_SQL + """) f
  WHERE f.url IN (SELECT url FROM fresh WHERE status <> 'fresh')
)
SELECT url, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS host,
       CAST(row_number() OVER (PARTITION BY regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)
                               ORDER BY url) - 1 AS DOUBLE) * 1.0 AS offset_seconds
FROM due
"""

CHOOSE_CAPTURE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY url, rendered ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM captures),
l AS (SELECT url, rendered, html FROM r WHERE rn = 1),
u AS (SELECT DISTINCT url FROM captures),
j AS (SELECT u.url, p.html AS plain_html, rd.html AS rendered_html
      FROM u LEFT JOIN l p ON p.url = u.url AND NOT p.rendered
             LEFT JOIN l rd ON rd.url = u.url AND rd.rendered),
w AS (SELECT *, (plain_html IS NULL OR coalesce((""" + _JS_REASON_SQL.replace("html", "plain_html") + """) IS NOT NULL, false)) AS wanted
      FROM j)
SELECT url,
       CASE WHEN wanted AND rendered_html IS NOT NULL THEN 'rendered'
            WHEN NOT wanted AND plain_html IS NOT NULL THEN 'plain' END AS source,
       CASE WHEN wanted AND rendered_html IS NOT NULL THEN rendered_html
            WHEN NOT wanted AND plain_html IS NOT NULL THEN plain_html END AS html,
       wanted AND rendered_html IS NULL AS needs_render
FROM w
"""
