"""What crawls have read, what they found changed, and how it compares with
the totals that the site publishes.

All functions take page copies (the columns of ``captures``) and read each
copy's HTML once. URLs written with ``%20`` and with spaces are one page.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import canonical_year, spaced_url
from slabstat.operators import pages as P
from slabstat.operators.html import read_pages
from slabstat.session import shared_dir

SET_KEY = ["sport", "year", "set_title"]
MEASURES = {"num_sets": "sets_per_year", "total_items": "cards_per_set", "total_graded": "card_grade_rows"}


def crawl_coverage(tables: Mapping[str, DataFrame], copies: DataFrame) -> DataFrame:
    """Per set of the discovery `tables`: cards listed, cards with a page, pages
    of which some copy holds a certificate, certificates kept, and when the
    latest of those copies was fetched.

    All three tables are counted in one pass over the set key. Certificates of
    sets that no list names give no row.
    """
    certificates = P.extract_grade_rows(copies)
    read = certificates.groupBy(spaced_url("url").alias("page")).agg(F.max("fetched_at").alias("read_at"))
    none = F.lit(0).cast("long")
    cards = (tables["cards_per_set"].select(*SET_KEY, spaced_url(F.get("card_urls", F.lit(0))).alias("page"))
             .join(read, "page", "left")
             .select(*SET_KEY, F.lit(1).alias("listed"), F.col("page").isNotNull().cast("long").alias("paged"), "read_at",
                     none.alias("certificates"), F.lit(True).alias("known")))
    empty = lambda df, found, known: df.select(
        *SET_KEY, none.alias("listed"), none.alias("paged"), F.lit(None).cast("timestamp").alias("read_at"),
        found.alias("certificates"), F.lit(known).alias("known"))
    rows = (cards.unionByName(empty(tables["sets_per_year"], none, True))
            .unionByName(empty(tables["card_grade_rows"], F.lit(1).cast("long"), False)))
    sums = rows.groupBy(*SET_KEY).agg(
        F.sum("listed").alias("cards_listed"), F.sum("paged").alias("card_pages"), F.count("read_at").alias("pages_read"),
        F.sum("certificates").alias("certificates"), F.max("read_at").alias("last_read"), F.bool_or("known").alias("known"))
    rate = F.when(F.col("card_pages") > 0, F.col("pages_read") / F.col("card_pages") * 100)
    return sums.filter("known").select(*SET_KEY, "cards_listed", "card_pages", "pages_read", "certificates",
                                       rate.alias("success_rate"), "last_read")


def _kept_entries() -> Column:
    """A page's entries as (entry, values), in page order."""
    named = F.filter("elements", lambda e: (e["name"] != "") & (F.upper(e["name"]) != "TOTALS"))
    rest = lambda cells: F.slice(cells, F.lit(2), F.greatest(F.size(cells) - 1, F.lit(0)))
    entry = lambda name, values: F.struct(name.alias("entry"), values.alias("values"))
    listed = F.transform(named, lambda e: entry(F.when(F.col("level") == "years", canonical_year(e["name"]))
                                                .otherwise(e["name"]), rest(e["cells"])))
    certificates = F.transform("grade_rows", lambda c: entry(F.get(c, F.lit(3)), F.slice(c, 1, 3)))
    return F.filter(F.when(F.col("level") == "details", certificates).otherwise(listed),
                    lambda e: e["entry"].isNotNull() & (e["entry"] != ""))


def read_copies(copies: DataFrame, *columns: Column, levels=P.LEVELS) -> DataFrame:
    """(level, url, fetched_at, rendered, place, *columns): every distinct copy
    with HTML of the named levels. `columns` are made from what the page holds.

    `place` orders different copies of one page and moment as their HTML does.
    The rows are written once, as every reader would parse all pages again.
    """
    pages = copies.filter(F.col("html").isNotNull() & F.col("level").isin(*levels)).select(
        "level", spaced_url("url").alias("url"), "fetched_at", "rendered", F.sha2("html", 256).alias("checksum"), "html")
    shared_dir(copies.sparkSession)
    moment = ["level", "url", "fetched_at", "rendered"]
    read = read_pages(pages, scanned=True, fields=["elements", "grade_rows"]).select(*moment, "checksum", *columns).checkpoint(eager=True)
    tied = read.groupBy(*moment).agg(F.min("checksum").alias("a"), F.max("checksum").alias("b")).filter("a != b")
    places = pages.join(tied.select(*moment), moment, "left_semi").distinct().select(
        *moment, "checksum", F.row_number().over(Window.partitionBy(*moment).orderBy("html")).alias("nth"))
    return read.join(places, [*moment, "checksum"], "left").withColumn("place", F.coalesce("nth", F.lit(0))).drop("nth", "checksum")


def site_changes(copies: DataFrame, since: datetime) -> DataFrame:
    """Entries that the last readable copy of a page from `since` on has, lacks
    or states otherwise than the last readable copy before.

    Copies without entries, such as failed fetches, are passed over, so they
    never remove anything. A page without a copy from `since` on gives nothing;
    one without an earlier copy has only added entries.
    """
    read = read_copies(copies, _kept_entries().alias("entries")).filter(F.size("entries") > 0)
    order = F.struct("fetched_at", "rendered", "place")
    late = F.col("fetched_at") >= F.lit(since)
    pages = read.groupBy("level", "url").agg(F.max_by("entries", F.when(~late, order)).alias("before"),
                                             F.max_by("entries", F.when(late, order)).alias("after")).filter("after is not null")
    numbered = lambda side, new: F.transform(F.coalesce(side, F.filter("after", lambda e: F.lit(False))), lambda e, i: F.struct(
        e["entry"].alias("entry"), e["values"].alias("values"), i.alias("nth"), F.lit(new).alias("new")))
    entries = pages.select("level", "url", F.explode(F.concat(numbered("before", False), numbered("after", True))).alias("e"))
    last = lambda new: F.max_by("e.values", F.when(F.col("e.new") == new, F.col("e.nth")))
    both = entries.groupBy("level", "url", "e.entry").agg(last(False).alias("old_values"), last(True).alias("new_values"))
    change = F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(
        "level", "url", "entry", change.alias("change"), "old_values", "new_values")


def published_totals(copies: DataFrame) -> DataFrame:
    """(sport, year, num_sets, total_items, total_graded) as the last entry of
    each sport on a root page and of each year on a sport page states them; year
    is NULL for a whole sport. Commas within numbers are ignored."""
    entries = read_copies(copies, F.col("elements"), levels=("categories", "years")).select(
        "level", "url", "fetched_at", "rendered", "place", F.explode("elements").alias("e")).select("*", "e.*")
    plain = entries.withColumn("cells", F.transform("cells", lambda c: F.regexp_replace(c, "(?<=[0-9]),(?=[0-9])", "")))
    under_base = F.when(F.col("url").startswith(P.REPORT_BASE + "/"),
                        F.get(F.split(F.substring("url", len(P.REPORT_BASE) + 2, 1 << 30), "/"), F.lit(0)))
    yearly = F.col("level") == "years"
    keyed = P.drop_totals_rows(plain).select(
        F.when(yearly, under_base).otherwise(F.col("name")).alias("sport"),
        F.when(yearly, canonical_year("name")).alias("year"), "level",
        F.struct("fetched_at", "rendered", "place", "pos").alias("seq"), F.struct(*P.metrics()).alias("numbers"))
    return keyed.filter(F.col("sport").isNotNull() & ((F.col("level") == "categories") | F.col("year").isNotNull())) \
        .groupBy("sport", "year").agg(F.max_by("numbers", "seq").alias("numbers")).select("sport", "year", "numbers.*")


def published_totals_check(copies: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The site's own totals per sport and per (sport, year) beside the number
    of sets, cards and certificates in the discovery `tables`. Everything found
    on either side has a row; a sport known only by its years has one too."""
    published = published_totals(copies).select("sport", "year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("published"), F.lit(0).cast("long").alias("collected"))
        for m in MEASURES])).alias("m")).select("sport", "year", "m.*")
    rows = published
    for measure, table in MEASURES.items():
        counts = tables[table].groupBy("sport", "year").agg(F.count("*").alias("collected"))
        rows = rows.unionByName(counts.select("sport", "year", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"),
                                              F.lit(None).cast("long").alias("published"), "collected")
                                .withColumn("collected", F.when(F.col("measure") == measure, F.col("collected")).otherwise(0)))
    # A year's rows count towards its sport too, but not the numbers published for the year.
    whole = rows.filter("year is not null").select("sport", F.lit(None).cast("string").alias("year"), "measure",
                                                   F.lit(None).cast("long").alias("published"), "collected")
    return rows.unionByName(whole).groupBy("sport", "year", "measure").agg(
        F.max("published").alias("published"), F.sum("collected").alias("collected")).withColumn(
            "difference", F.col("published") - F.col("collected"))
