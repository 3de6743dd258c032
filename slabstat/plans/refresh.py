"""End-to-end jobs: stored pages to discovery tables, and the weekly refresh.

discovery_ingest: choose the copy of each stored page to read (plain, or the
rendered copy when the plain one needs a browser), read all five levels in
one pass over the chosen pages, and merge the entries into years_index,
sets_per_year, cards_per_set and card_grade_rows. The parent names of an
entry come from its page's URL path; a card page takes its card name from
the set page that links to it. Entries that break a table rule (a year that
is not four digits, a grade row without a certificate) are quarantined.

weekly_refresh: discovery from new captures, the card dimension from what was
discovered and the certificate feed, a new snapshot from the feed, its totals at
every scope, and the monthly population report history for it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.functions.columns import canonical_year, digits_to_int, parse_completed, spaced_url
from slabstat.operators import pages as P
from slabstat.operators import reports as R
from slabstat.operators.feed import CARD_KEY
from slabstat.operators.html import read_pages
from slabstat.operators.merge import KEEP, merge
from slabstat.plans import feed as feed_jobs
from slabstat.session import new_store, shared_dir
from slabstat.sources import monthly
from slabstat.sources.captures import page_copies
from slabstat.sources.tables import SPECS, read_table, table_exists

BASE = P.REPORT_BASE
DISCOVERY = ("years_index", "sets_per_year", "cards_per_set", "card_grade_rows")
REFRESH_AS_OF = datetime(2024, 12, 30, tzinfo=timezone.utc)


def chosen_pages(captures: DataFrame) -> DataFrame:
    """The copy of each URL to read, with its URL path parts and the time that
    copy was fetched. A page that wants a render nobody stored is read from its
    latest stored copy instead. ``depth`` is NULL outside the report base."""
    store = P.stored_pages(captures)
    latest = (store.index.filter(F.col("checksum").isNotNull()).groupBy("url")
              .agg(F.max(F.struct("fetched_at", "rendered", "place", "checksum")).alias("latest")))
    missing = F.col("checksum").isNull()
    chosen = (P.choose_copies(store.index).join(latest, "url").select(
        "url", F.when(missing, F.col("latest.fetched_at")).otherwise(F.col("fetched_at")).alias("fetched_at"),
        F.coalesce("checksum", "latest.checksum").alias("checksum")))
    choice = store.with_html(chosen).drop("checksum")
    path = F.expr(f"substring(page_url, {len(BASE) + 2})")
    return (choice.withColumn("page_url", spaced_url("url"))
            .withColumn("parts", F.when(F.col("page_url") == BASE, F.array().cast("array<string>"))
                        .when(F.col("page_url").startswith(BASE + "/"), F.split(path, "/")))
            .withColumn("depth", F.when(F.col("parts").isNotNull(), F.size("parts"))))


def _part(i: int):
    """The i-th segment of a page's URL path below the report base."""
    return F.get("parts", i)


def discovery_rows(captures: DataFrame):
    """Entries of every level as discovery rows: a dict of DataFrames per
    table, plus the quarantined entries with their reasons."""
    pages = chosen_pages(captures)
    # Parse every page once: the four tables below all read these rows.
    shared_dir(captures.sparkSession)
    read = (read_pages(pages.select("url", "page_url", "parts", "depth", "fetched_at", "html"),
                       fields=["elements", "grade_rows"])
            .checkpoint(eager=True))
    elems = P.drop_totals_rows(
        read.select("url", "parts", "depth", "fetched_at", F.explode("elements").alias("e"))
        .select("url", "parts", "depth", "fetched_at", "e.*"))
    years = (elems.filter(F.col("depth") == 1)
             .select(_part(0).alias("sport"), canonical_year("name").alias("year"),
                     F.col("fetched_at").alias("discovered_at"), "name"))
    bad_years = years.filter(F.col("year").isNull() | (F.length("year") != 4)).select(
        F.lit("years_index").alias("table_name"), F.col("name").alias("entry"),
        F.lit("year is not four digits").alias("reason"))
    years = years.filter(F.col("year").isNotNull() & (F.length("year") == 4))
    years_index = years.select(
        "sport", "year", F.concat_ws("/", F.lit(BASE), "sport", "year").alias("year_url"),
        F.lit(True).alias("is_active"), "discovered_at")
    # Numeric cells after the name, keyed by their position in the row.
    metric_map = F.map_from_entries(F.filter(
        F.transform(F.slice("cells", F.lit(2), F.size("cells")), lambda c, i: F.struct(
            F.concat(F.lit("cell_"), (i + 1).cast("string")).alias("k"),
            digits_to_int(F.regexp_replace(c, ",", "")).cast("double").alias("v"))),
        lambda kv: kv["v"].isNotNull()))
    sets = elems.filter(F.col("depth") == 2).select(
        _part(0).alias("sport"), _part(1).alias("year"),
        F.concat_ws("/", F.lit(BASE), _part(0), _part(1)).alias("year_url"),
        F.col("name").alias("set_title"),
        F.array(F.concat_ws("/", F.lit(BASE), _part(0), _part(1), F.col("name"))).alias("set_urls"),
        F.when(F.size("cells") > 1, metric_map).alias("metrics"),
        F.lit(True).alias("is_active"), F.col("fetched_at").alias("discovered_at"))
    cards = elems.filter(F.col("depth") == 3).select(
        _part(0).alias("sport"), _part(1).alias("year"), _part(2).alias("set_title"),
        F.concat_ws("/", F.lit(BASE), _part(0), _part(1), _part(2)).alias("set_url"),
        F.col("name").alias("card_name"),
        F.array_compact(F.array("link")).alias("card_urls"),
        F.when(F.size("cells") > 1, metric_map).alias("metrics"),
        F.lit(True).alias("is_active"), F.col("fetched_at").alias("discovered_at"), "link")
    card_names = (cards.filter(F.col("link").isNotNull())
                  .groupBy(spaced_url("link").alias("page_url"))
                  .agg(F.min(F.struct("sport", "year", "set_title", "card_name", "link")).alias("card")))
    # A card page takes its names from the set page that links to it. Without
    # one, what follows the set in its path is the card, slashes included.
    detail_pages = (read.join(card_names, "page_url", "left")
                    .filter(F.col("card").isNotNull() | (F.col("depth") >= 4)))
    named = lambda field, i: F.coalesce(F.col(f"card.{field}"), _part(i)).alias(field)
    rows = detail_pages.select(
        named("sport", 0), named("year", 1), named("set_title", 2),
        F.coalesce("card.card_name", F.array_join(F.slice("parts", F.lit(4), F.size("parts")), "/")).alias("card_name"),
        F.coalesce("card.link", "url").alias("card_url"), "fetched_at",
        F.posexplode("grade_rows").alias("pos", "cells"))
    grade_rows = rows.select(
        "sport", "year", "set_title", "card_name", "card_url",
        F.get("cells", 0).alias("rank"), F.get("cells", 1).alias("tag_grade"),
        F.lit(None).cast("string").alias("report_url"), F.lit(None).cast("string").alias("rank_by_grade"),
        F.lit(None).cast("string").alias("chronology"), F.lit(None).cast("string").alias("chron_by_grade"),
        F.get("cells", 2).alias("completed_date_raw"), F.get("cells", 3).alias("cert_number"),
        F.col("fetched_at").alias("discovered_at"), "pos")
    bad_rows = grade_rows.filter(F.col("cert_number").isNull()).select(
        F.lit("card_grade_rows").alias("table_name"),
        F.concat_ws(" / ", "sport", "year", "set_title", "card_name", "rank").alias("entry"),
        F.lit("cert_number is NULL").alias("reason"))
    unplaced = (read.filter(F.col("depth").isNull()).join(card_names, "page_url", "left_anti").select(
        F.lit("pages").alias("table_name"), F.col("url").alias("entry"),
        F.lit("page is outside the report base and no set page links to it").alias("reason")))
    tables = {"years_index": years_index, "sets_per_year": sets,
              "cards_per_set": cards.drop("link"),
              "card_grade_rows": grade_rows.filter(F.col("cert_number").isNotNull())}
    return tables, bad_years.unionByName(bad_rows).unionByName(unplaced)


_KEYS = {"years_index": ["sport", "year"], "sets_per_year": ["sport", "year", "set_title"],
         "cards_per_set": ["sport", "year", "set_title", "card_name"],
         "card_grade_rows": ["sport", "year", "set_title", "card_name", "cert_number"]}


def merge_discovery(current: dict[str, DataFrame], found: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge newly found entries into the discovery tables: the latest
    discovery of a key wins for every column but discovered_at, which keeps
    the first."""
    out = {}
    for name in DISCOVERY:
        batch = found[name]
        seq = F.struct(F.col("discovered_at"), *([F.col("pos")] if "pos" in batch.columns else []))
        batch = batch.withColumn("_seq", seq)
        if name == "card_grade_rows":
            batch = batch.withColumn("completed_date_iso", F.lit(None).cast("timestamp"))
        out[name] = merge(current[name], batch, _KEYS[name], {"discovered_at": KEEP}, seq="_seq")
        if name == "card_grade_rows":
            out[name] = out[name].withColumn("completed_date_iso",
                                             parse_completed("completed_date_raw"))
    return out


def _empty(spark, name):
    return spark.createDataFrame([], SPECS[name].schema)


def discovery_ingest_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read all stored pages into the four discovery tables (merged into the
    tables already in ``root`` when present) and report rows and
    quarantined entries per table."""
    store = store or new_store(spark, "discovery")
    found, bad = discovery_rows(page_copies(spark, root))
    current = {name: read_table(spark, root, name) if table_exists(spark, root, name)
               else _empty(spark, name) for name in DISCOVERY}
    merged = merge_discovery(current, found)
    bad.write.mode("overwrite").parquet(f"{store}/_quarantine")
    parts = []
    quarantined = spark.read.parquet(f"{store}/_quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("quarantined"))
    for name in DISCOVERY:
        merged[name].write.mode("overwrite").parquet(f"{store}/{name}.parquet")
        n = spark.read.parquet(f"{store}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(n.select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.join(quarantined, "table_name", "left")
            .select("table_name", "rows", F.coalesce("quarantined", F.lit(0)).alias("quarantined")))


def weekly_refresh_job(spark: SparkSession, root: str, store: str | None = None,
                       as_of: datetime = REFRESH_AS_OF) -> DataFrame:
    """One weekly run: discovery tables from the stored pages; the card
    dimension from the feed and the cards discovered; a new complete snapshot
    at ``as_of`` from the feed; totals of that snapshot at every scope from the
    refreshed core tables; and the monthly report
    history rewritten for the months of the new snapshot. Every table is
    written under ``store``; returns rows written per table."""
    store = store or new_store(spark, "weekly")
    discovery_ingest_job(spark, root, f"{store}/discovery")
    found = [spark.read.parquet(f"{store}/discovery/{t}.parquet").select(*CARD_KEY)
             for t in ("cards_per_set", "card_grade_rows")]
    feed_jobs.core_load_job(spark, root, f"{store}/core", as_of=as_of, found=found[0].unionByName(found[1]))
    feed_jobs.snapshot_build_job(spark, root, f"{store}/snapshot", as_of=as_of)
    core = f"{store}/core"
    snap = f"{store}/snapshot"
    cats = spark.read.parquet(f"{core}/categories.parquet")
    years = spark.read.parquet(f"{core}/years.parquet")
    sets = spark.read.parquet(f"{core}/sets.parquet")
    cards = spark.read.parquet(f"{core}/cards.parquet")
    snapshots = spark.read.parquet(f"{snap}/snapshots.parquet")
    grades = spark.read.parquet(f"{snap}/grades.parquet")
    pops = read_table(spark, root, "populations").unionByName(
        spark.read.parquet(f"{snap}/populations.parquet"))
    new_snap = snapshots.filter(F.col("captured_at") == F.lit(as_of))
    R.card_totals_tree(cats, years, sets, cards, pops, new_snap).write.mode("overwrite").parquet(f"{store}/_cards")
    tree = spark.read.parquet(f"{store}/_cards")
    R.rollup_rows(tree, R.totals_per_set(tree)).drop("card_name") \
        .write.mode("overwrite").parquet(f"{store}/totals_rollup.parquet")
    cat_t, year_t, set_t = R.totals_by_ids(R.totals_per_set(tree))
    stamp = F.lit(as_of).cast("timestamp")
    for name, df in (("category_totals", cat_t), ("year_totals", year_t), ("set_totals", set_t)):
        df.withColumn("last_updated", stamp).write.mode("overwrite").parquet(f"{store}/{name}.parquet")
    valid, _ = R.population_reports(pops.join(new_snap.select(F.col("id").alias("snapshot_id")),
                                              "snapshot_id", "left_semi"), grades, new_snap)
    history = f"{store}/population_reports"
    monthly.write_months(valid.withColumn("created_at", stamp).withColumn("updated_at", stamp), history)
    written = [("discovery", t) for t in DISCOVERY] + [
        ("core", "categories"), ("core", "years"), ("core", "sets"), ("core", "cards"),
        ("snapshot", "snapshots"), ("snapshot", "populations"), ("totals", "totals_rollup"),
        ("totals", "category_totals"), ("totals", "year_totals"), ("totals", "set_totals")]
    paths = {("discovery", t): f"{store}/discovery/{t}.parquet" for t in DISCOVERY}
    paths.update({("core", t): f"{core}/{t}.parquet" for t in ("categories", "years", "sets", "cards")})
    paths.update({("snapshot", t): f"{snap}/{t}.parquet" for t in ("snapshots", "populations")})
    paths.update({("totals", t): f"{store}/{t}.parquet"
                  for t in ("totals_rollup", "category_totals", "year_totals", "set_totals")})
    parts = [spark.read.parquet(paths[k]).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(k[0]).alias("step"), F.lit(k[1]).alias("table_name"), "rows")
             for k in written]
    parts.append(monthly.read_months(spark, history).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("reports").alias("step"), F.lit("population_reports").alias("table_name"),
                         "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
