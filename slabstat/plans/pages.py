"""Page jobs over the stored captures and the core tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import pages as P
from slabstat.session import new_store
from slabstat.sources.tables import read_table

CRAWL_AS_OF = datetime(2024, 12, 29, 6, tzinfo=timezone.utc)


def _captures(spark, root) -> DataFrame:
    return read_table(spark, root, "captures")


def _frontier(spark, root) -> DataFrame:
    return P.url_frontier(*[read_table(spark, root, n) for n in ("categories", "years", "sets", "cards")])


def extract_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_categories(_captures(spark, root))


def extract_years_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_years(_captures(spark, root))


def extract_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_sets(_captures(spark, root))


def extract_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_cards(_captures(spark, root))


def extract_card_header_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_card_header(_captures(spark, root))


def extract_grade_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_grade_rows(_captures(spark, root))


def needs_javascript_job(spark: SparkSession, root: str) -> DataFrame:
    return P.needs_javascript(_captures(spark, root))


def choose_capture_job(spark: SparkSession, root: str, force: bool = False,
                       fallback: bool = True) -> DataFrame:
    return P.choose_capture(_captures(spark, root), force, fallback)


def url_frontier_job(spark: SparkSession, root: str) -> DataFrame:
    return _frontier(spark, root)


def page_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored HTML for every card detail URL, keyed by the card id."""
    requests = (read_table(spark, root, "cards").filter(F.col("detail_url").isNotNull())
                .select(F.col("id").alias("pos"), F.col("detail_url").alias("url")))
    return P.page_lookup(requests, _captures(spark, root))


def capture_freshness_job(spark: SparkSession, root: str, as_of: datetime = CRAWL_AS_OF) -> DataFrame:
    return P.capture_freshness(P.crawl_requests(_frontier(spark, root)), _captures(spark, root), as_of)


def fetch_list_job(spark: SparkSession, root: str, as_of: datetime = CRAWL_AS_OF,
                   rate_limit: float = 1.0) -> DataFrame:
    """Frontier URLs that are not fresh at ``as_of``, spaced per host."""
    frontier = _frontier(spark, root)
    fresh = P.capture_freshness(P.crawl_requests(frontier), _captures(spark, root), as_of)
    due = (frontier.select("url")
           .join(fresh.filter(F.col("status") != "fresh").select("url"), "url", "left_semi"))
    return P.fetch_list(due, rate_limit)


def hierarchy_walk_job(spark: SparkSession, root: str, sports=()) -> DataFrame:
    return P.hierarchy_walk(_captures(spark, root), sports)


def content_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return P.content_changes(_captures(spark, root))


def capture_stats_job(spark: SparkSession, root: str, as_of: datetime = CRAWL_AS_OF) -> DataFrame:
    return P.capture_stats(_captures(spark, root), as_of)


def invalidate_captures_job(spark: SparkSession, root: str, sport: str = "Golf",
                            store: str | None = None) -> DataFrame:
    """Remove one sport's captures, write the remaining table and report the
    counts before, removed and after."""
    store = store or new_store(spark, "captures")
    captures = _captures(spark, root)
    kept, _ = P.invalidate_captures(captures, sport)
    kept.write.mode("overwrite").parquet(f"{store}/captures.parquet")
    hit = P.invalidation_hit()
    return captures.agg(F.count(F.lit(1)).alias("rows_before"),
                        F.count_if(hit(sport)).alias("rows_removed"),
                        F.count_if(~hit(sport)).alias("rows_after"))
