"""Jobs that judge a crawl: how much of the site it has read, what changed
there, and whether the site's own totals agree with what was collected."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from slabstat.operators import crawl as C
from slabstat.plans.refresh import DISCOVERY, discovery_ingest_job
from slabstat.session import new_store
from slabstat.sources.captures import page_copies
from slabstat.sources.tables import read_table

LATEST_CRAWL = datetime(2024, 12, 29, tzinfo=timezone.utc)


def _discovered(spark: SparkSession, root: str, store: str | None) -> dict[str, DataFrame]:
    store = store or new_store(spark, "discovery")
    discovery_ingest_job(spark, root, store)
    return {name: read_table(spark, store, name) for name in DISCOVERY}


def crawl_coverage_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per set, the cards listed and the card pages read, after a discovery run."""
    return C.crawl_coverage(_discovered(spark, root, store), page_copies(spark, root))


def site_changes_job(spark: SparkSession, root: str, since: datetime = LATEST_CRAWL) -> DataFrame:
    """Entries of stored pages that are new, gone or altered since a crawl began."""
    return C.site_changes(page_copies(spark, root), since)


def published_totals_check_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The site's published totals beside the rows of a discovery run."""
    return C.published_totals_check(page_copies(spark, root), _discovered(spark, root, store))
