"""Stored pages in two parts: a narrow index of all copies, and their HTML.

Jobs that choose among copies (the latest, the rendered one, the pages a walk
reaches) decide on the index, which holds no HTML, and then read the HTML of
the chosen copies alone. HTML is kept once per distinct content in a table
bucketed by checksum, so that read joins without moving a page, and a short
list of pages reads only its buckets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import spaced_url
from slabstat.session import new_store

BUCKETS = 64
#: Up to this many checksums are looked up by name, which skips other buckets.
FEW = 200


@dataclass(frozen=True)
class PageStore:
    """`index` has one row per stored copy: url, page_url (every ``%20`` a
    space), fetched_at, rendered, checksum (NULL without HTML), render_reason,
    and place, which orders different copies of one moment as their HTML does,
    after those without HTML. `table` names the HTML table."""

    index: DataFrame
    table: str

    def html(self) -> DataFrame:
        return self.index.sparkSession.table(self.table)

    def with_html(self, chosen: DataFrame) -> DataFrame:
        """`chosen` with its HTML looked up by its column checksum; NULL where
        that is NULL."""
        return chosen.join(self.html(), "checksum", "left")

    def with_html_of_few(self, chosen: DataFrame) -> DataFrame:
        """The rows of `chosen` that have HTML. If they are few, only the
        buckets that hold them are read."""
        some = [r.checksum for r in chosen.select("checksum").filter("checksum is not null").distinct().limit(FEW + 1).collect()]
        html = self.html() if len(some) > FEW else self.html().filter(F.col("checksum").isin(some))
        return chosen.join(html, "checksum")


def with_places(copies: DataFrame, html: DataFrame, moment: list[str], key: list[str]) -> DataFrame:
    """`copies` with place, the order of their HTML among the different copies
    that share `moment`: -1 without HTML, 0 where there is no other. HTML is
    found by `key`, and only that of such copies is read."""
    tied = copies.groupBy(*moment).agg(F.min("checksum").alias("least"), F.max("checksum").alias("most")) \
        .filter("least != most").select(*moment)
    places = copies.join(tied, moment, "left_semi").select(*moment, *key).distinct().join(html, key).select(
        *moment, "checksum", F.row_number().over(Window.partitionBy(*moment).orderBy("html")).alias("nth"))
    place = F.when(F.col("checksum").isNull(), F.lit(-1)).otherwise(F.coalesce("nth", F.lit(0)))
    return copies.join(places, [*moment, "checksum"], "left").withColumn("place", place).drop("nth")


def build_page_store(captures: DataFrame, render_reason: Column, folder: str | None = None,
                     buckets: int = BUCKETS, known: PageStore | None = None) -> PageStore:
    """Store `captures` under a fresh folder, `render_reason` being an
    expression over their html. With `known`, a store of as many buckets, its
    copies are kept as well: its index is carried over, and only HTML that it
    lacks is added to its table."""
    spark = captures.sparkSession
    folder = folder or new_store(spark, "pages")
    stored = captures.withColumn("checksum", F.md5("html"))
    fresh = stored.filter(F.col("checksum").isNotNull()).select("checksum", "html")
    if known is None:
        table = f"pages_{uuid.uuid4().hex[:12]}"
        fresh.repartition(buckets, "checksum").dropDuplicates(["checksum"]).write.format("parquet") \
            .bucketBy(buckets, "checksum").sortBy("checksum").option("path", f"{folder}/html").saveAsTable(table)
    else:
        table = known.table
        fresh.join(known.html().select("checksum"), "checksum", "left_anti") \
            .repartition(buckets, "checksum").dropDuplicates(["checksum"]).write.insertInto(table)
    columns = ["url", "page_url", "fetched_at", "rendered", "checksum", "render_reason"]
    index = stored.withColumn("page_url", spaced_url("url")).withColumn("render_reason", render_reason).select(*columns)
    if known is not None:
        index = index.unionByName(known.index.select(*columns))
    with_places(index, spark.table(table), ["page_url", "rendered", "fetched_at"], ["checksum"]).write.parquet(f"{folder}/index")
    return PageStore(spark.read.parquet(f"{folder}/index"), table)


def open_page_store(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> PageStore:
    """A page store that an earlier session built under `folder`."""
    table = f"pages_{uuid.uuid4().hex[:12]}"
    spark.sql(f"create table {table} (checksum string, html string) using parquet "
              f"clustered by (checksum) sorted by (checksum) into {int(buckets)} buckets location '{folder}/html'")
    return PageStore(spark.read.parquet(f"{folder}/index"), table)
