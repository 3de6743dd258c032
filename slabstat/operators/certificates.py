"""Certificates over time, and the stored card each fed card name means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import GRADE_PATTERN, card_uid, cert_digits, full_match, spaced_url
from slabstat.operators.feed import CARD_KEY


def _trimmed(c: str) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def grade_text(c: str) -> Column:
    """One spelling per grade: numbers with one decimal, other text in capitals."""
    text = _trimmed(c)
    number = F.when(full_match(text, GRADE_PATTERN), text.try_cast("decimal(38,1)").cast("string"))
    return F.coalesce(number, F.upper(text))


def certificate_history(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated versions of each certificate's card and grade, and the feed rows
    that name no certificate.

    A version lasts while card page and grade stay the same in order of
    discovery, so late batches take their place by time. Rows delivered twice
    stand next to each other in that order and count once. The feed moves once,
    by certificate; a certificate has a row per crawl that saw it.
    """
    rows = feed.withColumn("certificate", cert_digits("cert_number"))
    unnamed = F.coalesce("certificate", F.lit("")) == ""
    seen = rows.filter(~unnamed & (_trimmed("tag_grade") != "")).select(
        "certificate", spaced_url("card_url").alias("card_url"), grade_text("tag_grade").alias("grade"),
        "discovered_at", "batch_id", "pos")
    in_time = Window.partitionBy("certificate").orderBy("discovered_at", "batch_id", "pos")
    same = lambda *cols: F.struct(*cols).eqNullSafe(F.lag(F.struct(*cols)).over(in_time))
    marked = seen.withColumn("changed", (~same("card_url", "grade")).cast("long")) \
        .withColumn("sighting", (~same("batch_id", "pos")).cast("long")) \
        .withColumn("version", F.sum("changed").over(in_time))
    versions = marked.groupBy("certificate", "version").agg(
        F.first("card_url").alias("card_url"), F.first("grade").alias("grade"),
        F.min("discovered_at").alias("valid_from"), F.sum("sighting").alias("sightings"))
    following = F.lead("version").over(Window.partitionBy("certificate").orderBy("version"))
    until = F.lead("valid_from").over(Window.partitionBy("certificate").orderBy("version"))
    history = versions.select("certificate", "version", "card_url", "grade", "valid_from", until.alias("valid_to"),
                              following.isNull().alias("is_current"), "sightings")
    return history, rows.filter(unnamed).drop("certificate").withColumn("reason", F.lit("no certificate number"))


def card_match(feed: DataFrame, categories: DataFrame, cards: DataFrame) -> DataFrame:
    """The stored card that each spelling of a card in the feed means.

    A spelling that gives a stored card_uid is exact. Otherwise the sport may
    differ in case and outer white space, and a year of two digits may lie in
    any century from 1800 to 2100; the smallest card_uid found that way wins.
    """
    spelled = feed.groupBy(*CARD_KEY).agg(F.count_distinct("batch_id", "pos").alias("feed_rows"))
    sports = categories.groupBy(F.lower(_trimmed("name")).alias("plain")).agg(F.collect_set("name").alias("names"))
    year = _trimmed("year")
    years = F.when(full_match(year, "^[0-9]{2}$"), F.filter(
        F.transform(F.array(*map(F.lit, ("18", "19", "20", "21"))), lambda century: F.concat(century, year)),
        lambda y: y <= "2100")).otherwise(F.array(year))
    meant = F.flatten(F.transform("names", lambda name: F.transform(years, lambda y: F.struct(
        F.lit("repaired").alias("match"), name.alias("sport"), y.alias("year")))))
    as_is = F.array(F.struct(F.lit("exact").alias("match"), F.col("sport"), F.col("year")))
    tried = spelled.join(sports, F.lower(_trimmed("sport")) == F.col("plain"), "left") \
        .select(*CARD_KEY, "feed_rows", F.explode(F.concat(as_is, F.coalesce(meant, F.array()))).alias("try")) \
        .withColumn("uid", card_uid("try.sport", "try.year", "set_title", "card_name"))
    stored = cards.select(F.col("card_uid").alias("stored_uid")).distinct()
    found = F.when(F.col("stored_uid").isNotNull(), F.struct(F.col("try.match").alias("match"), F.col("uid").alias("uid")))
    # "exact" sorts before "repaired".
    return tried.join(stored, F.col("uid") == F.col("stored_uid"), "left").groupBy(*CARD_KEY).agg(
        F.min(found).alias("best"), F.max("feed_rows").alias("feed_rows")).select(
        *CARD_KEY, F.col("best.uid").alias("card_uid"), F.coalesce("best.match", F.lit("none")).alias("match"), "feed_rows")


CERTIFICATE_HISTORY_SQL = r"""
WITH seen AS (
  SELECT DISTINCT regexp_replace(cert_number, '[^0-9]', '', 'g') AS certificate, replace(card_url, '%20', ' ') AS card_url,
         regexp_replace(tag_grade, '^\s+|\s+$', '', 'g') AS g, discovered_at, batch_id, pos
  FROM grade_row_feed),
graded AS (
  SELECT * EXCLUDE (g), CASE WHEN regexp_full_match(g, '[0-9]+(\.[0-9])?') THEN CAST(CAST(g AS DECIMAL(38,1)) AS VARCHAR)
                             ELSE upper(g) END AS grade
  FROM seen WHERE certificate != '' AND g != ''),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY certificate ORDER BY discovered_at, batch_id, pos)
          - row_number() OVER (PARTITION BY certificate, card_url, grade ORDER BY discovered_at, batch_id, pos) AS run
  FROM graded),
versions AS (
  SELECT certificate, card_url, grade, min(discovered_at) AS valid_from, min((discovered_at, batch_id, pos)) AS begun,
         count(*) AS sightings
  FROM runs GROUP BY certificate, card_url, grade, run)
SELECT certificate, row_number() OVER w AS version, card_url, grade, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(certificate) OVER w IS NULL AS is_current, sightings
FROM versions WINDOW w AS (PARTITION BY certificate ORDER BY begun)
"""
