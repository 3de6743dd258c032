"""Certificate feed: fold grade rows into discovery tables, derive the card
dimension, build population snapshots.

The feed delivers certificate rows extracted from card pages in batches.
Rows apply in ``(batch_id, pos)`` order; a row repeated with the same
``(batch_id, pos)`` is a replay. Every reduction here is an aggregate keyed by
the natural key with ``min_by``/``max_by`` on that order, so replays change
nothing, the result does not depend on how rows are split into batches, and
map-side partial aggregation keeps a hot card from piling up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstat.functions.columns import (card_uid, cert_digits, four_digit_year, grade_value,
                                        parse_completed)
from slabstat.operators.merge import KEEP, merge
from slabstat.sources.tables import GRADE_ROW_COLUMNS

GRADE_ROW_KEY = ["sport", "year", "set_title", "card_name", "cert_number"]
CARD_KEY = ["sport", "year", "set_title", "card_name"]
REPORT_BASE = "https://grading.example/pop-report"


def _seq():
    """The order feed rows apply in."""
    return F.struct(F.col("batch_id"), F.col("pos"))


def split_grade_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted feed rows and rejected ones (NULL cert_number) with the reason."""
    ok = feed.filter(F.col("cert_number").isNotNull())
    bad = (feed.filter(F.col("cert_number").isNull())
           .withColumn("reason", F.lit("cert_number is NULL")))
    return ok, bad


def reduce_grade_rows(rows: DataFrame) -> DataFrame:
    """One row per certificate key with ordering bounds kept: discovered_at of
    the first row, every other column from the last row. The bounds
    ``first_seq``/``last_seq`` let a later partial result be folded in."""
    value_cols = [c for c in GRADE_ROW_COLUMNS if c not in CARD_KEY]
    return (rows.withColumn("_seq", _seq())
            .groupBy(*GRADE_ROW_KEY)
            .agg(F.min_by("discovered_at", "_seq").alias("discovered_at"),
                 F.max_by(F.struct(*value_cols), "_seq").alias("_last"),
                 F.min("_seq").alias("first_seq"),
                 F.max("_seq").alias("last_seq"))
            .select(*GRADE_ROW_KEY, *[F.col(f"_last.{c}").alias(c) for c in value_cols],
                    "discovered_at", "first_seq", "last_seq"))


def fold_reduced(current: DataFrame, *incoming: DataFrame) -> DataFrame:
    """Combine reduced grade-row sets (same columns) per key by their
    ordering bounds: the earlier first row gives discovered_at, the later
    last row gives the values. Associative and idempotent, so micro-batches
    may arrive late, out of order or twice."""
    value_cols = [c for c in GRADE_ROW_COLUMNS if c not in CARD_KEY]
    both = current
    for other in incoming:
        both = both.unionByName(other)
    return (both.groupBy(*GRADE_ROW_KEY)
            .agg(F.min_by("discovered_at", "first_seq").alias("discovered_at"),
                 F.max_by(F.struct(*value_cols), "last_seq").alias("_last"),
                 F.min("first_seq").alias("first_seq"),
                 F.max("last_seq").alias("last_seq"))
            .select(*GRADE_ROW_KEY, *[F.col(f"_last.{c}").alias(c) for c in value_cols],
                    "discovered_at", "first_seq", "last_seq"))


def finish_grade_rows(reduced: DataFrame) -> DataFrame:
    """Reduced rows in the card_grade_rows layout."""
    return reduced.select(
        "sport", "year", "set_title", "card_name", "card_url", "rank", "tag_grade", "report_url",
        "rank_by_grade", "chronology", "chron_by_grade", "completed_date_raw",
        parse_completed("completed_date_raw").alias("completed_date_iso"), "cert_number",
        F.lit(True).alias("is_active"), "discovered_at")


def grade_row_merge(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold the feed into card_grade_rows: one current row per certificate of
    a card (key compared exactly as stored). Returns ``(rows, rejected)``."""
    ok, bad = split_grade_rows(feed)
    return finish_grade_rows(reduce_grade_rows(ok)), bad


def card_keys(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct card keys (sport, year, set_title, card_name as stored) with
    the integer year and card_uid; rows whose year is not four digits in
    1800-2100 are rejected. The id is computed once per distinct key."""
    y = four_digit_year("year")
    good = feed.filter(y.isNotNull())
    bad = feed.filter(y.isNull()).withColumn("reason", F.lit("year is not four digits in 1800-2100"))
    keys = (good.select(*CARD_KEY).distinct()
            .select("sport", four_digit_year("year").alias("year"), "set_title", "card_name",
                    card_uid("sport", "year", "set_title", "card_name").alias("card_uid")))
    return keys, bad


def grade_values(feed: DataFrame) -> DataFrame:
    """Each distinct non-NULL grade label with its numeric value."""
    return (feed.select("tag_grade").filter(F.col("tag_grade").isNotNull()).distinct()
            .select("tag_grade", grade_value("tag_grade").alias("grade_value")))


def snapshot_counts(feed: DataFrame, as_of: datetime) -> DataFrame:
    """One population snapshot from the feed as of a time: distinct
    certificates (by their digits) per card and numeric grade, and each
    card's total. Rows discovered after ``as_of``, without a digit in the
    certificate, with an unreadable grade or a bad year do not count."""
    digits = cert_digits("cert_number")
    gv = grade_value("tag_grade")
    rows = (feed.filter((F.col("discovered_at") <= F.lit(as_of)) & (F.length(digits) > 0)
                        & gv.isNotNull() & four_digit_year("year").isNotNull())
            .select(*CARD_KEY, gv.alias("grade_value"), digits.alias("cert")))
    # Count per card key first; the card id is computed once per card.
    per_key = (rows.groupBy(*CARD_KEY, "grade_value")
               .agg(F.count_distinct("cert").alias("count")))
    with_uid = per_key.withColumn("card_uid", card_uid("sport", "year", "set_title", "card_name"))
    w = Window.partitionBy("card_uid")
    return with_uid.select("card_uid", "grade_value", F.col("count").cast("bigint").alias("count"),
                           F.sum("count").over(w).cast("bigint").alias("total_graded"))


def approx_cert_count(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct certificates per sport (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    digits = cert_digits("cert_number")
    return (feed.filter(F.length(digits) > 0)
            .groupBy("sport")
            .agg(F.approx_count_distinct(digits, rsd).cast("double").alias("approx_certs")))


def scope_filter(feed: DataFrame, sports: Sequence[str] = (), years: Sequence[str] = (),
                 sets: Sequence[str] = (), cards: Sequence[str] = ()) -> DataFrame:
    """Rows whose sport, year, set and card are in the given allow-lists,
    compared exactly; an empty list means no filter on that level."""
    out = feed
    for col, allowed in (("sport", sports), ("year", years), ("set_title", sets),
                         ("card_name", cards)):
        if allowed:
            out = out.filter(F.col(col).isin(list(allowed)))
    return out


def years_index(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Maintain years_index: one row per (sport, year) with its URL (rewritten
    each time) and first discovery time."""
    batch = feed.select("sport", "year",
                        F.concat_ws("/", F.lit(REPORT_BASE), "sport", "year").alias("year_url"),
                        "discovered_at", _seq().alias("_seq"))
    return _discovery_upsert(batch, target, ["sport", "year"],
                             ["sport", "year", "year_url", "discovered_at", "is_active"])


def sets_per_year(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Maintain sets_per_year: set_urls is rewritten whole with the latest
    one-element list, never merged; first discovery time kept."""
    year_url = F.concat_ws("/", F.lit(REPORT_BASE), "sport", "year")
    batch = feed.select("sport", "year", "set_title", year_url.alias("year_url"),
                        F.array(F.concat_ws("/", year_url, "set_title")).alias("set_urls"),
                        F.lit(None).cast("map<string,double>").alias("metrics"),
                        "discovered_at", _seq().alias("_seq"))
    return _discovery_upsert(batch, target, ["sport", "year", "set_title"],
                             ["sport", "year", "set_title", "year_url", "set_urls", "metrics",
                              "discovered_at", "is_active"])


def cards_per_set(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Maintain cards_per_set: card_urls is rewritten whole with the latest
    card URL; first discovery time kept."""
    batch = feed.select("sport", "year", "set_title", "card_name",
                        F.concat_ws("/", F.lit(REPORT_BASE), "sport", "year",
                                    "set_title").alias("set_url"),
                        F.array("card_url").alias("card_urls"),
                        F.lit(None).cast("map<string,double>").alias("metrics"),
                        "discovered_at", _seq().alias("_seq"))
    return _discovery_upsert(batch, target, CARD_KEY,
                             ["sport", "year", "set_title", "card_name", "set_url", "card_urls",
                              "metrics", "discovered_at", "is_active"])


def _discovery_upsert(batch: DataFrame, target: DataFrame | None, key, columns) -> DataFrame:
    batch = batch.withColumn("is_active", F.lit(True))
    if target is None:
        target = batch.select(*columns).limit(0)
    return merge(target, batch, key, {"discovered_at": KEEP}, seq="_seq")


def population_forecast(populations: DataFrame, snapshots: DataFrame, grades: DataFrame,
                        horizon_days: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """Forecast future counts per card and grade with a least-squares line
    through its snapshot history (count against days since the epoch). Each
    series is summarised by partial aggregates (sums of x, y, xy, x^2), so a
    card seen in every snapshot costs no more than any other. Series with one
    point forecast a flat line; counts below 0 are clipped to 0."""
    snaps = F.broadcast(snapshots.select(F.col("id").alias("snapshot_id"), "captured_at"))
    x = F.unix_micros("captured_at") / F.lit(86_400_000_000.0)
    pts = (populations.join(snaps, "snapshot_id")
           .groupBy("card_uid", "grade_id", "captured_at")
           .agg(F.max("count").alias("count"))
           .withColumn("x", x))
    fit = (pts.groupBy("card_uid", "grade_id")
           .agg(F.count(F.lit(1)).alias("points"),
                F.coalesce(F.regr_slope("count", "x"), F.lit(0.0)).alias("slope_per_day"),
                F.max("captured_at").alias("last_captured_at"),
                F.max_by("count", "captured_at").alias("last_count"),
                F.avg("x").alias("mean_x"), F.avg("count").alias("mean_y")))
    horizons = F.explode(F.array(*[F.lit(h) for h in horizon_days])).alias("horizon_days")
    out = (fit.join(F.broadcast(grades.select(F.col("id").alias("grade_id"), "grade_label")),
                    "grade_id")
           .select("card_uid", "grade_label", "points", "last_captured_at", "last_count",
                   "slope_per_day", "mean_x", "mean_y", horizons))
    at = F.col("last_captured_at") + F.make_dt_interval(F.col("horizon_days"))
    x_at = F.unix_micros(at) / F.lit(86_400_000_000.0)
    pred = F.col("mean_y") + F.col("slope_per_day") * (x_at - F.col("mean_x"))
    return out.select("card_uid", "grade_label", "points", "last_captured_at", "last_count",
                      "slope_per_day", "horizon_days", at.alias("forecast_at"),
                      F.greatest(pred, F.lit(0.0)).alias("forecast_count"))


# DuckDB statements of the feed operators' results, over the feed registered
# as a view named grade_row_feed.
_COMPLETED_ISO_SQL = """coalesce(
    CASE WHEN regexp_full_match(completed_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(completed_date_raw, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(completed_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN try_strptime(completed_date_raw, '%Y-%m-%dT%H:%M:%SZ') END,
    CASE WHEN regexp_full_match(completed_date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(completed_date_raw, '%m/%d/%Y') END)"""

GRADE_ROW_MERGE_SQL = """
WITH ok AS (SELECT * FROM grade_row_feed WHERE cert_number IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY sport, year, set_title, card_name, cert_number
                       ORDER BY batch_id DESC, pos DESC) AS rn_last,
    first_value(discovered_at) OVER (PARTITION BY sport, year, set_title, card_name, cert_number
                                     ORDER BY batch_id, pos) AS first_discovered
  FROM ok)
SELECT sport, year, set_title, card_name, card_url, rank, tag_grade, report_url, rank_by_grade,
       chronology, chron_by_grade, completed_date_raw, """ + _COMPLETED_ISO_SQL + """ AS completed_date_iso,
       cert_number, true AS is_active, first_discovered AS discovered_at
FROM r WHERE rn_last = 1
"""

GRADE_VALUES_SQL = """
SELECT tag_grade,
       CASE WHEN regexp_full_match(tag_grade, '[0-9]+(\\.[0-9])?') AND TRY_CAST(tag_grade AS DECIMAL(6,1)) < 100
            THEN CAST(tag_grade AS DECIMAL(3,1)) END AS grade_value
FROM (SELECT DISTINCT tag_grade FROM grade_row_feed WHERE tag_grade IS NOT NULL)
"""

SCOPE_FILTER_SQL = """
SELECT batch_id, pos, sport, year, set_title, card_name, cert_number
FROM grade_row_feed WHERE sport IN ('Baseball', 'Hockey')
"""

YEARS_INDEX_SQL = """
SELECT sport, year, 'https://grading.example/pop-report/' || sport || '/' || year AS year_url,
       arg_min(discovered_at, batch_id * 4294967296 + pos) AS discovered_at, true AS is_active
FROM grade_row_feed GROUP BY sport, year
"""

SETS_PER_YEAR_SQL = """
SELECT sport, year, set_title, 'https://grading.example/pop-report/' || sport || '/' || year AS year_url,
       ['https://grading.example/pop-report/' || sport || '/' || year || '/' || set_title] AS set_urls,
       arg_min(discovered_at, batch_id * 4294967296 + pos) AS discovered_at
FROM grade_row_feed GROUP BY sport, year, set_title
"""

CARDS_PER_SET_SQL = """
SELECT sport, year, set_title, card_name,
       'https://grading.example/pop-report/' || sport || '/' || year || '/' || set_title AS set_url,
       [arg_max(card_url, batch_id * 4294967296 + pos)] AS card_urls,
       arg_min(discovered_at, batch_id * 4294967296 + pos) AS discovered_at
FROM grade_row_feed GROUP BY sport, year, set_title, card_name
"""
