"""Graded population through time, with cards a snapshot missed carried on.

A card's counts hold from the snapshot that states them until the next one
that mentions the card. Each such span adds its counts at its start and takes
them back at its end, so a running sum over the snapshots gives the population
of each without a row per card and snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered(snapshots: DataFrame) -> DataFrame:
    """Snapshots numbered from 1 by time, then id, with the number after the
    last. There is one row per crawl, so one task orders them."""
    order = Window.orderBy("captured_at", "id")
    return snapshots.select(F.col("id").alias("snapshot_id"), "captured_at", F.row_number().over(order).alias("at"),
                            (F.count("*").over(Window.partitionBy()) + 1).cast("int").alias("stop"))


def population_timeline(populations: DataFrame, snapshots: DataFrame, grades: DataFrame, cards: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Population, cards and carried cards per snapshot, sport and grade value.

    Negative counts, unknown snapshots, grades without a value and cards
    without a sport are left out. Repeated rows count once, with their greatest
    count; grade labels of equal value (``10`` and ``10.0``) add up. A card that
    a snapshot mentions has only the grades it mentions there.
    """
    numbered = _numbered(snapshots)
    sports = (cards.join(categories.select(F.col("id").alias("category_id"), "name"), "category_id")
              .groupBy("card_uid").agg(F.min_by("name", "id").alias("sport")))
    values = grades.filter(F.col("grade_value").isNotNull()).select(F.col("id").alias("grade_id"), "grade_value")
    counts = (populations.filter(F.col("count") >= 0).groupBy("card_uid", "snapshot_id", "grade_id")
              .agg(F.max("count").alias("count"))
              .join(values, "grade_id").join(numbered, "snapshot_id").join(sports, "card_uid")
              .groupBy("card_uid", "sport", "at", "stop", "grade_value").agg(F.sum("count").alias("count")))
    spans = (counts.groupBy("card_uid", "sport", "at", "stop")
             .agg(F.collect_list(F.struct("grade_value", "count")).alias("held"))
             .withColumn("until", F.lead("at").over(Window.partitionBy("card_uid").orderBy("at"))))
    step = lambda at, sign, stated: F.struct(at.alias("at"), F.lit(sign).alias("sign"), F.lit(stated).alias("stated"))
    changes = (spans.select("sport", "stop", F.explode("held").alias("one"),
                            F.array(step(F.col("at"), 1, 1), step(F.col("until"), -1, 0)).alias("steps"))
               .select("sport", "stop", "one.*", F.explode("steps").alias("step")).filter("step.at is not null")
               .groupBy("sport", "grade_value", "stop", "step.at").agg(
                   F.sum(F.col("count") * F.col("step.sign")).alias("count"), F.sum("step.sign").alias("cards"),
                   F.sum("step.stated").alias("stated")))
    line = Window.partitionBy("sport", "grade_value").orderBy("at")
    levels = changes.select("sport", "grade_value", "at", "stated", F.sum("count").over(line).alias("population"),
                            F.sum("cards").over(line).alias("cards"),
                            F.coalesce(F.lead("at").over(line), "stop").alias("next")).filter("cards > 0")
    # Between two changes every card is carried.
    return (levels.select("*", F.explode(F.sequence("at", F.col("next") - 1)).alias("now"))
            .join(numbered.select("snapshot_id", "captured_at", F.col("at").alias("now")), "now")
            .select("snapshot_id", "captured_at", "sport", "grade_value", "population", "cards",
                    (F.col("cards") - F.when(F.col("now") == F.col("at"), F.col("stated")).otherwise(0)).alias("carried")))


POPULATION_TIMELINE_SQL = """
WITH times AS (SELECT id, captured_at, row_number() OVER (ORDER BY captured_at, id) AS nth FROM snapshots),
card AS (
  SELECT c.card_uid, arg_min(k.name, c.id) AS sport
  FROM cards c JOIN categories k ON k.id = c.category_id GROUP BY 1),
used AS (
  SELECT p.card_uid, t.nth, g.grade_value, p.grade_id, max(p.count) AS n
  FROM populations p JOIN times t ON t.id = p.snapshot_id JOIN grades g ON g.id = p.grade_id
  JOIN card USING (card_uid)
  WHERE p.count >= 0 AND g.grade_value IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT t.id, t.captured_at, t.nth AS now, u.card_uid, max(u.nth) AS nth
  FROM times t JOIN (SELECT DISTINCT card_uid, nth FROM used) u ON u.nth <= t.nth GROUP BY ALL),
held AS (
  SELECT l.id, l.captured_at, l.now, l.nth, l.card_uid, u.grade_value, sum(u.n) AS n
  FROM latest l JOIN used u ON u.card_uid = l.card_uid AND u.nth = l.nth GROUP BY ALL)
SELECT id AS snapshot_id, captured_at, sport, grade_value, CAST(sum(n) AS BIGINT) AS population,
       count(*) AS cards, count(*) FILTER (WHERE nth < now) AS carried
FROM held JOIN card USING (card_uid) GROUP BY ALL
"""
