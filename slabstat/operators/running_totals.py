"""Totals that follow changes instead of being counted anew.

The number of cards of a set is also the count of references to it: a card that
moves or goes subtracts from the set it was in, and a set without cards goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.operators.reports import SET_PLACE


def set_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a change of cards adds to or takes from each set. `before` and
    `after` hold the same cards with their places and graded copies; a card
    missing from one of them is new or gone. Sets that stay the same are left
    out."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return signed.groupBy(*SET_PLACE).agg(
        F.sum("sign").alias("num_cards"), F.sum(F.col("sign") * F.col("card_graded")).alias("total_graded")) \
        .filter("num_cards != 0 OR total_graded != 0")


def add_changes(per_set: DataFrame, changes: DataFrame) -> DataFrame:
    """Per-set totals with changes added. A set that has moved or has a new
    name counts as one that went and one that came."""
    return per_set.unionByName(changes).groupBy(*SET_PLACE).agg(
        F.sum("num_cards").alias("num_cards"), F.sum("total_graded").alias("total_graded")).filter("num_cards > 0")


def touched_cards(categories, years, sets, cards, populations, snapshots, since) -> DataFrame:
    """card_uid of every card whose totals may differ from those at `since`:
    cards counted in the latest snapshot then or now, and cards that were
    altered since, or whose set, year or sport was."""
    newest = snapshots.agg(F.max("captured_at").alias("at"))
    then = snapshots.filter(F.col("captured_at") <= F.lit(since)).agg(F.max("captured_at").alias("at"))
    ids = snapshots.join(F.broadcast(newest.unionByName(then)), F.col("captured_at") == F.col("at"), "left_semi")
    counted = populations.join(F.broadcast(ids.select(F.col("id").alias("snapshot_id"))), "snapshot_id", "left_semi")
    new = F.col("updated_at") > F.lit(since)
    altered_years = years.join(F.broadcast(categories.filter(new).select(F.col("id").alias("category_id"))),
                               "category_id", "left_semi").unionByName(years.filter(new)).select(F.col("id").alias("year_id"))
    altered_sets = sets.join(F.broadcast(altered_years), "year_id", "left_semi").select("id") \
        .unionByName(sets.filter(new).select("id")).withColumnRenamed("id", "set_id")
    return counted.select("card_uid").unionByName(cards.filter(new).select("card_uid")) \
        .unionByName(cards.join(altered_sets, "set_id", "left_semi").select("card_uid")).distinct()
