"""Totals kept up to date from snapshot to snapshot.

The first run counts every card. Later runs read the cards that may have
changed, subtract what they counted before and add what they count now, and
rewrite only the parts of the stored tables that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.operators import reports as R
from slabstat.operators.running_totals import add_changes, set_changes, touched_cards
from slabstat.plans.reports import write_totals
from slabstat.session import new_store
from slabstat.sources.parts import part_of, read_parts, stamp_of, write_parts
from slabstat.sources.tables import read_tables

CORE = ("categories", "years", "sets", "cards", "populations", "snapshots")


def follow_totals(spark: SparkSession, folder: str, core: list[DataFrame], known: DataFrame | None = None) -> None:
    """Bring the totals per card and per set in `folder` up to the latest
    snapshot of the core tables (in the order of `CORE`).

    Cards are found by the snapshots' counts and by `updated_at` of the card,
    its set, year and sport. Rows deleted from a table carry no such time:
    name their cards in `known` (column card_uid). A run that is repeated
    changes nothing."""
    categories, years, sets, cards, populations, snapshots = core
    newest = snapshots.agg(F.max("captured_at")).first()[0]
    since = stamp_of(spark, folder)
    if since is None:
        tree = R.card_totals_tree(*core)
        write_parts(spark, folder, {"cards": (tree, "card_uid", None),
                                    "sets": (R.totals_per_set(tree), "set_id", None)}, newest)
        return
    touched = touched_cards(*core, since)
    if known is not None:
        touched = touched.unionByName(known.select("card_uid")).distinct()
    work = new_store(spark, "changed-cards")
    touched.withColumn("part", part_of("card_uid")).write.parquet(f"{work}/touched")
    touched = spark.read.parquet(f"{work}/touched")
    parts = [r.part for r in touched.select("part").distinct().collect()]
    stored = read_parts(spark, folder, "cards", parts)
    before = stored.join(touched, "card_uid", "left_semi")
    now = R.card_totals_tree(categories, years, sets, cards.join(touched, "card_uid", "left_semi"),
                             populations.join(touched, "card_uid", "left_semi"), snapshots)
    now.write.parquet(f"{work}/now")
    now = spark.read.parquet(f"{work}/now")
    set_changes(before, now).write.parquet(f"{work}/sets")
    changes = spark.read.parquet(f"{work}/sets")
    set_parts = [r.part for r in changes.select(part_of("set_id").alias("part")).distinct().collect()]
    write_parts(spark, folder, {
        "cards": (stored.join(touched, "card_uid", "left_anti").unionByName(now), "card_uid", parts),
        "sets": (add_changes(read_parts(spark, folder, "sets", set_parts), changes), "set_id", set_parts)}, newest)


def totals_follow_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Totals at every scope as of the latest snapshot. Totals kept in `store`
    are brought up to date; without any, they are first counted as of the
    snapshot before the latest."""
    store = store or new_store(spark, "running-totals")
    core = read_tables(spark, root, *CORE)
    if stamp_of(spark, f"{store}/state") is None:
        snapshots = core[-1]
        newest = F.broadcast(snapshots.agg(F.max("captured_at").alias("newest")))
        earlier = snapshots.join(newest, F.col("captured_at") < F.col("newest")).drop("newest")
        follow_totals(spark, f"{store}/state", [*core[:-1], earlier])
    follow_totals(spark, f"{store}/state", core)
    return write_totals(spark, root, store, read_parts(spark, f"{store}/state", "cards"),
                        read_parts(spark, f"{store}/state", "sets"))
