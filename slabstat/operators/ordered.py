"""Ordered operations inside groups that may be very large.

A plain window sorts a whole group in one task. One crawl run, host or page
may hold a large share of all rows, so the operations here split such
groups: rows are range partitioned by (group, order), handled within each
partition, and the few values that cross a partition boundary are carried
over through a small per-(partition, group) table.

``top_k`` needs none of that: a ``row_number() <= k`` filter is planned by
Spark as a map-side partial top-k per group (WindowGroupLimit) before the
shuffle, so each group's shuffle holds at most k rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstat.session import shared_dir


def top_k(df: DataFrame, groups: Sequence[str], order: Column, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``order`` per group (or overall)."""
    if not groups:
        return df.orderBy(order.desc()).limit(k)
    w = Window.partitionBy(*groups).orderBy(order.desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def _parts(df: DataFrame, keys: Sequence[str], n: int | None) -> DataFrame:
    """Range partition by ``keys`` and tag each row with its partition.

    The range bounds come from a sample whose seed depends on the plan, so
    two evaluations could split differently. The tagged rows are therefore
    checkpointed once (into the shared folder) and every later branch reads
    that one assignment."""
    spark = df.sparkSession
    shared_dir(spark)
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True))


def ranked_within(df: DataFrame, group: str, order: str, n_partitions: int | None = None) -> DataFrame:
    """0-based rank of each row within its group by ``order`` (unique per
    group): ranked within each range partition, then shifted by the counts of
    the same group in earlier partitions."""
    parted = _parts(df, [group, order], n_partitions)
    local = parted.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", group).orderBy(order)) - 1)
    counts = parted.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(before.select("_part", group, "_before"), ["_part", group])
            .withColumn("rank", F.col("_local") + F.col("_before"))
            .drop("_part", "_local", "_before"))


def with_previous(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                  values: Sequence[str], n_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each value column (the value of the row just
    before in its group by ``order``, NULL for the first) and ``has_prev``.
    ``order`` must be unique within a group."""
    groups, order, values = list(groups), list(order), list(values)
    parted = _parts(df, groups + order, n_partitions)
    w = Window.partitionBy("_part", *groups).orderBy(*order)
    packed = F.struct(*[F.col(v) for v in values])
    local = (parted.withColumn("_prev", F.lag(packed).over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    lasts = (parted.groupBy("_part", *groups)
             .agg(F.max_by(packed, F.struct(*[F.col(o) for o in order])).alias("_last")))
    carried = lasts.withColumn("_carry", F.lag("_last").over(
        Window.partitionBy(*groups).orderBy("_part"))).select("_part", *groups, "_carry")
    joined = local.join(carried, ["_part", *groups], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    out = out.withColumn("has_prev", F.col("_p").isNotNull())
    for v in values:
        out = out.withColumn(f"prev_{v}", F.col(f"_p.{v}"))
    return out.drop("_part", "_prev", "_first", "_carry", "_p")


def prefix_max(df: DataFrame, order: str, value: str, seed=None,
               n_partitions: int | None = None) -> DataFrame:
    """Add ``prefix_max``: the greatest ``value`` among rows with a smaller
    ``order`` (and ``seed``, a value carried in from earlier input), NULL when
    there is none. One running maximum over all rows, computed per range
    partition and carried across partitions through a one-row-per-partition
    table."""
    parted = _parts(df, [order], n_partitions)
    before = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.max(value).over(before))
    per_part = parted.groupBy("_part").agg(F.max(value).alias("_pm"))
    carried = per_part.withColumn("_carry", F.max("_pm").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).select("_part", "_carry")
    out = local.join(F.broadcast(carried), "_part", "left")
    parts = [F.col("_local"), F.col("_carry")]
    if seed is not None:
        parts.append(F.lit(seed))
    return out.withColumn("prefix_max", F.greatest(*parts)).drop("_part", "_local", "_carry")


def with_last_before(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column,
                     name: str, n_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the last non-NULL ``value`` among the rows before
    each row in its group by ``order`` (NULL when there is none). Computed
    per range partition and carried across partitions through a small
    per-(partition, group) table, like ``with_previous``."""
    groups, order = list(groups), list(order)
    tagged = df.withColumn("_v", value)
    parted = _parts(tagged, groups + order, n_partitions)
    before = (Window.partitionBy("_part", *groups).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = parted.withColumn("_local", F.last("_v", ignorenulls=True).over(before))
    lasts = (parted.filter(F.col("_v").isNotNull()).groupBy("_part", *groups)
             .agg(F.max_by("_v", F.struct(*[F.col(o) for o in order])).alias("_pl")))
    # A partition with no value of its own inherits from the nearest earlier one.
    parts = parted.select("_part", *groups).distinct()
    spans = parts.join(lasts.select("_part", *groups, "_pl"), ["_part", *groups], "left")
    spans = spans.withColumn("_inherit", F.last("_pl", ignorenulls=True).over(
        Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    out = local.join(spans.select("_part", *groups, "_inherit"), ["_part", *groups], "left")
    return (out.withColumn(name, F.coalesce("_local", "_inherit"))
            .drop("_part", "_v", "_local", "_inherit"))
