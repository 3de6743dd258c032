"""Tables kept in hash parts, so that an update rewrites only what changed.

A row belongs to the part that its key hashes to. An update writes the new rows
of the parts it touches into a folder of its own; a manifest then says which
folder holds each part. Until the manifest is written, readers see the version
before, and an update that failed halfway leaves nothing behind that they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.streaming.streams import read_version, versions

PARTS = 64


def part_of(key: str, parts: int = PARTS) -> Column:
    """The part of a key, from 0 to `parts` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def read_parts(spark: SparkSession, folder: str, table: str, only: list[int] | None = None) -> DataFrame:
    """A table's rows in its newest version, or those of some parts."""
    held = read_version(spark, f"{folder}/manifest").filter(F.col("table_name") == table)
    if only is not None:
        held = held.filter(F.col("part").isin(only))
    paths = [f"{folder}/{table}/v={r.version:012d}/part={r.part}" for r in held.collect()]  # one row per part
    schema = spark.read.parquet(f"{folder}/{table}/schema").schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(spark: SparkSession, folder: str, tables: dict[str, tuple[DataFrame, str, list[int] | None]],
                stamp, parts: int = PARTS) -> None:
    """Replace parts of several tables at once. `tables` maps a name to its new
    rows, its key column and the parts that these rows replace (None: all).
    `stamp` is kept with the version (see `stamp_of`)."""
    done = versions(spark, f"{folder}/manifest")
    version = done[-1] + 1 if done else 0
    old = [tuple(r) for r in read_version(spark, f"{folder}/manifest").select("table_name", "part", "version").collect()] \
        if done else []
    listed = []
    for name, (rows, key, replaced) in tables.items():
        path = f"{folder}/{name}/v={version:012d}"
        placed = rows.withColumn("part", part_of(key, parts))
        placed.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(path)
        if not done:
            rows.limit(0).write.mode("overwrite").parquet(f"{folder}/{name}/schema")
        written = spark.read.schema(placed.schema).parquet(path).select("part").distinct()
        listed += [(name, r.part, version) for r in written.collect()]
        listed += [(n, p, v) for n, p, v in old if n == name and replaced is not None and p not in replaced]
    spark.createDataFrame([(*row, stamp) for row in listed] or [(None, None, None, stamp)],
                          "table_name string, part int, version long, stamp timestamp") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest/v={version:012d}")


def stamp_of(spark: SparkSession, folder: str):
    """The stamp of the newest version, or None before the first."""
    newest = read_version(spark, f"{folder}/manifest")
    return None if newest is None else newest.first().stamp
