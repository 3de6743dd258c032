"""Copying the core tables to and from a relational database over JDBC.

Reads are split into ``num_partitions`` parallel range queries on an integer
column (the table's id) between its smallest and largest value, so no single
task pulls a whole table; writes append or overwrite in batches of
``batch_size`` rows per statement, one connection per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.sources.tables import SPECS, conform

# Integer column used to split each table's read; tables without one are
# read as a single query.
SPLIT_COLUMN = {"categories": "id", "years": "id", "sets": "id", "cards": "id", "grades": "id",
                "snapshots": "id", "populations": "snapshot_id", "audit_logs": "id"}


def write_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                 mode: str = "append", batch_size: int = 1000) -> None:
    """Write each table to the database table of the same name."""
    for name, df in tables.items():
        (conform(df, name).write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, name, properties=dict(properties)))


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: Mapping[str, str],
                    num_partitions: int = 8) -> DataFrame:
    """Read one table with the spec's types, in parallel ranges of its split
    column when it has one."""
    props = dict(properties)
    col = SPLIT_COLUMN.get(name)
    if col is None:
        return conform(spark.read.jdbc(url, name, properties=props), name)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SPECS[name].schema)
    df = spark.read.jdbc(url, name, column=col, lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                         properties=props)
    return conform(df.select([F.col(c) for c in df.columns]), name)


def read_tables_jdbc(spark: SparkSession, url: str, names: Iterable[str],
                     properties: Mapping[str, str], num_partitions: int = 8) -> dict[str, DataFrame]:
    return {n: read_table_jdbc(spark, url, n, properties, num_partitions) for n in names}
