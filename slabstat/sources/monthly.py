"""Monthly-partitioned storage of population report history.

Rows are stored under ``snapshot_month=YYYY_MM`` folders, half-open UTC
calendar months of ``snapshot_date``. Writes replace only the months present
in the written DataFrame (dynamic partition overwrite), and range reads add
the month predicate so only the months that can hold the range are scanned.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.sources.tables import SPECS

REPORT_COLUMNS = ["card_uid", "grade_label", "snapshot_date", "population_count",
                  "total_graded", "created_at", "updated_at", "snapshot_month"]


def write_months(df: DataFrame, path: str) -> None:
    """Write rows partitioned by snapshot_month, replacing only the months
    that ``df`` holds; other months on disk are untouched. Adaptive
    execution gathers small months and splits large ones over as many tasks
    as their size asks for."""
    (df.select(*REPORT_COLUMNS)
     .hint("rebalance", F.col("snapshot_month"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_month")
     .parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a history folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    schema = SPECS["population_reports"].schema
    data_schema = type(schema)([f for f in schema.fields if f.name not in ("id",)])
    return spark.read.schema(data_schema).parquet(path)


def _label(d: datetime) -> str:
    return d.astimezone(timezone.utc).strftime("%Y_%m")


def read_between(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Rows whose snapshot_date lies in [start, end], both ends included. The
    month predicate prunes partitions before any file is opened."""
    df = read_months(spark, path)
    return df.filter(F.col("snapshot_month").between(_label(start), _label(end))
                     & F.col("snapshot_date").between(F.lit(start), F.lit(end)))
