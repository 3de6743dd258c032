"""Reading the text tables, and written tables between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstat.session import new_store


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder in the cluster's shared folder and read it
    back: later steps no longer depend on what executors hold, and an
    expensive step runs once."""
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

