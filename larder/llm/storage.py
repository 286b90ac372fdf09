"""Tables written once in the cluster's shared folder and read back.

A written table cuts lineage: a job that loses an executor reads the file again
instead of repeating what made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.workspace import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read again."""
    return read_stored(df.sparkSession, write_stored(df, purpose), df)


def write_stored(df: DataFrame, purpose: str) -> str:
    """Write ``df`` to a new folder of its own and return the folder's path."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return path


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)
