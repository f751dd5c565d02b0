"""Parquet tables of a data folder: posts, messages, places and request_log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigeo.session import new_work_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the work folder and return what was written."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_path(folder: str, name: str) -> str:
    """A path that a file stream reads whole, whether the table is one file or a folder of part files."""
    return table_path(folder, name)[:-1] + "[t]"
