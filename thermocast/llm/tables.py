"""Reading input tables and cutting long plans with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermocast.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(frame: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """The frame, written once to the shared checkpoint folder and read back.

    Later steps then read files that every executor reaches, whatever executors
    are lost, and all see the same rows.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
