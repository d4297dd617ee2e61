"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared store and read back.

    Several readers then cost one computation, and a lost executor costs one task.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the session has cores.

    A small export lands in one Parquet row group, which Spark reads as one
    task; text work on it would then use one core.  Large tables arrive in
    many splits and pass through untouched, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
