"""Storing the account registry as a Parquet table partitioned by role.

Storing replaces the whole table (a plain overwrite, so no entry of an
earlier version survives); reading returns the distinct ``(role, name)``
pairs. Partitioning by role lets a membership join on one role read only
that role's files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_registry(registry: DataFrame, path: str) -> None:
    (registry.select("role", "name").where(F.col("name").isNotNull()).distinct()
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("role").parquet(path))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("role", "name")
