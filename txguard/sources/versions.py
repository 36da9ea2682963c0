"""Stored results that are replaced at once.

A result of several tables is written into a folder of its own. Only when it is complete, one
line in the list of versions makes it the current one. So readers see the whole old result
or the whole new one, and those that still read the old one are not disturbed.
"""

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.sources.exports import table_exists

_LIST = "folder string, saved_at long, facts string"


def new_version(path: str) -> str:
    """The folder for a new version of the result at ``path``."""
    return f"{path}/{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, folder: str, facts: dict | None = None) -> None:
    """Makes ``folder`` the current version of the result at ``path``."""
    row = (folder.rsplit("/", 1)[-1], time.time_ns(), json.dumps(facts or {}, sort_keys=True))
    spark.createDataFrame([row], _LIST).coalesce(1).write.mode("append").json(f"{path}/versions")


def current(spark: SparkSession, path: str) -> tuple[str, dict] | None:
    """Folder and facts of the current version, None before the first one."""
    if not table_exists(spark, f"{path}/versions", "json"):
        return None
    last: DataFrame = spark.read.schema(_LIST).json(f"{path}/versions").orderBy(F.desc("saved_at")).limit(1)
    row = last.first()
    return (f"{path}/{row['folder']}", json.loads(row["facts"])) if row else None
