"""Where jobs keep the tables, models and checkpoints they write.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir`` (on a cluster this is distributed storage every
executor reaches). When the setting is absent, as in a bare local session,
the session's warehouse folder is used instead and also becomes the
checkpoint folder, so ``DataFrame.checkpoint`` works.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_txguard_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the work root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job: fresh unless a run id is given."""
    rid = run_id or uuid.uuid4().hex[:12]
    return f"{work_root(spark)}/txguard/{job}/{rid}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result reused by several later steps.

    A reliable checkpoint is written to the shared checkpoint folder, so a
    lost executor does not force recomputation from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """As ``materialize``, but written as a Parquet table, which takes far less room for long tables."""
    spark = df.sparkSession
    path = job_dir(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
