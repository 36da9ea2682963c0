"""Export files: which are complete, and loading their lines into typed tables.

An export folder holds transaction parts named ``...-part-NN-K.csv``; a
complete part is at least 120 MiB, a cut-short download is smaller, and stray
files (``.crdownload``, ``.txt``) share the folder. The listing is a small
table (one row per file), so the names of complete files are collected and
pushed into the line scan as an ``IN`` filter.
"""

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.operators.cleaning import first_of_copies, strict_keep, typed_columns
from txguard.schema import BUSINESS_COLUMNS, COMPLETE_EXPORT_BYTES, EXPORT_MARKER, EXPORT_SUFFIX, STEP_MAX, STEP_MIN

INGEST_COLUMNS = ["row_key", "source_file", *BUSINESS_COLUMNS, "reject_reason"]


def discover_parts(files: DataFrame, min_bytes: int = COMPLETE_EXPORT_BYTES) -> DataFrame:
    """Complete export files in name order, numbered from 1."""
    name = F.col("file_name")
    kept = files.where(name.endswith(EXPORT_SUFFIX) & name.contains(EXPORT_MARKER)
                       & (F.col("size_bytes") >= F.lit(int(min_bytes))))
    # One row per file of the listing: numbering them takes one small task.
    order = F.row_number().over(Window.orderBy("file_name"))
    return kept.select("file_name", "size_bytes", order.cast("int").alias("part_order"))


def complete_file_names(files: DataFrame, min_bytes: int = COMPLETE_EXPORT_BYTES) -> list[str]:
    return [r[0] for r in discover_parts(files, min_bytes).orderBy("file_name").select("file_name").collect()]


def lines_of(raw: DataFrame, names: list[str]) -> DataFrame:
    return raw.where(F.col("source_file").isin(names)) if names else raw.limit(0)


def typed_lines_with_reason(lines: DataFrame) -> DataFrame:
    """Every line typed as the strict cleaner types it, with a reject reason.

    A line is a duplicate when an equal line (typed business columns, NULL
    equal to NULL) of the same file has a smaller row key. The first copy of
    each group is found by an aggregate (partial per task, so a row repeated
    very often stays cheap) and joined back on the unique row key, which
    spreads evenly whatever the copies.
    """
    typed = lines.select("row_key", "source_file", *typed_columns(trim_names=True))
    firsts = first_of_copies(typed, scope=("source_file",)).select("row_key", F.lit(1).alias("_first"))
    marked = typed.join(firsts, "row_key", "left")
    a, s, y = F.col("amount"), F.col("step"), F.col("isFraud")
    reason = (F.when(F.col("_first").isNull(), "duplicate")
              .when(~(a >= 0).eqNullSafe(F.lit(True)), "amount")
              .when(~s.between(STEP_MIN, STEP_MAX).eqNullSafe(F.lit(True)), "step")
              .when(~y.isin(0, 1).eqNullSafe(F.lit(True)), "label"))
    return marked.select("row_key", "source_file", *BUSINESS_COLUMNS, reason.alias("reject_reason"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """The typed lines that ``typed_lines_with_reason`` gives no reason: valid, and the first of their copies in a file.

    Copies are valid or not together, so the invalid ones go first and one grouping is left to do.
    """
    typed = lines.select("row_key", "source_file", *typed_columns(trim_names=True)).where(strict_keep())
    return first_of_copies(typed, scope=("source_file",)).select("row_key", "source_file", *BUSINESS_COLUMNS)


def ingest_txn_exports(spark: SparkSession, raw: DataFrame, files: DataFrame, out_dir: str,
                       min_bytes: int = COMPLETE_EXPORT_BYTES) -> DataFrame:
    """Loads complete export files into a typed table and a quarantine table.

    Kept lines go to ``out_dir/kept`` and rejected lines, with their reason,
    to ``out_dir/quarantine``, both partitioned by source file. A file is
    recorded in ``out_dir/loaded`` only after both writes, and a restarted
    run skips recorded files; a file interrupted mid-write is simply written
    again, replacing its partitions (dynamic partition overwrite), so every
    line ends up stored once. Returns every stored line of the complete
    files with its reason (NULL when kept).
    """
    names = complete_file_names(files, min_bytes)
    loaded_path = f"{out_dir}/loaded"
    done = set()
    if table_exists(spark, loaded_path):
        done = {r[0] for r in spark.read.parquet(loaded_path).select("file_name").collect()}
    pending = [n for n in names if n not in done]
    if pending:
        typed = typed_lines_with_reason(lines_of(raw, pending))
        (typed.where(F.col("reject_reason").isNull()).drop("reject_reason").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{out_dir}/kept"))
        (typed.where(F.col("reject_reason").isNotNull()).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{out_dir}/quarantine"))
        now = datetime.datetime.now(datetime.timezone.utc)
        spark.createDataFrame([(n, now) for n in pending], "file_name string, loaded_at timestamp") \
            .write.mode("append").parquet(loaded_path)
    return read_ingested(spark, out_dir, names)


def read_ingested(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    parts = []
    for sub, has_reason in (("kept", False), ("quarantine", True)):
        path = f"{out_dir}/{sub}"
        if not table_exists(spark, path):
            continue
        df = spark.read.parquet(path)
        if not has_reason:
            df = df.withColumn("reject_reason", F.lit(None).cast("string"))
        parts.append(df.where(F.col("source_file").isin(names)).select(*INGEST_COLUMNS))
    if not parts:
        schema = ("row_key bigint, source_file string, step double, type string, amount double, nameOrig string, "
                  "oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, "
                  "newbalanceDest double, isFraud int, isFlaggedFraud int, reject_reason string")
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a stored table of format ``fmt`` is present at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False
