"""Exact duplicate texts by two-pass Bloom filtering.

The first pass counts how often each slot of a Bloom filter is hit and keeps the
slots hit twice or more. The second pass tests every row against that filter:
rows that miss it are surely unique and pass straight through; only the others
are shuffled and grouped by their digest. The filter has a fixed size. When the
input outgrows it, more unique rows are shuffled and the result stays the same.

Texts are equal when they are identical without their ASCII white space; null
counts as empty. Of equal texts the one with the most characters stays, then the
one with the smallest id; a null id comes last. Rows that repeat both an id and a
text count as rows of the group and share one decision in ``label_copies``;
``drop_copies`` keeps one of them. Columns other than doc_id and text are carried
along untouched, whatever their names. An empty table gives an empty one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.key_filter import filter_of, with_hit
from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize


def _digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(
        "doc_id", _digest(F.col("text")).alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("_length")))


_OUT = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def _groups(suspects: DataFrame) -> DataFrame:
    """The decision on each row that may have copies."""
    first = F.min(F.struct(-F.col("_length"), F.col("doc_id").isNull(), F.col("doc_id")))
    grouped = with_group(suspects, ["text_sha256"], "doc_id",
                         group_size=(F.count(F.lit(1)), "sum"), _first=(first, "min"))
    return grouped.withColumn("keep_id", F.col("_first")["doc_id"]).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(_OUT)


def label_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, any others): doc_id, keep_id (the id that stays),
    group_size, kept and text_sha256, the digest of the text without white space."""
    digests = _digests(docs)
    tested = with_hit(digests, "text_sha256", materialize(filter_of(digests, "text_sha256", at_least=2)))
    unique = tested.where(~F.col("hit")).select(
        "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return unique.select(_OUT).unionByName(_groups(tested.where("hit")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts. Only possible copies are shuffled."""
    digests = _digests(docs)
    repeated = materialize(filter_of(digests, "text_sha256", at_least=2))
    stays = _groups(with_hit(digests, "text_sha256", repeated).where("hit")).where("kept").select(
        F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_keep_sha"))
    rows = with_hit(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("_id"),
        _digest(F.col("text")).alias("_sha")), "_sha", repeated)
    one = rows.where("hit").join(
        stays, F.col("_id").eqNullSafe(F.col("_keep")) & (F.col("_sha") == F.col("_keep_sha")), "left_semi")
    return rows.where(~F.col("hit")).select("row.*").unionByName(
        one.dropDuplicates(["_id", "_sha"]).select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its digest."""
    return label_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
