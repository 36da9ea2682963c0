"""Bounded samples of labelled rows to fit classifiers on, and the rows held out from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether the row's doc_id falls into the fold that no model learns labels from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def bounded(rows: DataFrame, most: int, purpose: str) -> DataFrame:
    """All ``rows`` or, if there are more, a random part of about ``most`` of them, by their doc_id."""
    n = rows.count()
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(purpose)), 11) / float(1 << 53)
    return rows if n <= most else rows.where(draw < most / n)
