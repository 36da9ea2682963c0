"""Exact ranks and running totals without a single-task window.

A window ordered over a whole table (or a whole class) runs in one task. The
helpers here split the ordering into ranges first: a small table of per-range
totals gives each range its offset, and rows are ranked only within their
range, in parallel. The result equals the one-task window exactly.

Ranges come from the top bits of a hash (for random orders) or from the value
itself (for score orders), so they are filled evenly by construction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.functions.hashing import hash_bucket

# 2^18 hash ranges: one range holds about n / 262144 rows of a stratum.
RANK_BUCKET_BITS = 18


def rank_within(df: DataFrame, strata: list[str], order_cols: list, range_expr: Column,
                rank_col: str = "rank", quotas: DataFrame | None = None,
                limit: int | None = None) -> DataFrame:
    """Adds the 1-based rank of each row within its stratum by ``order_cols``.

    ``range_expr`` must not decrease along the order; rows are ranked inside
    their range after a small per-range table gives the range's offset.
    With ``limit`` (or a ``quotas`` table of (strata..., quota)) only ranges
    that can hold a rank up to the limit are kept, so later rows are never
    shuffled into the ranking windows.
    """
    ranged = df.withColumn("_rg", range_expr)
    totals = ranged.groupBy(*strata, "_rg").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*strata, "_rg", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if limit is not None:
        # At most ``limit`` ranges start before rank ``limit``: a bounded broadcast.
        offsets = F.broadcast(offsets.where(F.col("_off") < F.lit(int(limit))))
    if quotas is not None:
        # ``quotas`` holds one row per stratum.
        offsets = offsets.join(F.broadcast(quotas), strata).where(F.col("_off") < F.col("quota")).drop("quota")
        # These ranges come first in their stratum, so rows behind the last of them are left out before the shuffle.
        last = offsets.groupBy(*strata).agg(F.max("_rg").alias("_last"))
        ranged = ranged.join(F.broadcast(last), strata).where(F.col("_rg") <= F.col("_last")).drop("_last")
    joined = ranged.join(offsets, [*strata, "_rg"])
    within = Window.partitionBy(*strata, "_rg").orderBy(*order_cols)
    return joined.withColumn(rank_col, F.col("_off") + F.row_number().over(within)).drop("_rg", "_off")


def exact_rank(df: DataFrame, strata: list[str], order_key: Column, tiebreak: str,
               rank_col: str = "rank", bucket_bits: int = RANK_BUCKET_BITS,
               quotas: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Rank within stratum by a signed 64-bit hash, ties broken by ``tiebreak``.

    The hash's top ``bucket_bits`` bits pick the range, so ranges fill evenly
    and ranks are the same whatever the partitioning.
    """
    keyed = df.withColumn("_ok", order_key)
    out = rank_within(keyed, strata, [F.col("_ok"), F.col(tiebreak)], hash_bucket(F.col("_ok"), bucket_bits),
                      rank_col, quotas, limit)
    return out.drop("_ok")


def score_range(p: Column, ranges: int = 4096) -> Column:
    """Range number of a score in [0, 1]; scores outside fall in the end ranges."""
    return F.least(F.greatest(F.floor(p * F.lit(float(ranges))), F.lit(0)), F.lit(ranges - 1))


def running_sums_before(df: DataFrame, groups: list[str], order_col: str, sum_cols: list[str],
                        range_expr: Column, prefix: str = "before_") -> DataFrame:
    """Adds, per row, the sums of ``sum_cols`` over rows of its group with a
    smaller ``order_col``. ``df`` holds one row per (group, order value) and
    ``range_expr`` must not decrease as ``order_col`` grows."""
    ranged = df.withColumn("_rg", range_expr)
    totals = ranged.groupBy(*groups, "_rg").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_rg", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    joined = ranged.join(offsets, [*groups, "_rg"])
    within = Window.partitionBy(*groups, "_rg").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(*df.columns, *[
        (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{prefix}{c}")
        for c in sum_cols])
