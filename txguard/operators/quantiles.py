"""Exact quantiles of large columns, without all values of a column in one task.

Rows are counted for each distinct value. The values are cut into ranges at approximate
quantiles, so that ranges are about equally long; their counts tell in which range a rank
lies, and only those ranges are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES = 256


def value_counts(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """keys, ``value`` and ``n``: how often each value that is not NULL stands in each group."""
    return rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, shares: list[float], lower: bool = False) -> DataFrame:
    """keys and ``q``: for each share, the value at that part of the sorted rows of a group.

    ``counts`` comes from ``value_counts`` and is read several times, so store it before. Between
    two rows the values are interpolated, or the lower one counts with ``lower``. Meant for few
    groups: one row for each, and a few for each share, are sent to all tasks.
    """
    cuts = F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    groups = counts.groupBy(*keys).agg(cuts.alias("_cuts"), F.sum("n").alias("_rows"))
    ranged = counts.join(F.broadcast(groups.select(*keys, "_cuts")), keys).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("n").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    ranks = []
    for i, share in enumerate(shares):
        place = (F.col("_rows") - 1) * F.lit(float(share))
        low, high = F.floor(place), F.ceil(place)
        weight = F.lit(1.0) if lower else F.when(low == high, 1.0).otherwise(high - place)
        ranks.append(F.struct(F.lit(i).alias("i"), low.alias("rank"), weight.alias("weight")))
        if not lower:
            ranks.append(F.struct(F.lit(i).alias("i"), high.alias("rank"), (place - low).alias("weight")))
    asked = groups.select(*keys, F.explode(F.array(*ranks)).alias("_ask"))
    asked = totals.join(F.broadcast(asked), keys).where(
        (F.col("_ask.rank") >= F.col("_before")) & (F.col("_ask.rank") < F.col("_before") + F.col("_n")))
    asked = F.broadcast(asked.groupBy(*keys, "_range").agg(F.first("_before").alias("_before"), F.collect_list("_ask").alias("_asks")))

    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(asked, [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("n").over(within))
    found = placed.select(*keys, value, "n", "_end", F.explode("_asks").alias("_ask")).where(
        (F.col("_ask.rank") < F.col("_end")) & (F.col("_ask.rank") >= F.col("_end") - F.col("n")))
    each = found.groupBy(*keys, F.col("_ask.i").alias("_i")).agg(F.sum(F.col("_ask.weight") * F.col(value)).alias("_q"))
    return each.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(F.struct("_i", "_q"))), lambda s: s["_q"]).alias("q"))
