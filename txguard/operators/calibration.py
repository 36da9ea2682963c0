"""Turning scores of models trained on balanced data into probabilities.

The calibrated probability never falls as the score grows and fits the labels best in the
weighted least-squares sense (isotonic regression by pooling neighbours). Neighbours are
pooled within ranges of the score first, in parallel; only the pools that are left meet in
one task for each candidate. Pooling in two steps gives the same result as in one.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.operators.ranking import score_range

CANDIDATE = ["model", "candidate"]


def pool_starts(fraud: list[int], legit: list[int]) -> list[int]:
    """For each of some neighbours in score order, the index of the first one in its pool.

    A pool takes in the next one unless that has higher odds of fraud. The odds are compared in
    whole numbers, so no rounding decides; a weight on all legitimate rows would change nothing.
    """
    pools: list[tuple[int, int, int]] = []
    for f, n in zip(fraud, legit, strict=True):
        size = 1
        while pools and pools[-1][1] * n >= f * pools[-1][2]:
            more, more_f, more_n = pools.pop()
            size, f, n = size + more, f + more_f, n + more_n
        pools.append((size, f, n))
    starts: list[int] = []
    for size, _, _ in pools:
        starts += [len(starts)] * size
    return starts


def _pool(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("p", ignore_index=True)
    starts = pool_starts(rows["fraud"].tolist(), rows["legit"].tolist())
    return rows.assign(pool=rows["p"].to_numpy()[starts])


def calibrate(scores: DataFrame, fraud_rows: int, legit_rows: int) -> DataFrame:
    """model, candidate, p, rows, fraud and calibrated_p for each distinct score of ``scores``
    (model, candidate, p, isFraud).

    ``fraud_rows`` and ``legit_rows`` are the counts at the natural fraud rate, which the weighted
    mean of calibrated_p restores. Candidates without rows of both labels have no result; nor has
    any if one of the counts is 0.
    """
    points = scores.where("p IS NOT NULL AND isFraud IN (0, 1)").groupBy(*CANDIDATE, "p").agg(
        F.count_if(F.col("isFraud") == 1).alias("fraud"), F.count_if(F.col("isFraud") == 0).alias("legit"))
    kinds = ", ".join(f"{c} {scores.schema[c].dataType.simpleString()}" for c in CANDIDATE)
    schema = f"{kinds}, p double, fraud long, legit long, pool double"
    near = points.withColumn("_range", score_range(F.col("p"))).groupBy(*CANDIDATE, "_range").applyInPandas(
        lambda rows: _pool(rows.drop(columns="_range")), schema)
    pools = near.groupBy(*CANDIDATE, F.col("pool").alias("p")).agg(F.sum("fraud").alias("fraud"), F.sum("legit").alias("legit"))
    whole = pools.groupBy(*CANDIDATE).applyInPandas(_pool, schema)

    values = whole.groupBy(*CANDIDATE, "pool").agg(F.sum("fraud").alias("_f"), F.sum("legit").alias("_l"))
    totals = values.groupBy(*CANDIDATE).agg(F.sum("_f").alias("_fraud"), F.sum("_l").alias("_legit")).where(
        (F.col("_fraud") > 0) & (F.col("_legit") > 0) & F.lit(fraud_rows > 0 and legit_rows > 0))
    weight = F.lit(float(legit_rows)) / F.lit(float(max(fraud_rows, 1))) * (F.col("_fraud") / F.col("_legit"))
    values = values.join(totals, CANDIDATE).select(
        *CANDIDATE, "pool", (F.col("_f") / (F.col("_f") + weight * F.col("_l"))).alias("calibrated_p"))
    mapped = whole.select(*CANDIDATE, F.col("p").alias("_near"), "pool").join(values, [*CANDIDATE, "pool"]).drop("pool")
    return near.withColumnRenamed("pool", "_near").join(mapped, [*CANDIDATE, "_near"]).select(
        *CANDIDATE, "p", (F.col("fraud") + F.col("legit")).alias("rows"), "fraud", "calibrated_p")
