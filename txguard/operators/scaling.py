"""Standardising continuous features with statistics of the fitting rows.

The statistics are one aggregate (a mean and a population deviation per
column) over the fitting rows; applying them is a projection with literal
constants, so scaling adds no shuffle and no Python to the plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.schema import SCALED_FEATURES


def fit_scaler(df: DataFrame, columns: list[str] = SCALED_FEATURES) -> DataFrame:
    """One row per column: mean and scale (population deviation, 1 when 0)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                        F.when((F.col(f"s_{c}") == 0) | F.col(f"s_{c}").isNull(), F.lit(1.0))
                        .otherwise(F.col(f"s_{c}")).alias("scale")) for c in columns]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def scaler_values(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted statistics as numbers (one pair per feature column)."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}


def apply_scaler(df: DataFrame, values: dict[str, tuple[float, float]]) -> DataFrame:
    """Replaces each fitted column by (x - mean) / scale; NULL stays NULL."""
    out = {}
    for c, (mean, scale) in values.items():
        m = 0.0 if mean is None else float(mean)
        out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(float(scale))
    return df.withColumns(out)
