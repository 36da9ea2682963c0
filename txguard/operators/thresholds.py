"""Decision-threshold search on a fixed grid, in one pass over the scores.

Each scored row is placed at the highest grid point not above its score
(exactly, comparing with the grid's double values), the rows are counted per
(group, point), and a running sum over the grid gives every threshold's
accuracy. The work is one aggregate plus a window over at most ``n`` points
per group, instead of one pass per threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GROUP = ["model", "candidate", "split"]


@dataclass(frozen=True)
class Grid:
    n: int
    lo: float
    hi: float

    @property
    def step(self) -> float:
        return (self.hi - self.lo) / (self.n - 1)

    def value(self, i: int) -> float:
        return self.lo + i * self.step

    def at(self, i: Column) -> Column:
        """Grid point i as a double, computed as lo + i * step."""
        return F.lit(self.lo) + i.cast("double") * F.lit(self.step)


# The two grids used to tune thresholds.
BEST_IN_BAND_GRID = Grid(181, 0.05, 0.95)
NEAR_TARGET_GRID = Grid(199, 0.01, 0.99)
BAND = (0.70, 0.90)
TARGET_ACCURACY = 0.80


def grid_index(p: Column, grid: Grid) -> Column:
    """Highest grid point index whose value is at most p, or -1."""
    est = F.least(F.greatest(F.floor((p - F.lit(grid.lo)) / F.lit(grid.step)), F.lit(-1)), F.lit(grid.n - 1))
    cands = [est + 1, est, est - 1]
    out = F.lit(-1)
    for c in reversed(cands):
        ok = (c >= 0) & (c <= grid.n - 1) & (grid.at(c) <= p)
        out = F.when(ok, c).otherwise(out)
    return out.cast("int")


def threshold_sweep(scores: DataFrame, grid: Grid = BEST_IN_BAND_GRID, groups: list[str] = GROUP) -> DataFrame:
    """Correct predictions and accuracy of ``p >= t`` at every grid point t."""
    placed = scores.select(*groups, "isFraud", (grid_index(F.col("p"), grid) + 1).alias("_k"))
    # Rows counted at key k fall below every grid point j >= k.
    hist = placed.groupBy(*groups, "_k").agg(
        F.count_if(F.col("isFraud") == 1).alias("_pos"), F.count_if(F.col("isFraud") == 0).alias("_neg"))
    totals = placed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isFraud") == 1).alias("_P"))
    points = totals.select(*groups, "rows", "_P",
                           F.explode(F.sequence(F.lit(0), F.lit(grid.n - 1))).alias("point"))
    joined = points.join(hist, [*[points[g] == hist[g] for g in groups], points["point"] == hist["_k"]], "left")
    joined = joined.select(*[points[g] for g in groups], "rows", "_P", "point",
                           F.coalesce("_pos", F.lit(0)).alias("_pos"), F.coalesce("_neg", F.lit(0)).alias("_neg"))
    upto = Window.partitionBy(*groups).orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    below_pos = F.sum("_pos").over(upto)
    below_neg = F.sum("_neg").over(upto)
    correct = (F.col("_P") - below_pos) + below_neg
    return joined.select(*groups, "point", grid.at(F.col("point")).alias("threshold"),
                         correct.cast("bigint").alias("correct"), "rows",
                         (correct / F.col("rows")).cast("double").alias("accuracy"))


def _in_band(acc: Column, band=BAND) -> Column:
    return (acc >= F.lit(band[0])) & (acc <= F.lit(band[1]))


def pick_best_in_band(sweep: DataFrame, groups: list[str], band=BAND) -> DataFrame:
    """Highest accuracy inside the band, else highest overall; lower threshold on ties."""
    inb = _in_band(F.col("accuracy"), band)
    key = F.struct((~inb).alias("o"), (-F.col("accuracy")).alias("a"), F.col("threshold").alias("t"),
                   F.col("accuracy").alias("accuracy"), inb.cast("int").alias("in_band"))
    best = sweep.groupBy(*groups).agg(F.min(key).alias("b"))
    return best.select(*groups, F.col("b.t").alias("threshold"), F.col("b.accuracy").alias("accuracy"),
                       F.col("b.in_band").alias("in_band"))


def pick_near_target(sweep: DataFrame, groups: list[str], band=BAND, target=TARGET_ACCURACY) -> DataFrame:
    """In band: accuracy closest to target; else highest accuracy; lower threshold on ties."""
    acc = F.col("accuracy")
    inb = _in_band(acc, band)
    second = F.when(inb, F.abs(acc - F.lit(target))).otherwise(-acc)
    key = F.struct((~inb).alias("o"), second.alias("a"), F.col("threshold").alias("t"),
                   acc.alias("accuracy"), inb.cast("int").alias("in_band"))
    best = sweep.groupBy(*groups).agg(F.min(key).alias("b"))
    return best.select(*groups, F.col("b.t").alias("threshold"), F.col("b.accuracy").alias("accuracy"),
                       F.col("b.in_band").alias("in_band"))


def threshold_best_in_band(scores: DataFrame, split: str = "validation") -> DataFrame:
    rows = scores.where(F.col("split") == split)
    return pick_best_in_band(threshold_sweep(rows, BEST_IN_BAND_GRID), ["model", "candidate"])


def threshold_near_target(scores: DataFrame, split: str = "validation") -> DataFrame:
    rows = scores.where(F.col("split") == split)
    return pick_near_target(threshold_sweep(rows, NEAR_TARGET_GRID), ["model", "candidate"])
