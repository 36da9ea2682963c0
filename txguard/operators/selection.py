"""Choosing candidates, ranking models and building the comparison tables.

Inputs are scored hold-out rows ``(row_key, model, candidate, split, isFraud,
p)``. Thresholds come from ``thresholds``; the metrics at a chosen threshold
are aggregates joined to a table with one row per model candidate, which is
small by construction (families times settings) and broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.functions.text import fixed_text
from txguard.operators import evaluation, thresholds

CAND = ["model", "candidate"]
METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def metrics_at(scores: DataFrame, chosen: DataFrame, split: str, places: int = 4) -> DataFrame:
    """Confusion counts and metrics of each candidate on ``split`` at its own threshold.

    ``chosen`` has one row per (model, candidate) with a ``threshold``.
    """
    rows = scores.where(F.col("split") == split).join(
        F.broadcast(chosen.select(*CAND, F.col("threshold").alias("_t"))), CAND)
    cm = evaluation.confusion_counts(rows, CAND, F.col("_t"))
    return cm.select(*CAND, "tn", "fp", "fn", "tp",
                     *[v.alias(k) for k, v in evaluation.metric_columns(places).items()])


def test_auc(scores: DataFrame, places: int = 4) -> DataFrame:
    auc = evaluation.roc_auc(scores.where(F.col("split") == "test"), CAND)
    return auc.select(*CAND, F.bround("roc_auc", places).alias("roc_auc"))


def evaluate_models(scores: DataFrame) -> DataFrame:
    """Test metrics of each candidate at its best-in-band validation threshold."""
    chosen = thresholds.threshold_best_in_band(scores)
    m = metrics_at(scores, chosen, "test").join(test_auc(scores), CAND, "left")
    return chosen.select(*CAND, "threshold").join(m, CAND, "left").select(
        *CAND, "threshold", "accuracy", "precision", "recall", "f1_score", "roc_auc", "tn", "fp", "fn", "tp")


def metrics_long(evaluated: DataFrame) -> DataFrame:
    return evaluated.unpivot(CAND, METRICS, "metric", "score")


def choose_candidate(scores: DataFrame, selection_split: str = "validation", band=thresholds.BAND,
                     target: float = thresholds.TARGET_ACCURACY) -> DataFrame:
    """One candidate per family: accuracy closest to the target, preferring the band."""
    tuned = thresholds.threshold_near_target(scores)
    acc = metrics_at(scores, tuned, selection_split).select(*CAND, "accuracy")
    cands = tuned.select(*CAND, "threshold").join(acc, CAND)
    a = F.col("accuracy")
    inb = (a >= F.lit(band[0])) & (a <= F.lit(band[1]))
    key = F.struct((~inb).alias("o"), F.abs(a - F.lit(target)).alias("d"), F.col("candidate").alias("c"),
                   F.col("threshold").alias("threshold"), a.alias("accuracy"), inb.cast("int").alias("in_band"))
    best = cands.groupBy("model").agg(F.min(key).alias("b"))
    return best.select("model", F.col("b.c").alias("candidate"), "b.threshold", "b.accuracy", "b.in_band")


def model_leaderboard(scores: DataFrame, selection_split: str = "validation") -> DataFrame:
    """Chosen candidate per family, measured on test at its threshold and ranked."""
    chosen = choose_candidate(scores, selection_split).select(*CAND, "threshold")
    m = metrics_at(scores, chosen, "test").join(test_auc(scores), CAND, "left")
    board = chosen.join(m, CAND, "left")
    # One row per model family: a handful of rows ranked in one task.
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), F.asc("model")))
    board = board.withColumn("rank", rank)
    return board.select("model", "candidate", *METRICS, "threshold", "rank",
                        (F.col("rank") == 1).cast("int").alias("deployed"))


def display_name(model: str = "model"):
    return F.initcap(F.regexp_replace(F.col(model), "_", " "))


def model_status_table(board: DataFrame) -> DataFrame:
    def pct(c):
        return fixed_text(F.col(c) * F.lit(100.0), 2, "%")
    return board.select(
        "model", display_name().alias("display_name"), pct("accuracy").alias("accuracy_text"),
        pct("precision").alias("precision_text"), pct("recall").alias("recall_text"),
        fixed_text(F.col("f1_score"), 3).alias("f1_text"), pct("roc_auc").alias("roc_auc_text"),
        F.when(F.col("deployed") == 1, "Deployed").otherwise("Benchmarked").alias("status"))


def dashboard_summary(board: DataFrame, balance: DataFrame) -> DataFrame:
    """Headline figures: deployed model, its accuracy and F1, data and model counts."""
    top = board.agg(
        F.max_by(F.struct("model", "accuracy", "f1_score"), F.struct(-F.col("rank"))).alias("t"),
        F.count(F.lit(1)).cast("int").alias("models"))
    top = top.select(display_name("t.model").alias("best_model"), F.col("t.accuracy").alias("best_accuracy"),
                     F.col("t.f1_score").alias("best_f1"), "models")
    # Both sides hold one row.
    out = top.join(F.broadcast(balance.select("total_selected", "fraud_selected")), how="inner", on=F.lit(True))
    return out.select("best_model", "best_accuracy", "best_f1",
                      fixed_text(F.col("best_accuracy") * F.lit(100.0), 1, "%").alias("accuracy_text"),
                      F.col("total_selected").alias("total_rows"), F.col("fraud_selected").alias("fraud_rows"),
                      "models")
