"""Candidate settings, cross-validated random search and fit-tune-refit.

Each fit is an MLlib job over the (distributed) training rows. Fits that do
not depend on each other run concurrently from a small thread pool, the way
``CrossValidator(parallelism=...)`` does. Every candidate's scores are
collected into one table shaped like the hold-out score table, so thresholds
and metrics come from the same operators as for stored scores.
"""

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.risk import predict_at
from txguard.operators import models, selection, thresholds
from txguard.schema import DEFAULT_SEED

# Random-search grids per family, as published for the workload. The boosted
# grid's L2 leaf penalty (reg_lambda 1, 4, 8) has no MLlib counterpart and is
# left out.
SEARCH_GRIDS = {
    "logistic_regression": {
        "C": [0.01, 0.02682695795279726, 0.07196856730011521, 0.19306977288832497,
              0.517947467923121, 1.3894954943731375, 3.727593720314938, 10.0],
        "class_weight": [None, "balanced"],
    },
    "decision_tree": {
        "max_depth": [3, 4, 5, 6, 8],
        "min_samples_leaf": [20, 35, 50, 75],
        "min_samples_split": [2, 10, 20],
        "criterion": ["gini", "entropy"],
    },
    "random_forest": {
        "n_estimators": [80, 120, 160],
        "max_depth": [4, 6, 8, 10],
        "min_samples_leaf": [10, 20, 35],
        "max_features": ["sqrt", "log2", 0.5],
    },
    "boosted_trees": {
        "n_estimators": [60, 100, 140],
        "max_depth": [2, 3, 4, 5],
        "learning_rate": [0.05, 0.08, 0.12],
        "subsample": [0.7, 0.85, 1.0],
        "colsample_bytree": [0.6, 0.8, 1.0],
    },
}

# Fixed candidate settings per family, numbered from 1. The boosted settings
# also carried L2 leaf penalties (20, 15, 10), which MLlib cannot honour.
FIXED_CANDIDATES = {
    "logistic_regression": [{"C": 0.1}, {"C": 0.05}, {"C": 0.01}],
    "decision_tree": [
        {"max_depth": 1, "min_samples_leaf": 400},
        {"max_depth": 1, "min_samples_leaf": 600},
        {"max_depth": 2, "min_samples_leaf": 250, "max_features": 0.45},
        {"max_depth": 2, "min_samples_leaf": 200, "max_features": 0.5},
        {"max_depth": 2, "min_samples_leaf": 300, "max_features": 0.4},
    ],
    "random_forest": [
        {"n_estimators": 100, "max_depth": 6, "min_samples_leaf": 25, "max_features": "sqrt"},
        {"n_estimators": 80, "max_depth": 5, "min_samples_leaf": 35, "max_features": 0.5},
        {"n_estimators": 120, "max_depth": 7, "min_samples_leaf": 20, "max_features": "sqrt"},
    ],
    "boosted_trees": [
        {"n_estimators": 40, "max_depth": 1, "learning_rate": 0.05, "subsample": 0.6, "colsample_bytree": 0.5},
        {"n_estimators": 50, "max_depth": 2, "learning_rate": 0.05, "subsample": 0.65, "colsample_bytree": 0.5},
        {"n_estimators": 60, "max_depth": 2, "learning_rate": 0.08, "subsample": 0.7, "colsample_bytree": 0.6},
    ],
}

# Training rows that the leaf sizes of the fixed candidates were chosen for.
FIXED_CANDIDATE_ROWS = 3174

SCORE_COLUMNS = ["row_key", "model", "candidate", "split", "isFraud", "p"]


def fixed_candidates(family: str, rows: int) -> list[dict]:
    """The family's fixed settings, with leaf sizes as the same share of ``rows`` training rows."""
    def sized(params: dict) -> dict:
        leaf = params.get("min_samples_leaf")
        return params if leaf is None else params | {
            "min_samples_leaf": max(1, round(leaf * rows / FIXED_CANDIDATE_ROWS))}
    return [sized(p) for p in FIXED_CANDIDATES[family]]


def grid_settings(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def draw_settings(family: str, n: int = 6, seed: int = DEFAULT_SEED) -> list[dict]:
    """``n`` distinct settings drawn at random from the family's grid, in draw order."""
    combos = grid_settings(SEARCH_GRIDS[family])
    picks = random.Random(f"{seed}:{family}").sample(range(len(combos)), min(n, len(combos)))
    return [combos[i] for i in picks]


def setting_text(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def run_all(tasks, workers: int = 4) -> list:
    """The results of some functions, a few of which run at a time."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _scored(model, rows: DataFrame, family: str, candidate, split: str) -> DataFrame:
    out = models.score(model, rows)
    return out.select("row_key", F.lit(family).alias("model"), F.lit(candidate).alias("candidate"),
                      F.lit(split).alias("split"), F.col("isFraud").cast("int").alias("isFraud"), "p")


def random_search_cv(train: DataFrame, features: list[str], families: list[str], n_iter: int = 6,
                     seed: int = DEFAULT_SEED, workers: int = 4) -> DataFrame:
    """Mean 3-fold accuracy at threshold 0.5 of settings drawn per family.

    ``train`` carries a ``fold`` column. One row per (model, setting) with
    ``chosen`` 1 for the best mean accuracy of the family (first drawn wins
    ties).
    """
    spark = train.sparkSession
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())
    tasks, keys = [], []
    for family in families:
        for order, params in enumerate(draw_settings(family, n_iter, seed)):
            for k in folds:
                def task(family=family, params=params, k=k):
                    m = models.fit_model(train.where(F.col("fold") != k), models.Setting(family, params),
                                         features, seed)
                    scored = models.score(m, train.where(F.col("fold") == k))
                    right = (predict_at(F.col("p"), 0.5) == F.col("isFraud")).cast("double")
                    return scored.agg(F.avg(right)).first()[0]
                tasks.append(task)
                keys.append((family, setting_text(params), order, k))
    accs = run_all(tasks, workers)
    rows = [(f, s, o, k, a) for (f, s, o, k), a in zip(keys, accs)]
    df = spark.createDataFrame(rows, "model string, setting string, draw int, fold int, acc double")
    mean = df.groupBy("model", "setting", "draw").agg(F.avg("acc").alias("cv_accuracy"))
    best = mean.groupBy("model").agg(F.min(F.struct(-F.col("cv_accuracy"), F.col("draw"))).alias("b"))
    # One row per model family.
    out = mean.join(F.broadcast(best), "model")
    chosen = (F.col("draw") == F.col("b.draw")).cast("int")
    return out.select("model", "setting", "cv_accuracy", chosen.alias("chosen"))


def fit_tune_refit(split: DataFrame, candidates: list[tuple[str, int, dict]], features: list[str],
                   picker: str = "near_target", seed: int = DEFAULT_SEED, workers: int = 4):
    """Per candidate: fit on 'fit' rows, score validation; refit on fit plus
    validation, score test. Returns (scores table, models by (family, candidate))."""
    fit_rows = split.where(F.col("split") == "fit")
    val_rows = split.where(F.col("split") == "validation")
    train_rows = split.where(F.col("split") != "test")
    test_rows = split.where(F.col("split") == "test")

    def task(family, cand, params):
        def run():
            s = models.Setting(family, params)
            first = models.fit_model(fit_rows, s, features, seed)
            refit = models.fit_model(train_rows, s, features, seed)
            return first, refit
        return run
    fitted = run_all([task(f, c, p) for f, c, p in candidates], workers)
    parts, refits = [], {}
    for (family, cand, _), (first, refit) in zip(candidates, fitted):
        parts.append(_scored(first, val_rows, family, cand, "validation"))
        parts.append(_scored(refit, test_rows, family, cand, "test"))
        refits[(family, cand)] = refit
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores, refits


def candidate_results(scores: DataFrame, picker: str = "near_target") -> DataFrame:
    """Threshold from validation scores and rounded test metrics per candidate."""
    tuned = (thresholds.threshold_near_target(scores) if picker == "near_target"
             else thresholds.threshold_best_in_band(scores))
    m = selection.metrics_at(scores, tuned, "test").join(selection.test_auc(scores), selection.CAND, "left")
    return tuned.select(*selection.CAND, "threshold").join(m, selection.CAND, "left").select(
        *selection.CAND, "threshold", "accuracy", "precision", "recall", "f1_score", "roc_auc",
        "tn", "fp", "fn", "tp")
