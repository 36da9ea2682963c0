"""Training, comparing, deploying and re-evaluating the fraud models.

The training rows are the stored balanced dataset (``datasets.cached_dataset``)
split by ``stratified_split``; the split is materialised once per job since
every fit reads it. Winning models are saved as bundles
(``sources.bundle``) with their threshold and registry.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.operators import cleaning, evaluation, features, models, registry, sampling, selection, tuning
from txguard.plans import datasets
from txguard.schema import BASE_FEATURES, DEFAULT_SEED, FULL_FEATURES, MODEL_FAMILIES, REGISTRY_FLAGS
from txguard.sources import bundle as bundles
from txguard.sources import exports, tables, versions, workspace
from txguard.sources.registry_store import read_registry


def feature_list(use_registry: bool) -> list[str]:
    return FULL_FEATURES if use_registry else BASE_FEATURES


def _first_file_dir(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> str:
    """The folder of the dataset of the first complete export file, built and stored if absent."""
    files = exports.complete_file_names(tables.txn_files(spark, data_dir))[:1]
    out = workspace.job_dir(spark, "training_dataset_first", datasets._stable_id(datasets.inputs_id(spark, data_dir), files, seed))
    if stored := versions.current(spark, out):
        return stored[0]
    kept, _ = datasets._kept(spark, data_dir)
    return datasets.write_training_dataset(spark, kept.where(F.col("source_file").isin(files)), files, out, 1.0, seed)


def split_dataset(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  first_file_only: bool = False) -> DataFrame:
    if first_file_only:
        ds = spark.read.parquet(f"{_first_file_dir(spark, data_dir, seed)}/dataset")
    else:
        ds = datasets.cached_dataset(spark, data_dir, seed=seed)
    return sampling.laid_out(sampling.stratified_split(ds, seed))


def flags_from_fit_rows(lines: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split`` with registry flags that know no validation or test row, and the registry behind them.

    A legitimate fit row doesn't vouch for itself: its accounts are known only if another
    such row has them. Otherwise the flags would give the labels of the fit rows away.
    """
    lines = workspace.stored(lines.select("row_key", "isFraud", "nameOrig", "nameDest"))
    held = split.where(F.col("split") != "fit").select("row_key")
    legit = lines.where(F.col("isFraud") == 0).join(held, "row_key", "left_anti")
    uses = workspace.materialize(registry.registry_entries(legit).groupBy("role", "name").count())
    rows = workspace.materialize(lines.join(split.select("row_key", "split"), "row_key"))
    own = ((F.col("split") == "fit") & (F.col("isFraud") == 0)).cast("int")
    for (column, role), flag in zip(registry.ROLE_OF.items(), REGISTRY_FLAGS, strict=True):
        known = uses.where(F.col("role") == role).select(F.col("name").alias("_name"), F.col("count").alias("_uses"))
        rows = rows.join(known, F.col(column) == F.col("_name"), "left").withColumn(
            flag, (F.coalesce("_uses", F.lit(0)) > own).cast("int")).drop("_name", "_uses")
    flagged = split.drop(*REGISTRY_FLAGS).join(rows.select("row_key", *REGISTRY_FLAGS), "row_key")
    return sampling.laid_out(flagged), uses.select("role", "name")


def _train_one(spark: SparkSession, data_dir: str, family: str, params: dict, use_registry: bool) -> DataFrame:
    split = split_dataset(spark, data_dir)
    model = models.fit_model(split.where(F.col("split") != "test"), models.Setting(family, params),
                             feature_list(use_registry))
    scored = models.score(model, split.where(F.col("split") == "test"))
    return scored.select("row_key", "isFraud", "p")


def train_logistic(spark: SparkSession, data_dir: str, C: float = 1.0, class_weight=None,
                   use_registry: bool = False) -> DataFrame:
    """Test-row probabilities of L2 logistic regression fitted on the train rows."""
    return _train_one(spark, data_dir, "logistic_regression", {"C": C, "class_weight": class_weight}, use_registry)


def train_decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 5, min_samples_leaf: int = 20,
                        use_registry: bool = False) -> DataFrame:
    """Test-row leaf fraud shares of one regression tree."""
    return _train_one(spark, data_dir, "decision_tree",
                      {"max_depth": max_depth, "min_samples_leaf": min_samples_leaf}, use_registry)


def train_random_forest(spark: SparkSession, data_dir: str, n_estimators: int = 100, max_depth: int = 6,
                        min_samples_leaf: int = 25, max_features="sqrt", use_registry: bool = False) -> DataFrame:
    """Test-row mean leaf fraud shares of a random forest."""
    return _train_one(spark, data_dir, "random_forest",
                      {"n_estimators": n_estimators, "max_depth": max_depth,
                       "min_samples_leaf": min_samples_leaf, "max_features": max_features}, use_registry)


def train_boosted_trees(spark: SparkSession, data_dir: str, n_estimators: int = 60, max_depth: int = 2,
                        learning_rate: float = 0.08, subsample: float = 0.7, use_registry: bool = False,
                        **unsupported) -> DataFrame:
    """Test-row probabilities of gradient-boosted trees on log loss."""
    params = {"n_estimators": n_estimators, "max_depth": max_depth, "learning_rate": learning_rate,
              "subsample": subsample, **unsupported}
    return _train_one(spark, data_dir, "boosted_trees", params, use_registry)


def _fixed_candidates(split: DataFrame) -> list[tuple[str, int, dict]]:
    rows = split.where(F.col("split") != "test").count()
    return [(family, i + 1, params) for family in MODEL_FAMILIES
            for i, params in enumerate(tuning.fixed_candidates(family, rows))]


def fit_tune_refit(spark: SparkSession, data_dir: str, use_registry: bool = False) -> DataFrame:
    """Every fixed candidate: threshold near 80% on validation, rounded test metrics."""
    split = split_dataset(spark, data_dir)
    scores, _ = tuning.fit_tune_refit(split, _fixed_candidates(split), feature_list(use_registry))
    scores = workspace.materialize(scores)
    res = tuning.candidate_results(scores, "near_target")
    return res.select("model", "candidate", "threshold", "accuracy", "precision", "recall", "f1_score", "roc_auc")


def _write_training_outputs(spark: SparkSession, out: str, deployed: str, board: DataFrame, scores: DataFrame,
                            refits: dict, split: DataFrame, features_used: list[str],
                            use_registry: bool, reg: DataFrame, settings: dict) -> None:
    """Metrics table, training report with confusion matrices, and bundles; the winner's goes to ``deployed`` too."""
    metrics = board.select("model", "accuracy", "precision", "recall", "f1_score", "roc_auc", "threshold")
    metrics.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/reports/model_comparison_latest")
    cands = board.select("model", "candidate", "threshold")
    cm = selection.metrics_at(scores, cands, "test").select("model", "candidate", "tn", "fp", "fn", "tp")
    sizes = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum("isFraud").cast("bigint").alias("fraud"))
    report = board.drop("tn", "fp", "fn", "tp").join(cm, ["model", "candidate"], "left").select(
        "model", "candidate", "threshold", "accuracy", "precision", "recall", "f1_score", "roc_auc",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    report.coalesce(1).write.mode("overwrite").json(f"{out}/reports/training_report")
    sizes.coalesce(1).write.mode("overwrite").json(f"{out}/reports/split_sizes")
    for row in board.select("model", "candidate", "threshold", "rank").collect():
        key = (row["model"], row["candidate"])
        for path in [f"{out}/models/{row['model']}"] + ([deployed] if row["rank"] == 1 else []):
            bundles.save_bundle(spark, path, refits[key], row["model"], row["threshold"], features_used, use_registry,
                                reg, settings.get(key, {}))


def fast_training_dir(spark: SparkSession, data_dir: str, use_registry: bool = False,
                      first_file_only: bool = True) -> str:
    return workspace.job_dir(spark, "train_fast", datasets._stable_id(datasets.inputs_id(spark, data_dir), use_registry, first_file_only))


def train_fast_candidates(spark: SparkSession, data_dir: str, use_registry: bool = False,
                          out_dir: str | None = None, first_file_only: bool = True) -> DataFrame:
    """Fixed candidates per family, thresholds near 80% accuracy, one kept per
    family, ranked by test accuracy; writes reports and deploys the winner. That of
    a run on the first file only stays in the run's own folder, under ``winner``."""
    out = out_dir or fast_training_dir(spark, data_dir, use_registry, first_file_only)
    deployed = f"{out}/winner" if first_file_only else deployment_dir(spark, data_dir)
    split = split_dataset(spark, data_dir, first_file_only=first_file_only)
    cands = _fixed_candidates(split)
    feats = feature_list(use_registry)
    scores, refits = tuning.fit_tune_refit(split, cands, feats)
    scores = workspace.materialize(scores)
    board = workspace.materialize(selection.model_leaderboard(scores))
    settings = {(f, c): p for f, c, p in cands}
    reg = (read_registry(spark, f"{_first_file_dir(spark, data_dir)}/registry") if first_file_only
           else datasets.training_registry(spark, data_dir))
    _write_training_outputs(spark, out, deployed, board, scores, refits, split, feats,
                            use_registry, reg, settings)
    return board.select("model", "candidate", "accuracy", "precision", "recall", "f1_score", "roc_auc",
                        "threshold", "rank")


def _search(split: DataFrame, use_registry: bool, n_iter: int, seed: int) -> DataFrame:
    folds = sampling.stratified_folds(split.drop("split"), 3, seed).select("row_key", "fold")
    train = sampling.laid_out(split.where(F.col("split") != "test").join(folds, "row_key"))
    return tuning.random_search_cv(train, feature_list(use_registry), MODEL_FAMILIES, n_iter, seed)


def random_search_cv(spark: SparkSession, data_dir: str, use_registry: bool = False,
                     n_iter: int = 6, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six drawn settings per family ranked by mean three-fold accuracy."""
    return _search(split_dataset(spark, data_dir, seed), use_registry, n_iter, seed)


def train_compare_models(spark: SparkSession, data_dir: str, use_registry: bool = False,
                         out_dir: str | None = None, seed: int = DEFAULT_SEED, n_iter: int = 6,
                         flags_from_all_rows: bool = False) -> DataFrame:
    """Random search per family, best-in-band threshold, ranked by test accuracy;
    writes the metrics table and training report and deploys the winner. Registry
    flags know no validation or test row, unless ``flags_from_all_rows``."""
    out = out_dir or workspace.job_dir(spark, "train_compare", datasets._stable_id(datasets.inputs_id(spark, data_dir), use_registry, seed))
    split = split_dataset(spark, data_dir, seed)
    if flags_from_all_rows:
        reg = datasets.training_registry(spark, data_dir)
    else:
        split, reg = flags_from_fit_rows(datasets._kept(spark, data_dir)[0], split)
    search = _search(split, use_registry, n_iter, seed)
    best = {r["model"]: json.loads(r["setting"]) for r in search.where(F.col("chosen") == 1).collect()}
    cands = [(family, 1, best[family]) for family in MODEL_FAMILIES if family in best]
    feats = feature_list(use_registry)
    scores, refits = tuning.fit_tune_refit(split, cands, feats)
    scores = workspace.materialize(scores)
    res = tuning.candidate_results(scores, "best_in_band")
    # One row per model family.
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), F.asc("model")))
    board = workspace.materialize(res.withColumn("rank", rank).withColumn("deployed", (F.col("rank") == 1).cast("int")))
    settings = {(f, c): p for f, c, p in cands}
    _write_training_outputs(spark, out, deployment_dir(spark, data_dir), board, scores, refits, split, feats,
                            use_registry, reg, settings)
    return board.select("model", "accuracy", "precision", "recall", "f1_score", "roc_auc", "threshold",
                        "rank", "deployed")


def deployment_dir(spark: SparkSession, data_dir: str) -> str:
    """Where training over all complete files puts its winner, and where scoring looks for it. New files need a new model."""
    return workspace.job_dir(spark, "deployed", datasets._stable_id(datasets.inputs_id(spark, data_dir)))


def deployed_bundle(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> bundles.Bundle:
    """The bundle at ``bundle_dir``, else the deployed winner. Without one, the fixed
    candidates are trained over all complete files."""
    path = bundle_dir or deployment_dir(spark, data_dir)
    if versions.current(spark, path) is None:
        train_fast_candidates(spark, data_dir, first_file_only=False)
    return bundles.load_bundle(spark, path)


def score_with_bundle(b: bundles.Bundle, feats: DataFrame) -> DataFrame:
    return models.score(b.model, feats)


def predict_probability(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """The deployed model's fraud probability for every clean transaction."""
    b = deployed_bundle(spark, data_dir, bundle_dir)
    clean = cleaning.clean_strict(tables.txn_rows(spark, data_dir))
    if b.uses_registry:
        clean = registry.add_registry_flags(clean, tables.prior_registry(spark, data_dir))
    feats = features.with_base_features(clean)
    return score_with_bundle(b, feats).select("row_key", "p")


def export_model_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the deployed model as a bundle, reloads it and scores the test rows with both.

    One row per test row: the probability before saving and after reloading,
    with the bundle's model name and threshold.
    """
    out = out_dir or workspace.job_dir(spark, "bundle_export")
    source = deployed_bundle(spark, data_dir)
    bundles.save_bundle(spark, out, source.model, source.family, source.threshold, source.features,
                        source.uses_registry, source.registry, source.params)
    again = bundles.load_bundle(spark, out)
    test = split_dataset(spark, data_dir).where(F.col("split") == "test")
    before = score_with_bundle(source, test).select("row_key", F.col("p").alias("p_saved"))
    after = score_with_bundle(again, test).select("row_key", F.col("p").alias("p_reloaded"))
    return before.join(after, "row_key").select(
        "row_key", "p_saved", "p_reloaded", F.lit(again.family).alias("model"),
        F.lit(again.threshold).alias("threshold"), F.lit(",".join(again.features)).alias("features"))


def reevaluate_saved_models(spark: SparkSession, data_dir: str, train_dir: str | None = None) -> DataFrame:
    """Reloads each saved family bundle and recomputes its test metrics at its threshold,
    beside the recorded ones."""
    out = train_dir or fast_training_dir(spark, data_dir)
    if not exports.table_exists(spark, f"{out}/reports/training_report", "json") or any(
            versions.current(spark, f"{out}/models/{family}") is None for family in MODEL_FAMILIES):
        train_fast_candidates(spark, data_dir, out_dir=out)
    recorded = spark.read.option("header", True).option("inferSchema", True).csv(
        f"{out}/reports/model_comparison_latest")
    split = split_dataset(spark, data_dir, first_file_only=True)
    test = split.where(F.col("split") == "test")
    parts = []
    for fam in [r[0] for r in recorded.select("model").collect()]:
        b = bundles.load_bundle(spark, f"{out}/models/{fam}")
        scored = score_with_bundle(b, test).select(
            "row_key", F.lit(fam).alias("model"), F.lit(1).alias("candidate"), F.lit("test").alias("split"),
            F.col("isFraud").cast("int").alias("isFraud"), "p", F.lit(b.threshold).alias("_t"))
        parts.append(scored)
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    cm = evaluation.confusion_counts(scores, ["model"], F.col("_t"))
    m = cm.select("model", *[v.alias(k) for k, v in evaluation.metric_columns().items()])
    auc = evaluation.roc_auc(scores, ["model"]).select("model", F.bround("roc_auc", 4).alias("roc_auc"))
    now = m.join(auc, "model")
    rec = recorded.select("model", *[F.col(c).cast("double").alias(f"recorded_{c}")
                                     for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")])
    both = now.join(rec, "model", "left")
    same = F.lit(True)
    for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc"):
        same = same & (F.abs(F.col(c) - F.col(f"recorded_{c}")) < 1e-9)
    return both.withColumn("matches", same.cast("int"))
