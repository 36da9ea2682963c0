"""Writing and reading the report files, the dashboard figures, and the
single-file exploration run that writes every exploration output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.operators import cleaning, features, profiling, sampling, scaling, selection
from txguard.plans import datasets
from txguard.schema import BASIC_FEATURES
from txguard.sources import exports, tables, workspace

METRIC_COLUMNS = ["model", "accuracy", "precision", "recall", "f1_score", "roc_auc", "threshold"]
METRICS_SCHEMA = ("model string, accuracy double, precision double, recall double, f1_score double, "
                  "roc_auc double, threshold double")
# Metrics tables and training reports, most recent first.
METRICS_NAMES = ["model_comparison_latest", "model_comparison_tuned", "model_comparison"]
TRAINING_REPORT_NAMES = ["training_report_tuned", "training_report"]


def _leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.model_leaderboard(tables.holdout_scores(spark, data_dir))


def reports_dir(spark: SparkSession, data_dir: str) -> str:
    return workspace.job_dir(spark, "reports", datasets._stable_id(data_dir))


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the metrics table (CSV with header) and the dataset, profile and
    training reports (JSON); returns the metrics table read back."""
    out = out_dir or reports_dir(spark, data_dir)
    scores = tables.holdout_scores(spark, data_dir)
    board = workspace.materialize(selection.model_leaderboard(scores))
    board.select(*METRIC_COLUMNS).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{out}/model_comparison_latest")
    cm = selection.metrics_at(scores, board.select("model", "candidate", "threshold"), "test")
    training = board.join(cm.select("model", "candidate", "tn", "fp", "fn", "tp"), ["model", "candidate"]).select(
        *METRIC_COLUMNS, "rank", "deployed", F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    training.coalesce(1).write.mode("overwrite").json(f"{out}/training_report")
    datasets.balance_report(spark, data_dir).coalesce(1).write.mode("overwrite").json(f"{out}/dataset_report")
    clean = cleaning.clean_strict(tables.txn_rows(spark, data_dir))
    overview = profiling.dataset_overview(clean)
    by_type = profiling.fraud_by_type(clean).agg(F.collect_list(F.struct("type", "rows", "fraud", "fraud_rate")).alias("fraud_by_type"))
    classes = profiling.class_distribution(clean).agg(F.collect_list(F.struct("class_label", "rows", "share")).alias("classes"))
    # Each side is a single-row aggregate.
    profile = overview.join(by_type, how="inner", on=F.lit(True)).join(classes, how="inner", on=F.lit(True))
    profile.coalesce(1).write.mode("overwrite").json(f"{out}/profile_report")
    return spark.read.schema(METRICS_SCHEMA).option("header", True).csv(f"{out}/model_comparison_latest")


def read_reports(spark: SparkSession, data_dir: str, reports_path: str | None = None) -> DataFrame:
    """The first metrics table present (latest, tuned, plain), with the training
    report it pairs with; written first if the folder holds none."""
    path = reports_path or reports_dir(spark, data_dir)
    if not any(exports.table_exists(spark, f"{path}/{n}", "csv") for n in METRICS_NAMES):
        write_reports(spark, data_dir, path)
    metrics_name = next(n for n in METRICS_NAMES if exports.table_exists(spark, f"{path}/{n}", "csv"))
    report_name = next((n for n in TRAINING_REPORT_NAMES if exports.table_exists(spark, f"{path}/{n}", "json")), None)
    metrics = spark.read.schema(METRICS_SCHEMA).option("header", True).csv(f"{path}/{metrics_name}")
    return metrics.select(*METRIC_COLUMNS, F.lit(metrics_name).alias("metrics_source"),
                          F.lit(report_name).cast("string").alias("training_report_source"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed model and its accuracy and F1, evaluation rows, fraud rows, models compared."""
    return selection.dashboard_summary(_leaderboard(spark, data_dir), datasets.balance_report(spark, data_dir))


def preprocess_explore_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One exploration run over the first complete export file, every output written.

    Lenient clean, imputation, a 1:1 class balance, the 19 basic features,
    profile reports, an 80/20 stratified split, scaling fitted on the train
    rows and the hybrid rebalancing of the train rows. Returns one row per
    written output with its row count.
    """
    from txguard.operators import resampling
    out = out_dir or workspace.job_dir(spark, "explore_run")
    names = exports.complete_file_names(tables.txn_files(spark, data_dir))[:1]
    raw = exports.lines_of(tables.txn_rows(spark, data_dir), names)
    lenient = cleaning.clean_lenient(raw)
    imputed = workspace.materialize(cleaning.impute_missing(lenient))
    written = []

    def save(df: DataFrame, name: str, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(f"{out}/{name}")
        written.append((name, spark.read.format(fmt).load(f"{out}/{name}").count()))

    save(cleaning.cleaning_report(raw), "cleaning_report", "json")
    save(cleaning.impute_report(lenient), "missing_report", "json")
    chosen = sampling.balance_classes(imputed.where(F.col("isFraud").isNotNull()), 1.0)
    balanced = imputed.join(chosen.select("row_key"), "row_key")
    save(balanced, "balanced")
    feats = workspace.materialize(features.features_basic(balanced))
    for name, df in [("dataset_overview", profiling.dataset_overview(balanced)),
                     ("class_distribution", profiling.class_distribution(balanced)),
                     ("type_distribution", profiling.type_distribution(balanced)),
                     ("numeric_summary", profiling.numeric_summary(balanced)),
                     ("fraud_by_type", profiling.fraud_by_type(balanced)),
                     ("fraud_by_hour", profiling.fraud_by_hour(balanced)),
                     ("correlation_matrix", profiling.correlation_matrix(feats)),
                     ("amount_box_stats", profiling.amount_box_stats(balanced.where(F.col("amount").isNotNull())))]:
        save(df, f"profile/{name}", "json")
    split = sampling.stratified_split(feats, test_share=0.2, validation_share=0.0)
    split = split.withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train"))
    values = scaling.scaler_values(scaling.fit_scaler(split.where(F.col("split") == "train"), BASIC_FEATURES))
    spark.createDataFrame([(k, v[0], v[1]) for k, v in values.items()],
                          "feature string, mean double, scale double").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/scaler")
    scaled = scaling.apply_scaler(split, values)
    save(scaled.where(F.col("split") == "train"), "train")
    save(scaled.where(F.col("split") == "test"), "test")
    rebalanced, stages = resampling.rebalance_hybrid(split.where(F.col("split") == "train").drop("split"))
    save(rebalanced, "train_resampled")
    save(stages, "resampling_report", "json")
    return spark.createDataFrame(written, "output string, rows long")
