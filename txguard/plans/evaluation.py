"""Evaluation jobs over the scored hold-out rows of each model candidate."""

from pyspark.sql import DataFrame, SparkSession

from txguard.operators import evaluation, selection, thresholds
from txguard.sources import tables


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.holdout_scores(spark, data_dir)


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Fraud predictions of every scored row at a threshold."""
    return evaluation.apply_threshold(_scores(spark, data_dir), threshold)


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown probability and risk band of every scored row."""
    return evaluation.risk_level(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.confusion_matrix(_scores(spark, data_dir), threshold)


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.binary_metrics(_scores(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.classification_report(_scores(spark, data_dir), threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scores(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc_binned(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_sweep(_scores(spark, data_dir))


def threshold_best_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_best_in_band(_scores(spark, data_dir))


def threshold_near_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_near_target(_scores(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.evaluate_models(_scores(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.metrics_long(selection.evaluate_models(_scores(spark, data_dir)))


def choose_candidate(spark: SparkSession, data_dir: str, selection_split: str = "validation") -> DataFrame:
    return selection.choose_candidate(_scores(spark, data_dir), selection_split)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.model_leaderboard(_scores(spark, data_dir))


def model_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.model_status_table(selection.model_leaderboard(_scores(spark, data_dir)))
