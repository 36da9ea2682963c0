"""Jobs that watch the registry and the models in use: coverage, drift, fairness and calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.parsing import normalize_type
from txguard.functions.risk import risk_band
from txguard.operators import backtest, calibration, cleaning, registry, sampling, selection
from txguard.plans.scoring import score_request_batch
from txguard.sources import tables


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model family, trained on earlier transactions, does on all later ones."""
    return backtest.temporal_backtest(cleaning.clean_strict(tables.txn_rows(spark, data_dir)))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction type, the share of clean rows whose sender or receiver the registry knows."""
    clean = cleaning.clean_strict(tables.txn_rows(spark, data_dir)).select("type", "nameOrig", "nameDest")
    flagged = registry.add_registry_flags(clean, tables.prior_registry(spark, data_dir))
    sender, receiver = F.col("orig_in_global_legit") == 1, F.col("dest_in_global_legit") == 1
    return flagged.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sender).alias("sender_known"), F.count_if(receiver).alias("receiver_known"),
        F.count_if(sender | receiver).alias("either_known"), F.avg((sender | receiver).cast("double")).alias("coverage"))


def _line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.txn_rows(spark, data_dir).select("row_key", normalize_type("type").alias("type"))


def fairness_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and transaction type, how far missed fraud and false alarms are from the model's own average."""
    scores = tables.holdout_scores(spark, data_dir)
    # One row for each model family.
    chosen = F.broadcast(selection.choose_candidate(scores).select("model", "candidate", "threshold"))
    rows = scores.where("split = 'test'").join(chosen, ["model", "candidate"]).join(_line_types(spark, data_dir), "row_key")
    fraud, alarm = F.col("isFraud") == 1, F.col("p") >= F.col("threshold")
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("fraud"),
              F.count_if(fraud & alarm).alias("_caught"), F.count_if(~fraud & alarm).alias("_false")]

    def rates(suffix: str) -> list:
        return [F.try_divide(F.col("_caught").cast("double"), F.col("fraud")).alias(f"recall{suffix}"),
                F.try_divide(F.col("_false").cast("double"), F.col("rows") - F.col("fraud")).alias(f"false_positive_rate{suffix}")]

    by_type = rows.groupBy("model", "type").agg(*counts)
    every = by_type.groupBy("model").agg(*[F.sum(c).alias(c) for c in ("rows", "fraud", "_caught", "_false")]).select("model", *rates("_all"))
    return by_type.select("model", "type", "rows", "fraud", *rates("")).join(F.broadcast(every), "model").select(
        "model", "type", "rows", "fraud", "recall", "false_positive_rate", (F.col("recall") - F.col("recall_all")).alias("recall_gap"),
        (F.col("false_positive_rate") - F.col("false_positive_rate_all")).alias("false_positive_gap"))


def _band_shares(rows: DataFrame, side: str) -> DataFrame:
    """Per type, its rows and the share of each risk band (type, risk_level)."""
    bands = ["High", "Medium", "Low"]
    counts = rows.groupBy("type").agg(F.count(F.lit(1)).alias(f"{side}_rows"), *[
        F.count_if(F.col("risk_level") == b).alias(b) for b in bands])
    return counts.select("type", f"{side}_rows", F.explode(F.array(*[
        F.struct(F.lit(b).alias("risk_level"), (F.col(b) / F.col(f"{side}_rows")).alias(f"{side}_share")) for b in bands])).alias("s")).select(
        "type", f"{side}_rows", "s.*")


def score_drift_by_type(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Per transaction type, the risk bands of scored requests beside those of the deployed model's hold-out scores."""
    requests = score_request_batch(spark, data_dir, bundle_dir).where("reason IS NULL").select(
        normalize_type("transaction_type").alias("type"), "risk_level")
    scores = tables.holdout_scores(spark, data_dir)
    deployed = F.broadcast(selection.model_leaderboard(scores).where("deployed = 1").select("model", "candidate"))
    held = scores.join(deployed, ["model", "candidate"]).join(_line_types(spark, data_dir), "row_key").select(
        "type", risk_band(F.col("p")).alias("risk_level"))
    both = _band_shares(requests, "request").join(_band_shares(held, "holdout"), ["type", "risk_level"], "full")
    return both.select(
        "type", "risk_level", F.coalesce("request_rows", F.lit(0)).alias("requests"), F.coalesce("holdout_rows", F.lit(0)).alias("holdout_rows"),
        "request_share", "holdout_share", (F.col("request_share") - F.col("holdout_share")).alias("drift"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model candidate, the fraud probability behind every validation score at the natural fraud rate."""
    counts = sampling.class_counts(cleaning.clean_strict(tables.txn_rows(spark, data_dir)))
    scores = tables.holdout_scores(spark, data_dir).where("split = 'validation'")
    return calibration.calibrate(scores, counts.get(1, 0), counts.get(0, 0))
