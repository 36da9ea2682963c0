"""Scoring logged requests with the deployed model, in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.risk import predict_at, risk_band, shown_probability
from txguard.operators import models, registry
from txguard.operators.features import with_base_features
from txguard.schema import BUSINESS_COLUMNS
from txguard.sources import bundle as bundles
from txguard.sources import requests as rq
from txguard.sources import tables, workspace

SCORE_COLUMNS = ["request_id", "position", "transaction_type", "amount", "is_fraud",
                 "fraud_probability", "risk_level", "model", "reason"]
ROUTED_COLUMNS = ["request_id", "position", *BUSINESS_COLUMNS, "raw_type", "reason"]


def request_features(routed: DataFrame, b: bundles.Bundle) -> DataFrame:
    """The records of ``routed`` that can be scored, with the features of the bundle's model."""
    accepted = routed.where(F.col("reason").isNull())
    txns = accepted.select(
        "request_id", "position", "step", F.upper(F.regexp_replace("type", r"(?U)^\s+|\s+$", "")).alias("type"),
        "amount", F.regexp_replace("nameOrig", r"(?U)^\s+|\s+$", "").alias("nameOrig"),
        "oldbalanceOrg", "newbalanceOrig", F.regexp_replace("nameDest", r"(?U)^\s+|\s+$", "").alias("nameDest"),
        "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
        F.col("raw_type").alias("transaction_type"), F.col("amount").alias("request_amount"))
    if b.uses_registry:
        txns = registry.add_registry_flags(txns, b.registry)
    return with_base_features(txns)


def score_records(records: DataFrame, b: bundles.Bundle) -> tuple[DataFrame, DataFrame]:
    """(scored rows, rejected rows) of parsed request records, both in the output layout."""
    # Both outputs read the routed records: the bodies and their numbers are parsed once.
    routed = workspace.stored(rq.routed_records(records).select(*ROUTED_COLUMNS))
    scored = models.score(b.model, request_features(routed, b))
    p = F.col("p")
    scored = scored.select(
        "request_id", "position", "transaction_type", F.col("request_amount").alias("amount"),
        predict_at(p, b.threshold).alias("is_fraud"), shown_probability(p).alias("fraud_probability"),
        risk_band(p).alias("risk_level"), F.lit(b.family).alias("model"), F.lit(None).cast("string").alias("reason"))
    rejected = routed.where(F.col("reason").isNotNull()).select(
        "request_id", "position", F.col("raw_type").alias("transaction_type"), "amount",
        F.lit(None).cast("int").alias("is_fraud"), F.lit(None).cast("double").alias("fraud_probability"),
        F.lit(None).cast("string").alias("risk_level"), F.lit(None).cast("string").alias("model"), "reason")
    return scored, rejected


def score_request_batch(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Every logged request record scored by the deployed bundle, or rejected with a reason.

    The two kinds are written to ``out_dir/scored`` and ``out_dir/rejected``."""
    from txguard.plans.training import deployed_bundle
    b = deployed_bundle(spark, data_dir, bundle_dir)
    out = out_dir or workspace.job_dir(spark, "score_batch")
    records = rq.request_records(tables.score_requests(spark, data_dir))
    for name, rows in zip(("scored", "rejected"), score_records(records, b), strict=True):
        rows.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/scored").unionByName(spark.read.parquet(f"{out}/rejected"))
