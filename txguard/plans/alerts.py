"""Why the deployed model calls a request fraud.

Every alert is scored again once for each feature, with that feature alone set to what is
typical of legitimate transactions. The features whose change lowers the score most are its
reasons. All these variants are scored in one pass, as rows of one table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.operators import models
from txguard.operators.quantiles import exact_quantiles, value_counts
from txguard.plans.scoring import request_features
from txguard.plans.training import deployed_bundle, split_dataset
from txguard.functions.risk import risk_band, shown_probability
from txguard.sources import bundle as bundles
from txguard.sources import requests as rq
from txguard.sources import tables
from txguard.sources.workspace import materialize

REASONS = 3


def typical_values(legit: DataFrame, features: list[str]) -> dict[str, float]:
    """The median of each feature, the lower one of two; features without values are left out."""
    long = legit.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("s")).select("s.*")
    medians = exact_quantiles(materialize(value_counts(long, ["feature"], "value")), ["feature"], "value", [0.5], lower=True)
    # One row for each feature of the model.
    return {r["feature"]: r["q"][0] for r in medians.collect()}


def alert_reasons(rows: DataFrame, b: bundles.Bundle, typical: dict[str, float], reasons: int = REASONS) -> DataFrame:
    """For each of ``rows`` (request_id, position, the model's features) that the model calls fraud, the
    ``reasons`` features that raise its score most, with what each adds to it."""
    scored = models.score(b.model, rows.select("request_id", "position", *[F.col(f).cast("double").alias(f) for f in b.features]))
    alerts = scored.where(F.col("p") >= b.threshold).withColumnRenamed("p", "_score")
    alerts = materialize(alerts)
    names = [f for f in b.features if f in typical]
    variants = alerts.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in names])))
    # The feature's own value is kept aside before it is replaced.
    own = F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in names])
    usual = F.coalesce(*[F.when(F.col("feature") == f, F.lit(typical[f])) for f in names])
    variants = variants.withColumns({"_value": own, "_typical": usual}).withColumns(
        {f: F.when(F.col("feature") == f, F.col("_typical")).otherwise(F.col(f)) for f in names})
    changed = models.score(b.model, variants)
    # The least change comes first, so that equal ones follow by name.
    reason = F.struct((F.col("p") - F.col("_score")).alias("change"), "feature", F.col("_value").alias("value"), F.col("_typical").alias("typical"))
    # An alert has one row for each feature here.
    top = changed.groupBy("request_id", "position").agg(
        F.first("_score").alias("_score"), F.slice(F.sort_array(F.collect_list(reason)), 1, reasons).alias("top"))
    return top.select("request_id", "position", "_score", F.posexplode("top").alias("_no", "r")).select(
        "request_id", "position", (F.col("_no") + 1).alias("reason_no"), shown_probability(F.col("_score")).alias("fraud_probability"),
        risk_band(F.col("_score")).alias("risk_level"), "r.feature", "r.value", "r.typical", (F.lit(0.0) - F.col("r.change")).alias("contribution"))


def explain_alerts(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Every logged request that the deployed model calls fraud, with its three strongest reasons."""
    b = deployed_bundle(spark, data_dir, bundle_dir)
    legit = split_dataset(spark, data_dir).where("split != 'test' AND isFraud = 0")
    records = rq.request_records(tables.score_requests(spark, data_dir))
    return alert_reasons(request_features(rq.routed_records(records), b), b, typical_values(legit, b.features))
