"""A live count of requests, scores and alerts for each hour of arrival.

The request log is read as a stream. Request ids are kept in the stream's state, so that a
redelivered request counts once however late it comes; the state grows by one id for each
request, and a state store on disk suits long logs. Each batch is scored with a bundle that
was loaded once and adds a few rows of sums, one for each hour it touches, under its own
number. A batch that runs again after a stop replaces its sums, so nothing is lost or
counted twice. The monitor adds up the sums by hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.plans.scoring import score_records
from txguard.sources import bundle as bundles
from txguard.sources import requests as rq
from txguard.sources import workspace
from txguard.sources.exports import table_exists
from txguard.streaming.scoring import request_stream

_COUNTS = ["requests", "scored", "rejected", "alerts", "high", "medium", "low"]
_SUMS = "hour timestamp, " + ", ".join(f"{c} long" for c in _COUNTS) + ", alert_amount double, batch int"


def hourly_sums(requests: DataFrame, b: bundles.Bundle) -> DataFrame:
    """Counts of ``requests`` and of their scored and rejected rows for each UTC hour of arrival."""
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("received_at") / 3600) * 3600)
    # Stored first: the bodies are parsed and the stream's state is read once for each batch.
    records = workspace.stored(rq.request_records(requests))
    arrived = records.where("position = 0").select("request_id", hour.alias("hour"))
    scored, rejected = score_records(records, b)
    rows = scored.unionByName(rejected).join(arrived, "request_id")
    good, alert = F.col("reason").isNull(), F.col("is_fraud") == 1
    sums = rows.groupBy("hour").agg(
        F.count_if(good).alias("scored"), F.count_if(~good).alias("rejected"), F.count_if(good & alert).alias("alerts"),
        F.sum(F.when(good & alert, F.col("amount"))).alias("alert_amount"),
        *[F.count_if(good & (F.col("risk_level") == band)).alias(band.lower()) for band in ("High", "Medium", "Low")])
    return arrived.groupBy("hour").agg(F.count(F.lit(1)).alias("requests")).join(sums, "hour", "left")


def start_monitor(spark: SparkSession, source: str, out_dir: str, b: bundles.Bundle, files_per_batch: int | None = None,
                  available_now: bool = True):
    """Starts the monitor over the request files at ``source``; returns the streaming query."""
    stream = request_stream(spark, source, files_per_batch)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_sums(batch, b).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")

    writer = stream.dropDuplicates(["request_id"]).writeStream.foreachBatch(add_batch).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each hour with at least one request, up to the last finished batch."""
    sums = spark.createDataFrame([], _SUMS)
    if table_exists(spark, f"{out_dir}/sums"):
        sums = spark.read.schema(_SUMS).parquet(f"{out_dir}/sums")
    total = sums.groupBy("hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*_COUNTS, "alert_amount"]])
    return total.select("hour", "requests", "scored", "rejected", "alerts", F.col("alert_amount").cast("double").alias("alert_amount"),
                        "high", "medium", "low")


def monitor_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           bundle_dir: str | None = None) -> DataFrame:
    """Runs the monitor over the request log until it is caught up; returns its hours."""
    from txguard.plans.training import deployed_bundle
    out = out_dir or workspace.job_dir(spark, "monitor")
    b = deployed_bundle(spark, data_dir, bundle_dir)
    # A glob names the one table inside the shared data folder.
    start_monitor(spark, f"{data_dir.rstrip('/')}/score_request[s].parquet", out, b).awaitTermination()
    return read_monitor(spark, out)
