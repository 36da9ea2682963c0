"""Scoring the request log as a stream, exactly once per request.

The log is read with the file stream source, in batches of a set size, so a log that
comes in many files takes no more batches than one in few. Each micro-batch drops copies of
a request id within itself and then every id already written by an earlier
batch (an anti-join against the sinks), so a redelivered request is skipped
however late it arrives, and no request is dropped for being late. Each batch
is parsed, routed and scored with a bundle loaded once when the job starts,
and its scored and rejected rows are written to two sinks under a folder named
by the batch id, replacing any earlier attempt of the same batch. With the
query's checkpoint this makes a restart resume without lost or repeated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from txguard.plans.scoring import SCORE_COLUMNS, score_records
from txguard.sources import bundle as bundles
from txguard.sources import requests as rq
from txguard.sources import workspace
from txguard.sources.exports import table_exists

REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("received_at", TimestampType()),
    StructField("channel", StringType()), StructField("body", StringType())])


SINKS = ("scored", "rejected")
#: Size of the request files that one batch reads, about.
BATCH_BYTES = 1 << 30


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The request files at ``source`` as a stream, ``BATCH_BYTES`` or else ``files_per_batch`` at a time."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(REQUEST_SCHEMA).option(*limit).parquet(source)


def ids_written_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    """Request ids in the output of batches before ``batch_id`` (every request
    leaves one row at position 0, scored or rejected); None before the first write."""
    parts = [spark.read.parquet(f"{out_dir}/{sink}").where((F.col("batch") < batch_id) & (F.col("position") == 0)).select("request_id")
             for sink in SINKS if table_exists(spark, f"{out_dir}/{sink}")]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_scoring_stream(spark: SparkSession, source: str, out_dir: str, b: bundles.Bundle,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Starts the streaming scorer over the request files at ``source``; returns the query."""
    stream = request_stream(spark, source, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        seen = ids_written_before(batch.sparkSession, out_dir, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, "request_id", "left_anti")
        records = rq.request_records(fresh)
        scored, rejected = score_records(records, b)
        scored.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/scored/batch={batch_id}")
        rejected.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [spark.read.parquet(f"{out_dir}/{sink}") for sink in SINKS
             if table_exists(spark, f"{out_dir}/{sink}")]
    if not parts:
        return spark.createDataFrame([], "request_id bigint, position int, transaction_type string, amount double, "
                                         "is_fraud int, fraud_probability double, risk_level string, "
                                         "model string, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SCORE_COLUMNS)


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         bundle_dir: str | None = None) -> DataFrame:
    """Runs the streaming scorer over the request log until it is caught up; returns its output."""
    from txguard.plans.training import deployed_bundle
    out = out_dir or workspace.job_dir(spark, "score_stream")
    b = deployed_bundle(spark, data_dir, bundle_dir)
    # A glob names the one table inside the shared data folder.
    query = start_scoring_stream(spark, f"{data_dir.rstrip('/')}/score_request[s].parquet", out, b)
    query.awaitTermination()
    return read_stream_output(spark, out)
