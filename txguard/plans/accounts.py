"""Jobs that follow accounts through time: where stolen money went, and how accounts behaved before."""

from pyspark.sql import DataFrame, SparkSession

from txguard.operators import cleaning, history, tracing
from txguard.sources import tables, workspace


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfers and cash-outs through which money from fraudulent transactions may have left."""
    return tracing.trace_funds(cleaning.clean_strict(tables.txn_rows(spark, data_dir)))


def account_history_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The past behaviour of each transaction's sender and receiver. What these features add to the
    accuracy of each model family is written to ``out_dir/accuracy``."""
    clean = workspace.materialize(cleaning.clean_strict(tables.txn_rows(spark, data_dir)))
    past = workspace.materialize(history.account_history(clean))
    out = out_dir or workspace.job_dir(spark, "account_history")
    history.accuracy_with_history(clean, past).coalesce(1).write.mode("overwrite").json(f"{out}/accuracy")
    return past
