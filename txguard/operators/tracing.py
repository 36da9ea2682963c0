"""Following stolen money from account to account.

The search goes outwards one transfer at a time. What a step hands to the next one is not
a row for each pair of transactions but one row for each account: since when stolen money
may have been there, and which transfer brought it. An account that receives millions of
transfers is therefore no heavier than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.sources.workspace import materialize

TRACE_COLUMNS = ["row_key", "hops", "previous_row_key", "step", "type", "amount", "nameOrig", "nameDest"]


def _arrivals(reached: DataFrame) -> DataFrame:
    """_name, _first and _by: for each account that ``reached`` transfers pay into, the first hour of
    arrival, and for every such hour the smallest row_key that arrived in it."""
    hourly = reached.where("type = 'TRANSFER' AND nameDest IS NOT NULL").groupBy(
        F.col("nameDest").alias("_name"), "step").agg(F.min("row_key").alias("row_key"))
    # A month has 745 hours, which bounds the list of an account.
    return hourly.groupBy("_name").agg(F.min("step").alias("_first"), F.collect_list(F.struct("step", "row_key")).alias("_by"))


def trace_funds(clean: DataFrame) -> DataFrame:
    """Every row of ``clean`` that stolen money may have passed through.

    Fraud rows have 0 hops. A transfer is followed by the transfers and cash-outs that its
    receiver sends in the same hour or later; ``hops`` is the shortest way from a fraud row, and
    ``previous_row_key`` the smallest key one hop before. Accounts without a name link nothing.
    """
    rows = clean.select("row_key", "step", "type", "amount", "nameOrig", "nameDest", "isFraud")
    rows = materialize(rows.where("isFraud = 1 OR type IN ('TRANSFER', 'CASH_OUT')"))
    receivers = rows.where("type = 'TRANSFER'").select(F.col("nameDest").alias("_name")).distinct()
    onward = materialize(rows.where("isFraud = 0").join(receivers, F.col("nameOrig") == F.col("_name"), "left_semi"))
    reached = rows.where("isFraud = 1").withColumns(
        {"hops": F.lit(0), "previous_row_key": F.lit(None).cast("long")}).select(*TRACE_COLUMNS)
    found, since, hops = reached, None, 0
    while True:
        hops += 1
        arrivals = materialize(_arrivals(reached))
        if since is None:
            news = arrivals.withColumn("_since", F.lit(None).cast("double"))
            since = arrivals.select("_name", F.col("_first").alias("_since"))
        else:
            # Only an earlier arrival than all before can reach further rows.
            news = arrivals.join(since, "_name", "left").where("_since IS NULL OR _first < _since")
            since = materialize(since.unionByName(arrivals.select("_name", F.col("_first").alias("_since"))).groupBy("_name").agg(
                F.min("_since").alias("_since")))
        before = F.array_min(F.transform(F.filter("_by", lambda a: a["step"] <= F.col("step")), lambda a: a["row_key"]))
        reached = materialize(onward.join(news, F.col("nameOrig") == F.col("_name")).where(
            "step >= _first AND (_since IS NULL OR step < _since)").withColumns(
            {"hops": F.lit(hops), "previous_row_key": before}).select(*TRACE_COLUMNS))
        if reached.isEmpty():
            return found
        found = found.unionByName(reached)
