"""What an account did before: features from the past of sender and receiver.

Transactions are first summed up by account and hour, and history is read from these sums.
An account has at most one of them for each hour of the month, so a merchant that takes part
in a tenth of all transactions needs no large window, and its rows are joined hour by hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.operators import models, sampling, tuning
from txguard.operators.features import with_base_features
from txguard.schema import BASE_FEATURES, DEFAULT_SEED, MODEL_FAMILIES

HISTORY_FEATURES = ["orig_txns", "orig_hours_since", "orig_txns_24h", "orig_amount_24h", "dest_txns", "dest_senders", "pair_txns"]
RECENT_HOURS = 24


def _earlier(*names: str):
    return Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)


def account_history(clean: DataFrame) -> DataFrame:
    """row_key, isFraud and ``HISTORY_FEATURES`` of each row of ``clean``.

    Only rows with a smaller step count. An account without a name has no history: its counts
    and sums are 0. ``orig_hours_since`` is NULL for a sender's first hour.
    """
    rows = clean.select("row_key", "isFraud", "step", "amount", "nameOrig", "nameDest")
    hours = rows.groupBy("nameOrig", "nameDest", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    pair = _earlier("nameOrig", "nameDest")
    pairs = hours.where("nameOrig IS NOT NULL AND nameDest IS NOT NULL").select(
        "nameOrig", "nameDest", "step", "n", F.sum("n").over(pair).alias("pair_txns"))

    recent = Window.partitionBy("nameOrig").orderBy("step").rangeBetween(-RECENT_HOURS, 0)
    past_day = F.filter(F.collect_list(F.struct("step", "n", "amount")).over(recent), lambda h: h["step"] < F.col("step"))
    senders = hours.where("nameOrig IS NOT NULL").groupBy("nameOrig", "step").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "nameOrig", "step", F.sum("n").over(_earlier("nameOrig")).alias("orig_txns"),
        (F.col("step") - F.max("step").over(_earlier("nameOrig"))).alias("orig_hours_since"), past_day.alias("_day")).select(
        "nameOrig", "step", "orig_txns", "orig_hours_since",
        F.aggregate("_day", F.lit(0).cast("long"), lambda s, h: s + h["n"]).alias("orig_txns_24h"),
        F.aggregate("_day", F.lit(0.0), lambda s, h: s + h["amount"]).alias("orig_amount_24h"))

    # A sender is new to a receiver in the first hour of the pair.
    new_senders = pairs.where("pair_txns IS NULL").groupBy("nameDest", "step").agg(F.count(F.lit(1)).alias("new"))
    receivers = hours.where("nameDest IS NOT NULL").groupBy("nameDest", "step").agg(F.sum("n").alias("n")).join(
        new_senders, ["nameDest", "step"], "left").select(
        "nameDest", "step", F.sum("n").over(_earlier("nameDest")).alias("dest_txns"),
        F.sum("new").over(_earlier("nameDest")).alias("dest_senders"))

    joined = rows.join(senders, ["nameOrig", "step"], "left").join(receivers, ["nameDest", "step"], "left").join(
        pairs.drop("n"), ["nameOrig", "nameDest", "step"], "left")
    counts = [c for c in HISTORY_FEATURES if c != "orig_hours_since"]
    return joined.fillna(0, counts).select("row_key", "isFraud", *HISTORY_FEATURES)


def accuracy_with_history(clean: DataFrame, history: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each model family, its accuracy on balanced test rows without and with ``history``.

    Both models of a family learn from the same rows. A sender's first transaction counts as
    0 hours since the last. Without rows of both labels there is no result.
    """
    chosen = sampling.balance_classes(clean, 1.0, seed).select("row_key")
    rows = with_base_features(clean.join(chosen, "row_key")).join(history.drop("isFraud"), "row_key")
    split = sampling.laid_out(sampling.stratified_split(rows.select("row_key", "isFraud", *BASE_FEATURES, *HISTORY_FEATURES), seed))
    spark, schema = clean.sparkSession, "model string, test_rows long, accuracy_base double, accuracy_history double"
    train, test = split.where("split <> 'test'"), split.where("split = 'test'")
    if train.select("isFraud").distinct().count() < 2:
        return spark.createDataFrame([], schema)

    def accuracy(family: str, features: list[str]) -> tuple[int, float | None]:
        scored = models.score(models.fit_model(train, models.Setting(family), features, seed), test)
        right = (F.col("p") >= 0.5).cast("int") == F.col("isFraud")
        return tuple(scored.agg(F.count(F.lit(1)), F.avg(right.cast("double"))).first())

    sets = [BASE_FEATURES, BASE_FEATURES + HISTORY_FEATURES]
    got = tuning.run_all([lambda f=family, s=features: accuracy(f, s) for family in MODEL_FAMILIES for features in sets])
    return spark.createDataFrame(
        [(family, got[2 * i][0], got[2 * i][1], got[2 * i + 1][1]) for i, family in enumerate(MODEL_FAMILIES)], schema)
