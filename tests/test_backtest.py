import pytest
from pyspark.sql import functions as F

from txguard.operators import backtest, cleaning, registry
from txguard.schema import MODEL_FAMILIES
from txguard.sources import tables
from txguard.sources.workspace import materialize


def test_accounts_are_known_from_earlier_legitimate_rows_only(spark):
    rows = spark.createDataFrame(
        [(1, 5.0, 0, "A", "M"), (2, 5.0, 0, "A", "N"), (3, 6.0, 1, "B", "M"), (4, 7.0, 0, "B", None), (5, 9.0, 0, "B", "A"), (6, 9.0, 0, None, "M"),
         (7, 20.0, 0, "C", "A")], "row_key long, step double, isFraud int, nameOrig string, nameDest string")
    got = backtest.with_past_flags(rows, rows.where("step < 10")).collect()
    flags = {r["row_key"]: (r["orig_in_global_legit"], r["dest_in_global_legit"]) for r in got}
    assert flags == {1: (0, 0), 2: (0, 0), 3: (0, 1), 4: (0, 0), 5: (1, 0), 6: (0, 1), 7: (0, 1)}


def test_the_cut_is_the_first_step_with_enough_rows(spark):
    steps = lambda values: spark.createDataFrame([(float(v),) for v in values], "step double")
    assert backtest.cut_step(steps([1, 2, 3, 4, 5, 5, 6, 7, 8, 9])) == 7
    assert backtest.cut_step(steps([3, 3, 3])) == 3 and backtest.cut_step(steps([])) is None


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return materialize(cleaning.clean_strict(tables.txn_rows(spark, sf001)))


def test_labels_of_later_rows_change_no_score(spark, clean):
    cut = backtest.cut_step(clean)
    later = F.col("step") > cut
    flipped = clean.withColumn("isFraud", F.when(later, 1 - F.col("isFraud")).otherwise(F.col("isFraud")))
    one, other = ({r["model"]: r for r in backtest.temporal_backtest(rows).collect()} for rows in (clean, flipped))
    assert set(one) == set(MODEL_FAMILIES)
    for family, r in one.items():
        o = other[family]
        assert r["threshold"] == o["threshold"] and r["cut_step"] == cut and r["test_rows"] == clean.where(later).count()
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (o["fp"], o["tp"], o["tn"], o["fn"])
        assert r["test_fraud"] == clean.where(later & (F.col("isFraud") == 1)).count()
        assert r["roc_auc"] == pytest.approx(1 - o["roc_auc"])


def test_no_result_without_fraud_in_the_training_period(spark, clean):
    assert backtest.temporal_backtest(clean.where("isFraud = 0")).count() == 0
    assert backtest.temporal_backtest(clean.limit(0)).count() == 0


def test_rows_of_a_hot_account_are_spread(spark):
    """One merchant receives most rows; with broadcast off, its partition is split for the join."""
    rows = spark.range(200_000).select(F.col("id").alias("row_key"), F.when(F.col("id") % 10 < 8, "M1").otherwise(
        F.concat(F.lit("C"), "id")).alias("nameDest"), F.lit("x" * 50).alias("note"))
    names = registry.role_names(rows.select(F.lit("dest").alias("role"), F.col("nameDest").alias("name")), "dest")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = registry.flag_membership(rows, "nameDest", names, "known")
        assert flagged.where("known = 1").select("row_key", "note").toPandas().shape[0] == 200_000
        out = flagged.select("row_key", "note", "known")
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
