"""Sizes and repeatability of the seeded samplers, splits and folds."""

from pyspark.sql import functions as F

from txguard.operators import sampling
from txguard.operators.ranking import exact_rank
from txguard.functions.hashing import seeded_hash


def labelled(spark, n1, n0, parts=3):
    rows = [(i, 1) for i in range(n1)] + [(1000 + i, 0) for i in range(n0)]
    return spark.createDataFrame(rows, "row_key long, isFraud int").repartition(parts)


def test_exact_rank_matches_single_window(spark):
    df = labelled(spark, 40, 300)
    ranked = exact_rank(df, ["isFraud"], seeded_hash(7, "t", "row_key"), "row_key", "r", bucket_bits=4)
    got = {r.row_key: r.r for r in ranked.collect()}
    pdf = df.withColumn("h", seeded_hash(7, "t", "row_key")).toPandas()
    pdf = pdf.sort_values(["isFraud", "h", "row_key"])
    pdf["r"] = pdf.groupby("isFraud").cumcount() + 1
    assert got == dict(zip(pdf.row_key, pdf.r))


def test_balance_classes_sizes_and_repeatable(spark):
    df = labelled(spark, 25, 500)
    a = sampling.balance_classes(df, 2.0, seed=42)
    b = sampling.balance_classes(df.repartition(7), 2.0, seed=42)
    counts = {r.isFraud: r["count"] for r in a.groupBy("isFraud").count().collect()}
    assert counts == {1: 25, 0: 50}
    assert sorted(r.row_key for r in a.collect()) == sorted(r.row_key for r in b.collect())
    c = sampling.balance_classes(df, 2.0, seed=7)
    assert sorted(r.row_key for r in a.collect()) != sorted(r.row_key for r in c.collect())


def test_balance_classes_short_majority(spark):
    df = labelled(spark, 30, 10)
    out = sampling.balance_classes(df, 1.0)
    assert out.where("isFraud = 0").count() == 10 and out.where("isFraud = 1").count() == 30


def test_sample_and_shuffle(spark):
    df = labelled(spark, 10, 90)
    s = sampling.sample_rows(df, 37)
    assert s.count() == 37 and s.distinct().count() == 37
    assert sampling.sample_rows(df, 500).count() == 100
    pos = sorted(r.position for r in sampling.shuffle_rows(df).collect())
    assert pos == list(range(1, 101))


def test_undersample_ratio(spark):
    df = labelled(spark, 7, 200)
    out = sampling.random_undersample(df)
    assert out.where("isFraud = 1").count() == 7
    assert out.where("isFraud = 0").count() == 35


def test_split_sizes_rule():
    sizes = sampling.split_sizes({1: 1984, 0: 1984})
    assert sizes["test"] == {1: 397, 0: 397}
    total_train = sum(sizes["validation"].values()) + sum(sizes["fit"].values())
    assert total_train == 3174


def test_split_tie_goes_to_fraud():
    # 5 rows per class, test takes ceil(0.2 * 10) = 2 -> one each; odd totals favour label 1
    assert sampling.largest_remainder(3, {1: 5, 0: 5}, [1, 0]) == {1: 2, 0: 1}


def test_stratified_split_disjoint_complete(spark):
    df = labelled(spark, 33, 71)
    out = sampling.stratified_split(df)
    got = {(r.split, r.isFraud): r["count"] for r in out.groupBy("split", "isFraud").count().collect()}
    sizes = sampling.split_sizes({1: 33, 0: 71})
    for split, per in sizes.items():
        for c, k in per.items():
            assert got.get((split, c), 0) == k
    assert out.select("row_key").distinct().count() == 104
    again = sampling.stratified_split(df.repartition(5))
    assert sorted(map(tuple, out.select("row_key", "split").collect())) == \
        sorted(map(tuple, again.select("row_key", "split").collect()))


def test_folds_balanced(spark):
    df = labelled(spark, 10, 20)
    out = sampling.stratified_folds(df)
    sizes = {(r.isFraud, r.fold): r["count"] for r in out.groupBy("isFraud", "fold").count().collect()}
    assert [sizes[(1, f)] for f in range(3)] == [4, 3, 3]
    assert [sizes[(0, f)] for f in range(3)] == [7, 7, 6]


def test_proportional_quotas_edge_cases():
    # Two equal parts: target 5 gives 2 + 2 (left short); target 7 gives 4 + 4.
    assert sampling.proportional_quotas(5, {"a": 10, "b": 10}) == {"a": 2, "b": 2}
    assert sampling.proportional_quotas(7, {"a": 10, "b": 10}) == {"a": 4, "b": 4}


def test_balance_across_parts_trims_excess(spark):
    rows = [(i, "a", 0) for i in range(10)] + [(100 + i, "b", 0) for i in range(10)] + \
        [(1000 + i, "a", 1) for i in range(7)]
    kept = spark.createDataFrame(rows, "row_key long, source_file string, isFraud int")
    chosen, summary = sampling.balance_across_parts(kept, ["a", "b"], 1.0)
    assert chosen.count() == 7
    s = {r.source_file: (r.quota, r.selected) for r in summary.collect()}
    assert s["a"][0] == 4 and s["b"][0] == 4 and s["a"][1] + s["b"][1] == 7
    assert all(sel <= q for q, sel in s.values())


def test_training_rows_lie_in_the_same_order_wherever_they_come_from(spark):
    rows = spark.range(40_000).select(F.col("id").alias("row_key"), (F.col("id") % 2).cast("int").alias("isFraud"))
    place = lambda df: sampling.laid_out(df).select("row_key", F.monotonically_increasing_id().alias("place"))
    one, other = place(rows), place(rows.orderBy(F.desc("row_key")).repartition(7))
    assert one.exceptAll(other).count() == 0 and one.count() == 40_000
    assert 1 < one.rdd.getNumPartitions() < 8


def test_sixteen_times_the_training_rows_lie_in_four_times_the_parts(spark):
    parts = [sampling.laid_out(spark.range(n).withColumnRenamed("id", "row_key")).rdd.getNumPartitions() for n in (60_000, 960_000)]
    assert parts == [2, 8]


def test_rows_far_behind_the_quota_are_not_shuffled_for_ranking(spark):
    rows = spark.range(50_000).select(F.col("id").alias("row_key"), F.lit(0).alias("isFraud"))
    taken = sampling.take_per_stratum(rows, "isFraud", {0: 50}, 42, "balance")
    plan = taken._jdf.queryExecution().optimizedPlan().toString()
    assert taken.count() == 50 and "_last" in plan
    first = rows.orderBy(seeded_hash(42, "balance", "row_key"), "row_key").limit(50)
    assert taken.select("row_key").exceptAll(first.select("row_key")).count() == 0
