"""Profiles of the clean transaction table: sizes, rates and distributions.

Every profile is one or two aggregates. Grouped aggregates run partially on
each task before the shuffle, so a dominant key (one merchant, one type)
costs one row per task, not one task for all its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.operators.features import class_label
from txguard.operators.quantiles import exact_quantiles, value_counts
from txguard.schema import CLEAN_COLUMNS, DOUBLE_COLUMNS, LARGE_AMOUNT
from txguard.sources.workspace import materialize

# Columns of the correlation matrix, in report order.
CORRELATION_COLUMNS = [
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "balance_change_orig", "balance_change_dest", "isFraud",
]

CONSISTENCY_TOLERANCE = 0.01


def rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def dataset_overview(clean: DataFrame) -> DataFrame:
    agg = clean.agg(F.count(F.lit(1)).alias("rows"),
                    F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("fraud_rows"))
    pct = F.coalesce(F.round(rate(F.col("fraud_rows") * 100, F.col("rows")), 4), F.lit(0.0))
    return agg.select("rows", F.lit(len(CLEAN_COLUMNS)).alias("columns"), "fraud_rows",
                      pct.alias("fraud_pct"))


def class_distribution(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("isFraud").agg(F.count(F.lit(1)).alias("rows"))
    # At most two rows (one per label): a global window is cheap here.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("isFraud", class_label().alias("class_label"), "rows",
                         rate(F.col("rows"), total).alias("share"))


def type_distribution(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct type: a handful of rows, ranked in one task.
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("type")))
    return counts.select("type", "rows", rank.alias("rank"))


def fraud_by_type(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("isFraud").cast("bigint").alias("fraud"))
    out = counts.withColumn("fraud_rate", rate(F.col("fraud"), F.col("rows")))
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_rate"), F.asc("type")))
    return out.select("type", "rows", "fraud", "fraud_rate", rank.alias("rank"))


def fraud_by_hour(clean: DataFrame) -> DataFrame:
    hour = F.pmod(F.col("step"), F.lit(24.0)).alias("hour_of_day")
    counts = clean.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("isFraud").cast("bigint").alias("fraud"))
    return counts.select("hour_of_day", "rows", "fraud",
                         rate(F.col("fraud"), F.col("rows")).alias("fraud_rate"))


def fraud_by_flag(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("isFlaggedFraud").isNotNull()).groupBy("isFlaggedFraud")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("isFraud").alias("fraud_rate")))


def large_amount_count(clean: DataFrame, limit: float = LARGE_AMOUNT) -> DataFrame:
    big = F.col("amount") > F.lit(float(limit))
    return clean.agg(F.count_if(big).alias("rows"),
                     F.count_if(big & (F.col("isFraud") == 1)).alias("fraud"))


def balance_consistency(features: DataFrame) -> DataFrame:
    def share(c: str) -> Column:
        ok = (F.col(c) < CONSISTENCY_TOLERANCE).eqNullSafe(F.lit(True))
        return F.avg(F.when(ok, 1.0).otherwise(0.0))
    return features.groupBy("isFraud").agg(
        F.count(F.lit(1)).alias("rows"),
        share("abs_orig_balance_error").alias("orig_consistent"),
        share("abs_dest_balance_error").alias("dest_consistent"))


def diagnose_transactions(features: DataFrame, limit: float = LARGE_AMOUNT) -> DataFrame:
    """Data-health checks in long form: (measure, grp, value)."""
    cons = balance_consistency(features).select(
        F.col("isFraud").cast("string").alias("grp"), "orig_consistent", "dest_consistent")
    cons_long = cons.selectExpr(
        "stack(2, 'orig_consistent', grp, orig_consistent, 'dest_consistent', grp, dest_consistent)"
        " as (measure, grp, value)")
    by_type = features.groupBy("type").agg(F.avg("isFraud").alias("value")).select(
        F.lit("fraud_rate").alias("measure"), F.col("type").alias("grp"), "value")
    by_flag = fraud_by_flag(features).select(
        F.lit("flag_fraud_rate").alias("measure"),
        F.col("isFlaggedFraud").cast("string").alias("grp"), F.col("fraud_rate").alias("value"))
    large = features.agg(F.count_if(F.col("amount") > F.lit(float(limit))).cast("double").alias("value")).select(
        F.lit("large_amount_count").alias("measure"), F.lit("all").alias("grp"), "value")
    return cons_long.unionByName(by_type).unionByName(by_flag).unionByName(large)


def numeric_summary(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per money/step column.

    Rows are counted once for each column and value; all figures come from these counts. A
    quartile between two rows is interpolated.
    """
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("value")) for c in DOUBLE_COLUMNS])).alias("s")).select("s.*")
    counts = materialize(value_counts(long, ["col"], "value"))
    x, n = F.col("value"), F.col("n")
    base = counts.groupBy("col").agg(F.sum("n").alias("count"), (F.sum(x * n) / F.sum(n)).alias("mean"),
                                     F.min(x).alias("min"), F.max(x).alias("max"))
    # One row per column on the small side of each join.
    apart = counts.join(F.broadcast(base.select("col", "mean")), "col")
    spread = apart.groupBy("col").agg(F.sqrt(F.try_divide(
        F.sum(n * (x - F.col("mean")) ** 2), F.sum(n) - F.lit(1))).alias("stddev"))
    names = counts.sparkSession.createDataFrame([(c,) for c in DOUBLE_COLUMNS], "col string")
    out = names
    for figures in (base, spread, exact_quantiles(counts, ["col"], "value", [0.25, 0.5, 0.75])):
        out = out.join(F.broadcast(figures), "col", "left")
    return out.select(
        "col", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *[F.bround(c, 2).alias(name) for name, c in (
            ("mean", F.col("mean")), ("stddev", F.col("stddev")), ("min", F.col("min")), ("q25", F.col("q")[0]),
            ("q50", F.col("q")[1]), ("q75", F.col("q")[2]), ("max", F.col("max")))])


def numeric_summary_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``numeric_summary``, unrounded and in one pass, with quartiles whose rank is off by count / accuracy at most."""
    aggs = []
    for c in DOUBLE_COLUMNS:
        x = F.col(c)
        aggs.append(F.struct(
            F.lit(c).alias("col"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"), F.max(x).alias("max")).alias(c))
    rows = clean.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in DOUBLE_COLUMNS])).alias("s")).select("s.*")
    return rows.select("col", "count", *[c.cast("double").alias(name) for name, c in (
        ("mean", F.col("mean")), ("stddev", F.col("stddev")), ("min", F.col("min")), ("q25", F.col("q")[0]),
        ("q50", F.col("q")[1]), ("q75", F.col("q")[2]), ("max", F.col("max")))])


def correlation_matrix(features: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present.

    One aggregate computes the co-moments of each unordered pair; r is NULL
    when fewer than two rows remain or a side is constant on them.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_count(y, x).alias(f"n{i}")]
    moments = features.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        sxy, sxx, syy, n = (F.col(f"{k}{i}") for k in ("sxy", "sxx", "syy", "n"))
        valid = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
        if a == b:
            r = F.when(valid, F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return moments.select(F.explode(F.array(*structs)).alias("s")).select("s.col_a", "s.col_b", "s.r")


def target_correlation(matrix: DataFrame, target: str = "isFraud") -> DataFrame:
    rows = matrix.where((F.col("col_b") == target) & (F.col("col_a") != target)).select(
        F.col("col_a").alias("col"), "r")
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), F.asc("col")))
    return rows.select("col", "r", rank.alias("rank"))


def amount_box_stats(clean: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of amount per class."""
    labelled = materialize(value_counts(clean.select(class_label().alias("class_label"), "amount"), ["class_label"], "amount"))
    quart = exact_quantiles(labelled, ["class_label"], "amount", [0.25, 0.5, 0.75])
    quart = quart.select("class_label", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - F.lit(1.5) * F.col("iqr"),
        "_hi": F.col("q3") + F.lit(1.5) * F.col("iqr")})
    # One row per class label (at most two): a broadcast bounded by the labels.
    fences = labelled.join(F.broadcast(quart.select("class_label", "_lo", "_hi")), "class_label")
    a = F.col("amount")
    whisk = fences.groupBy("class_label").agg(
        F.min(F.when(a >= F.col("_lo"), a)).alias("lower_whisker"),
        F.max(F.when(a <= F.col("_hi"), a)).alias("upper_whisker"),
        # Amounts outside the fences are exactly those outside the whiskers.
        F.coalesce(F.sum(F.when((a < F.col("_lo")) | (a > F.col("_hi")), F.col("n"))), F.lit(0)).alias("outliers"))
    return quart.drop("_lo", "_hi").join(whisk, "class_label").select(
        "class_label", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def distinct_accounts_approx(clean: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Estimated distinct senders and receivers per role.

    A HyperLogLog++ sketch (relative error ``rsd``) sizes each role. Roles
    whose estimate is small are then counted exactly over their own rows, so
    small registries are exact while large ones cost one bounded sketch.
    """
    names = clean.select(F.explode(F.array(
        F.struct(F.lit("orig").alias("role"), F.col("nameOrig").alias("name")),
        F.struct(F.lit("dest").alias("role"), F.col("nameDest").alias("name")))).alias("e")).select("e.*")
    est = names.groupBy("role").agg(F.approx_count_distinct("name", rsd).alias("approx"))
    small = est.where(F.col("approx") < exact_below).select("role")
    # ``small`` holds at most the two roles.
    exact = (names.join(F.broadcast(small), "role", "left_semi")
             .groupBy("role").agg(F.count_distinct("name").alias("exact")))
    roles = names.sparkSession.createDataFrame([("orig",), ("dest",)], "role string")
    out = F.broadcast(roles).join(est, "role", "left").join(exact, "role", "left")
    return out.select("role", F.coalesce("exact", "approx", F.lit(0)).cast("bigint").alias("estimate"))
