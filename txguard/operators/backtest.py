"""Testing the model families on time that came after their training.

The earliest four fifths of the transactions train the models; all later ones test them, at
the fraud rate they have. What a model may know of an account is what stood in the books
before the transaction: an account is known if it took part in a legitimate transaction of
the training period in an earlier hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.operators import evaluation, models, registry, sampling, thresholds, tuning
from txguard.operators.features import with_base_features
from txguard.schema import DEFAULT_SEED, FULL_FEATURES, MODEL_FAMILIES, REGISTRY_FLAGS
from txguard.sources.workspace import materialize

RESULT = ("model string, cut_step double, test_rows long, test_fraud long, threshold double, tp long, fp long, fn long, "
          "tn long, precision double, recall double, roc_auc double")


def cut_step(clean: DataFrame, tenths: int = 8) -> float | None:
    """The first step by which ``tenths`` tenths of the rows have happened; None without rows."""
    # One row for each hour of a month.
    hours = sorted(clean.groupBy("step").count().collect())
    whole, seen = sum(h["count"] for h in hours), 0
    for hour in hours:
        seen += hour["count"]
        if 10 * seen >= tenths * whole:
            return hour["step"]
    return None


def with_past_flags(rows: DataFrame, past: DataFrame) -> DataFrame:
    """``rows`` with a flag for each account: 1 if it stands in a legitimate row of ``past`` with a smaller step."""
    legit = past.where("isFraud = 0")
    for column, flag in zip(registry.ROLE_OF, REGISTRY_FLAGS, strict=True):
        first = registry.per_name(legit.select(F.col(column).alias("name"), "step"), F.min("step").alias("_first"))
        known = first.withColumnRenamed("name", "_name")
        rows = rows.join(known, F.col(column) == F.col("_name"), "left").withColumn(
            flag, F.coalesce((F.col("_first") < F.col("step")).cast("int"), F.lit(0))).drop("_name", "_first")
    return rows


def _best_settings(split: DataFrame, seed: int) -> list[tuple[str, dict, float]]:
    """For each family, the setting that ranks the validation rows best, and its threshold there."""
    fit, held = split.where("split = 'fit'"), split.where("split = 'validation'")
    rows = split.count()
    tried = [(family, i, params) for family in MODEL_FAMILIES for i, params in enumerate(tuning.fixed_candidates(family, rows))]
    fitted = tuning.run_all([
        lambda f=family, p=params: models.fit_model(fit, models.Setting(f, p), FULL_FEATURES, seed) for family, _, params in tried])
    scores = None
    for (family, i, _), model in zip(tried, fitted):
        part = models.score(model, held).select(
            F.lit(family).alias("model"), F.lit(i).alias("candidate"), F.lit("validation").alias("split"), "isFraud", "p")
        scores = part if scores is None else scores.unionByName(part)
    scores = materialize(scores)
    picked = thresholds.threshold_best_in_band(scores).join(evaluation.roc_auc(scores, ["model", "candidate"]), ["model", "candidate"])
    found = {(r["model"], r["candidate"]): r for r in picked.collect()}
    best = []
    for family in MODEL_FAMILIES:
        own = [(found[f, i], params) for f, i, params in tried if f == family and (f, i) in found]
        row, params = max(own, key=lambda o: (o[0]["roc_auc"] or 0.0, o[0]["accuracy"]))
        best.append((family, params, row["threshold"]))
    return best


def temporal_backtest(clean: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row for each model family with its counts and rates on the later rows of ``clean``.

    Settings and thresholds are chosen within the training period, so the labels of the later
    rows only measure. Without both labels in the training period there is no result.
    """
    spark = clean.sparkSession
    clean = materialize(clean)
    cut = cut_step(clean)
    past = clean.where(F.col("step") <= F.lit(cut))
    if cut is None or past.select("isFraud").distinct().count() < 2:
        return spark.createDataFrame([], RESULT)
    rows = with_base_features(with_past_flags(clean, past))
    balanced = sampling.balance_classes(past, 1.0, seed).select("row_key")
    train = sampling.laid_out(rows.join(balanced, "row_key").select("row_key", "isFraud", *FULL_FEATURES))
    test = materialize(rows.where(F.col("step") > cut).select("row_key", "isFraud", *FULL_FEATURES))
    best = _best_settings(sampling.laid_out(sampling.stratified_split(train, seed, test_share=0.0)), seed)
    refits = tuning.run_all([
        lambda f=family, p=params: models.fit_model(train, models.Setting(f, p), FULL_FEATURES, seed) for family, params, _ in best])
    scores = None
    for (family, _, threshold), model in zip(best, refits):
        part = models.score(model, test).select(F.lit(family).alias("model"), "isFraud", "p", F.lit(threshold).alias("threshold"))
        scores = part if scores is None else scores.unionByName(part)
    scores = materialize(scores)
    counts = evaluation.confusion_counts(scores, ["model"], F.col("threshold"))
    families = spark.createDataFrame([(f, float(cut), float(t)) for f, _, t in best], "model string, cut_step double, threshold double")
    # Four families on each side.
    out = families.join(F.broadcast(counts), "model", "left").join(F.broadcast(evaluation.roc_auc(scores, ["model"])), "model", "left")
    out = out.fillna(0, ["tp", "fp", "fn", "tn"])
    rates = evaluation.metric_columns(places=None)
    return out.select(
        "model", "cut_step", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_fraud"), "threshold", "tp", "fp", "fn", "tn",
        rates["precision"].alias("precision"), rates["recall"].alias("recall"), "roc_auc")
