"""Classification metrics of scored rows, per model candidate and split.

Input is a table of scored rows ``(model, candidate, split, isFraud, p)``.
Everything is an aggregate grouped by the candidate keys: a confusion matrix
is four conditional counts, the ROC curve and exact AUC are running sums over
distinct scores (computed range by range, see ``ranking``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.functions.risk import predict_at, risk_band, shown_probability
from txguard.operators.ranking import running_sums_before, score_range

GROUP = ["model", "candidate", "split"]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def apply_threshold(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scores.select("row_key", "model", "candidate",
                         predict_at(F.col("p"), threshold).alias("is_fraud"))


def risk_level(scores: DataFrame) -> DataFrame:
    return scores.select("row_key", "model", "candidate",
                         shown_probability(F.col("p")).alias("fraud_probability"),
                         risk_band(F.col("p")).alias("risk_level"))


def confusion_counts(scores: DataFrame, groups: list[str], threshold) -> DataFrame:
    """tn, fp, fn, tp per group; ``threshold`` is a number or a column."""
    pred = F.col("p") >= (threshold if isinstance(threshold, Column) else F.lit(float(threshold)))
    y = F.col("isFraud")
    return scores.groupBy(*groups).agg(
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp"))


def confusion_matrix(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return confusion_counts(scores, GROUP, threshold)


def metric_columns(places: int | None = 4) -> dict[str, Column]:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    cols = {"accuracy": safe_ratio(tp + tn, tn + fp + fn + tp), "precision": precision,
            "recall": recall, "f1_score": f1}
    if places is not None:
        cols = {k: F.bround(v, places) for k, v in cols.items()}
    return cols


def binary_metrics(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    cm = confusion_matrix(scores, threshold)
    return cm.select(*GROUP, *[v.alias(k) for k, v in metric_columns().items()])


def classification_report(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per class precision, recall, F1 and support, with the three summary rows."""
    cm = confusion_matrix(scores, threshold)
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    n0, n1 = tn + fp, fn + tp
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    n = n0 + n1
    acc = safe_ratio(tp + tn, n)

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.cast("bigint").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f1_0, n0), entry("1", p1, r1, f1_1, n1),
        entry("accuracy", acc, acc, acc, n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        entry("weighted avg", safe_ratio(p0 * n0 + p1 * n1, n), safe_ratio(r0 * n0 + r1 * n1, n),
              safe_ratio(f1_0 * n0 + f1_1 * n1, n), n))
    return cm.select(*GROUP, F.explode(entries).alias("e")).select(*GROUP, "e.*")


def _score_counts(scores: DataFrame, groups: list[str]) -> DataFrame:
    return scores.groupBy(*groups, "p").agg(
        F.count_if(F.col("isFraud") == 1).alias("pos"), F.count_if(F.col("isFraud") == 0).alias("neg"))


def roc_auc(scores: DataFrame, groups: list[str] = GROUP, ranges: int = 4096) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2),
    divided by P * N; the "below" sums are range-split running sums.
    """
    counts = _score_counts(scores, groups)
    sums = running_sums_before(counts, groups, "p", ["neg"], score_range(F.col("p"), ranges))
    part = F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / F.lit(2.0))
    agg = sums.groupBy(*groups).agg(F.sum(part).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.try_divide(F.col("_u"), F.col("_p").cast("double") * F.col("_n").cast("double"))
    return agg.select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0), auc).alias("roc_auc"))


def roc_auc_binned(scores: DataFrame, groups: list[str] = GROUP, bins: int = 65536) -> DataFrame:
    """Area under the ROC curve from scores grouped into ``bins`` equal ranges.

    The state per group is bounded by ``bins`` whatever the table size; pairs
    that share a range count one half, so the error is at most half the share
    of fraud/legitimate pairs falling into a common range.
    """
    b = score_range(F.col("p"), bins).alias("_bin")
    counts = scores.groupBy(*groups, b).agg(
        F.count_if(F.col("isFraud") == 1).alias("pos"), F.count_if(F.col("isFraud") == 0).alias("neg"))
    before = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.withColumn("before_neg", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    part = F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / F.lit(2.0))
    agg = sums.groupBy(*groups).agg(F.sum(part).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.try_divide(F.col("_u"), F.col("_p").cast("double") * F.col("_n").cast("double"))
    return agg.select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0), auc).alias("roc_auc"))


def roc_curve(scores: DataFrame, groups: list[str] = GROUP, ranges: int = 4096) -> DataFrame:
    """False and true positive rates at each distinct score of each group."""
    counts = _score_counts(scores, groups)
    sums = running_sums_before(counts, groups, "p", ["neg", "pos"], score_range(F.col("p"), ranges))
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    joined = sums.join(totals, groups)
    fpr = F.try_divide((F.col("_N") - F.col("before_neg")).cast("double"), F.col("_N").cast("double"))
    tpr = F.try_divide((F.col("_P") - F.col("before_pos")).cast("double"), F.col("_P").cast("double"))
    return joined.select(*groups, F.col("p").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
