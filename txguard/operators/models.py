"""The four model families as MLlib pipelines that output a fraud probability ``p``.

- ``logistic_regression``: features standardised with the training rows'
  means and population deviations (inside the pipeline), then L2 logistic
  regression with ``regParam = 1 / (C * n)``, the per-row form of an L2
  penalty of strength 1/C on the summed log loss; optional class weights
  n / (2 * n_class).
- ``decision_tree``: one regression tree on the 0/1 label, so a leaf's score
  is its fraud share and sibling leaves keep different scores (the
  classifier merges leaves that predict the same class). A fraction of
  features per split uses a one-tree forest without bootstrap; the entropy
  criterion uses the classifier, which has it.
- ``random_forest``: bagged regression trees on the label; ``p`` is the mean
  of the trees' leaf fraud shares.
- ``boosted_trees``: gradient-boosted trees on log loss (``GBTClassifier``).

Missing feature values are filled with 0 after scaling. Settings a family
cannot honour are refused with an error rather than ignored.
"""

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, GBTClassificationModel, GBTClassifier
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.schema import DEFAULT_SEED

MAX_BINS = 256

SUPPORTED = {
    "logistic_regression": {"C", "class_weight", "max_iter"},
    "decision_tree": {"max_depth", "min_samples_leaf", "min_samples_split", "criterion", "max_features"},
    "random_forest": {"n_estimators", "max_depth", "min_samples_leaf", "max_features"},
    "boosted_trees": {"n_estimators", "max_depth", "learning_rate", "subsample", "colsample_bytree"},
}

DEFAULTS = {
    "logistic_regression": {"C": 1.0, "class_weight": None, "max_iter": 4000},
    "decision_tree": {"max_depth": 5, "min_samples_leaf": 20},
    "random_forest": {"n_estimators": 100, "max_depth": 6, "min_samples_leaf": 25, "max_features": "sqrt"},
    "boosted_trees": {"n_estimators": 60, "max_depth": 2, "learning_rate": 0.08, "subsample": 0.7},
}


@dataclass(frozen=True)
class Setting:
    family: str
    params: dict = field(default_factory=dict)

    def merged(self) -> dict:
        return {**DEFAULTS[self.family], **self.params}


def check_setting(s: Setting) -> None:
    if s.family not in SUPPORTED:
        raise ValueError(f"unknown model family {s.family!r}")
    unknown = set(s.params) - SUPPORTED[s.family]
    if unknown:
        raise ValueError(f"{s.family} cannot honour parameters {sorted(unknown)}")
    p = s.merged()
    if s.family == "decision_tree" and p.get("min_samples_split", 2) > 2 * p.get("min_samples_leaf", 1):
        raise ValueError("min_samples_split above twice min_samples_leaf has no MLlib counterpart")


def _subset(v) -> str:
    if v is None:
        return "all"
    if isinstance(v, str):
        return v
    return str(float(v))


def _prep_statement(features: list[str], stats: dict | None) -> str:
    cols = []
    for c in features:
        if stats is not None:
            mean, scale = stats[c]
            cols.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({scale!r}), 0.0) AS `_f_{c}`")
        else:
            cols.append(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `_f_{c}`")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def _scaling_stats(train: DataFrame, features: list[str]) -> dict:
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{len(aggs)}"), F.stddev_pop(x).alias(f"m{len(aggs) + 1}")]
    row = train.agg(*aggs).first()
    out = {}
    for i, c in enumerate(features):
        mean, sd = row[2 * i], row[2 * i + 1]
        out[c] = (0.0 if mean is None else float(mean), 1.0 if not sd else float(sd))
    return out


def estimator_for(s: Setting, seed: int = DEFAULT_SEED):
    p = s.merged()
    common = {"featuresCol": "features", "labelCol": "_label"}
    if s.family == "logistic_regression":
        return LogisticRegression(maxIter=int(p["max_iter"]), elasticNetParam=0.0, standardization=False,
                                  fitIntercept=True, tol=1e-8, **common)
    if s.family == "decision_tree":
        leaf, depth = int(p["min_samples_leaf"]), int(p["max_depth"])
        if p.get("criterion", "gini") == "entropy":
            return DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=leaf, impurity="entropy",
                                          maxBins=MAX_BINS, seed=seed, **common)
        if p.get("max_features") not in (None, 1.0, "all"):
            return RandomForestRegressor(numTrees=1, bootstrap=False, maxDepth=depth, minInstancesPerNode=leaf,
                                         featureSubsetStrategy=_subset(p["max_features"]), maxBins=MAX_BINS,
                                         seed=seed, **common)
        return DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=leaf, maxBins=MAX_BINS, seed=seed, **common)
    if s.family == "random_forest":
        return RandomForestRegressor(numTrees=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                                     minInstancesPerNode=int(p["min_samples_leaf"]),
                                     featureSubsetStrategy=_subset(p.get("max_features", "sqrt")),
                                     maxBins=MAX_BINS, seed=seed, **common)
    return GBTClassifier(maxIter=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                         stepSize=float(p["learning_rate"]), subsamplingRate=float(p.get("subsample", 1.0)),
                         featureSubsetStrategy=_subset(p.get("colsample_bytree")), maxBins=MAX_BINS,
                         lossType="logistic", seed=seed, **common)


def fit_model(train: DataFrame, s: Setting, features: list[str], seed: int = DEFAULT_SEED,
              label: str = "isFraud") -> PipelineModel:
    """Fits the family's pipeline on ``train``; the model scores with ``score``."""
    check_setting(s)
    p = s.merged()
    stats = _scaling_stats(train, features) if s.family == "logistic_regression" else None
    est = estimator_for(s, seed)
    data = train.withColumn("_label", F.col(label).cast("double"))
    if s.family == "logistic_regression":
        n = data.count()
        est = est.setRegParam(1.0 / (float(p["C"]) * max(n, 1)))
        if p.get("class_weight") == "balanced":
            counts = {r[0]: r[1] for r in data.groupBy("_label").count().collect()}
            weight = F.lit(0.0)
            for k, v in counts.items():
                weight = F.when(F.col("_label") == k, F.lit(n / (2.0 * v))).otherwise(weight)
            data = data.withColumn("_weight", weight)
            est = est.setWeightCol("_weight")
    stages = [SQLTransformer(statement=_prep_statement(features, stats)),
              VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="features"), est]
    return Pipeline(stages=stages).fit(data)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``p``, the fraud probability, and drops the model's work columns."""
    out = model.transform(df)
    last = model.stages[-1]
    if isinstance(last, (LogisticRegressionModel, GBTClassificationModel, DecisionTreeClassificationModel)):
        p = vector_to_array(F.col("probability"))[1]
    else:
        p = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    work = [c for c in out.columns if c.startswith("_f_")] + [
        c for c in ("features", "rawPrediction", "probability", "prediction") if c in out.columns]
    return out.withColumn("p", p.cast("double")).drop(*work)
