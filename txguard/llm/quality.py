"""Scores the quality of texts by positive-unlabelled learning.

Only good texts are labelled reliably; web text is a mix of good and bad. The
classifier therefore learns from trusted positives and unlabelled texts alone. It
minimises the non-negative unbiased risk: the loss on unlabelled texts as if they
were bad, less the share of it that good ones among them must cause, never under
zero. That share, the class prior, is estimated first: a scorer ranks both samples,
and the prior is the least ratio of unlabelled to positive texts above any cut.

The scorer is a small neural network over dense text features. It is fitted on the
driver from at most ``SAMPLE`` positives and as many unlabelled texts; every text is
then scored whole, in parallel and without a shuffle.

Null and empty texts are scored like any others, by their features. Repeated rows
get equal scores. Without a trusted positive or an unlabelled text every score is 0.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.samples import bounded, held_out
from txguard.llm.text_features import FEATURES, blocks, describe

#: Trusted positives, and unlabelled texts, that the model is fitted on at most, about.
SAMPLE = 15_000
#: Scores from here on mark good texts.
GOOD = 0.3
_HIDDEN, _STEPS, _BATCH = 24, 1200, 512

Scorer = Callable[[np.ndarray], np.ndarray]


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float, seed: int) -> Scorer:
    """A scorer of least non-negative risk, for rows of features."""
    draw = np.random.default_rng(seed)
    both = np.concatenate([good, mixed])
    low, high = np.percentile(both, [5, 95], axis=0)
    centre, spread = np.median(both, axis=0), np.maximum(high - low, 1e-3)
    scale = lambda x: np.clip((x - centre) / spread, -8, 8)
    good, mixed = scale(good), scale(mixed)
    weights = [draw.normal(0, 0.4, (both.shape[1], _HIDDEN)), np.zeros(_HIDDEN), draw.normal(0, 0.2, _HIDDEN), np.zeros(1)]
    moment, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def score(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ weights[0] + weights[1]) @ weights[2] + weights[3], -30, 30)))

    for step in range(1, _STEPS + 1):
        p, u = good[draw.integers(0, len(good), _BATCH)], mixed[draw.integers(0, len(mixed), _BATCH)]
        at_p, at_u = score(p), score(u)
        bad = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        # Slopes of the log loss by each row's logit; a negative risk of bad texts is undone instead.
        if bad >= 0:
            x, slope = np.concatenate([p, u]), np.concatenate([prior * (at_p - 1) - prior * at_p, at_u])
        else:
            x, slope = np.concatenate([p, u]), np.concatenate([prior * at_p, -at_u])
        hidden = np.tanh(x @ weights[0] + weights[1])
        slope = slope[:, None] / _BATCH
        back = slope * weights[2] * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), (hidden * slope).sum(0) + 1e-4 * weights[2], slope.sum(0)]
        for i, g in enumerate(slopes):
            moment[i] = 0.9 * moment[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            rate = 0.01 * (1 - step / (_STEPS + 1))
            weights[i] = weights[i] - rate * (moment[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return lambda x: score(scale(x))


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts among mixed ones, from scores that neither sample was fitted on."""
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    above_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    above_mixed = 1 - np.searchsorted(np.sort(mixed), cuts) / len(mixed)
    doubt = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    best = np.argmin((above_mixed + doubt) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def fit_scorer(good: np.ndarray, mixed: np.ndarray, seed: int = 0) -> Scorer:
    """A scorer for rows of features, from those of trusted and of unlabelled texts."""
    if not len(good) or not len(mixed):
        return lambda x: np.zeros(len(x))
    first = _fit(good[::2], mixed[::2], 0.5, seed)
    prior = class_prior(first(good[1::2]), first(mixed[1::2])) if min(len(good), len(mixed)) > 1 else 0.5
    return _fit(good, mixed, prior, seed)


def _features(docs: DataFrame) -> np.ndarray:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in describe(block).T], names=FEATURES)

    rows = docs.select("text").mapInArrow(measure, ", ".join(f"{f} double" for f in FEATURES)).toArrow()
    return np.column_stack([rows[f].to_numpy() for f in FEATURES]) if rows.num_rows else np.zeros((0, len(FEATURES)))


def score_quality(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better) of each row of ``docs`` (doc_id, text), learned from
    the texts of ``trusted`` and ``unlabelled``."""
    score = fit_scorer(_features(trusted), _features(unlabelled))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(describe(block)) for block in blocks(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the good ones among the labelled that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    known = ~held_out(5, 0)
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where(known & (F.col("quality") == 1)).select("doc_id").distinct()
    trusted = docs.join(F.broadcast(bounded(good, SAMPLE, "trusted")), "doc_id")
    scored = score_quality(docs, trusted, bounded(docs.where(known), SAMPLE, "unlabelled"))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
