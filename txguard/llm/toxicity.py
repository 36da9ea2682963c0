"""Scores the toxicity of texts with gradient-boosted trees over dense features.

The features say how dense a text is in words of a lexicon of abuse, how close such
words stand to ones for "you", and how many capitals, signs and obfuscated words it
has. The lexicon is learned, so that it covers the languages of the labelled texts:
word beginnings of four, six and eight bytes that toxic texts hold far more often
than others. A few common insults are in it from the start. Lexicon, trees and the isotonic calibration of their scores are fitted
on separate parts of a bounded sample of labelled texts. Then every text is scored
whole, in parallel and without a shuffle.

Null and empty texts are scored like any others. Repeated rows get equal scores.
Without labels of both kinds in each part every score is 0.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.samples import bounded, held_out
from txguard.llm.text_features import FEATURES, Block, blocks, describe
from txguard.sources.workspace import materialize

#: Labelled texts that the model is fitted on at most, about.
SAMPLE = 20_000
#: Lexicon entries at most, the most telling first.
ENTRIES = 4000
#: Words for "you" and "your" in English, German, French and Spanish.
YOU = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
       "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
#: Common insults in these languages, part of every lexicon.
INSULTS = ["idiot", "idiots", "stupid", "moron", "morons", "scum", "loser", "losers", "trash", "pathetic", "worthless",
           "disgusting", "clown", "dumb", "fool", "imbecile", "jerk", "bastard",
           "idioten", "dumm", "trottel", "abschaum", "versager", "widerlich", "erbärmlich",
           "imbécile", "crétin", "ordure", "minable", "débile", "abruti", "salaud",
           "idiota", "estúpido", "imbécil", "basura", "patético", "asqueroso", "inútil"]
#: Weight of these in the lexicon.
INSULT_WEIGHT = 5.0
#: Words between "you" and a lexicon word that stand close to it, at most.
CLOSE = 5
_BEGINNINGS = (4, 6, 8)
_ABUSE = ["hits", "hit_density", "hit_weight", "heaviest", "hits_by_you", "you_density"]


def _heads(words: list[str]) -> np.ndarray:
    return np.unique(np.array([int.from_bytes(w.encode()[:8], "little") for w in words], dtype=np.uint64))


_YOU = _heads(YOU)

Lexicon = list[tuple[np.ndarray, np.ndarray]]


def _beginning(heads: np.ndarray, k: int) -> np.ndarray:
    return heads & np.uint64(2 ** (8 * k) - 1)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """For each length of beginnings, those of abusive words in order, and their weights: how much
    more of the toxic texts than of the others hold them (a logarithm). ``labelled`` has text, toxic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, done = batch["toxic"].to_numpy(zero_copy_only=False), 0
            for block in blocks(batch["text"].to_pylist()):
                heads = block.heads()
                text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
                for k in _BEGINNINGS:
                    own = np.unique(np.stack([_beginning(heads, k), text.astype(np.uint64)]), axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(own.shape[1], k)), pa.array(own[0].view(np.int64)),
                         pa.array(toxic[done + own[1].astype(np.int64)].astype(np.int64))], names=["k", "word", "toxic"])
                done += len(block.bounds) - 1

    totals = labelled.agg(F.count("toxic"), F.sum("toxic")).first()
    toxic = totals[1] or 0
    clean = totals[0] - toxic
    words = labelled.select("text", "toxic").mapInArrow(count, "k long, word long, toxic long")
    found = words.groupBy("k", "word").agg(F.sum("toxic").alias("t"), F.count("toxic").alias("n"))
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    telling = found.withColumn("weight", weight).where(
        (F.col("t") >= max(3, toxic // 300)) & (F.col("weight") > 2)).orderBy(F.desc("weight"), "k", "word").limit(ENTRIES).toArrow()
    lexicon = []
    for k in _BEGINNINGS:
        own = telling["k"].to_numpy() == k
        entries, weights = telling["word"].to_numpy()[own].view(np.uint64), telling["weight"].to_numpy()[own]
        if k == max(_BEGINNINGS):
            given = np.setdiff1d(_heads(INSULTS), entries)
            entries = np.concatenate([entries, given])
            weights = np.concatenate([weights, np.full(len(given), INSULT_WEIGHT)])
        order = np.argsort(entries)
        lexicon.append((entries[order], weights[order]))
    return lexicon


def _abuse(block: Block, lexicon: Lexicon) -> np.ndarray:
    """The lexicon features of each text."""
    heads = block.heads()
    weight = np.zeros(len(heads))
    for k, (entries, weights) in zip(_BEGINNINGS, lexicon, strict=True):
        if len(entries):
            own = _beginning(heads, k)
            at = np.minimum(np.searchsorted(entries, own), len(entries) - 1)
            weight = np.maximum(weight, np.where(entries[at] == own, weights[at], 0))
    hit = weight > 0
    you = _YOU[np.minimum(np.searchsorted(_YOU, heads), len(_YOU) - 1)] == heads
    near = np.convolve(you, np.ones(2 * CLOSE + 1), "same")[: len(you)] > 0 if len(you) > 2 * CLOSE else np.full(len(you), you.any())
    words = np.maximum(np.diff(block.bounds), 1)
    heaviest = np.array([weight[a:b].max(initial=0) for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)])
    hits = block.sums(hit)
    return np.column_stack([np.minimum(hits, 50), hits / words, block.sums(weight) / words, heaviest,
                            block.sums(hit & near) / words, block.sums(you) / words])


def _measured(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """``keep`` columns and the feature vector of each text."""
    names = FEATURES + _ABUSE

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch["text"].to_pylist()):
                values = np.hstack([describe(block), _abuse(block, lexicon)])
                own = [batch[c].slice(done, len(values)) for c in keep]
                done += len(values)
                yield pa.RecordBatch.from_arrays(own + [pa.array(c) for c in values.T], names=keep + names)

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    rows = docs.select("text", *keep).mapInArrow(measure, ", ".join(kinds + [f"{f} double" for f in names]))
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).select(*keep, "features")


def _raw(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' probability of a toxic text."""
    return model.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` (text and those) and ``score`` (0 to 1, higher: more likely toxic),
    learned from the rows of ``labelled`` (doc_id, text, toxic 0 or 1)."""
    share = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("part")), F.lit(10))
    lexicon = learn_lexicon(labelled.where(share < 4))
    rest = materialize(_measured(labelled.where(share >= 4).withColumn("part", share), lexicon, ["part", "toxic"]).coalesce(6))
    grown, kept = rest.where("part < 8"), rest.where("part >= 8")
    if min(part.select("toxic").distinct().count() for part in (grown, kept)) < 2:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(grown)
    scale = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(_raw(trees, kept))
    return scale.transform(_raw(trees, _measured(docs, lexicon, keep))).select(*keep, "score")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled documents: doc_id, text, toxic."""
    known = labels.where(~held_out(5, 0) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(bounded(known, SAMPLE, "toxic")), "doc_id")


def drop_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` (text, any others) without those that score ``threshold`` or more."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return score_toxicity(rows, labelled, ["row"]).where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labelled = labelled_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, labelled, ["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
