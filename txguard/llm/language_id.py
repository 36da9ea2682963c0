"""Tells the language of texts by prediction by partial matching (PPM).

Each language has a context tree over bytes: how often each symbol followed the one,
two and three symbols before it. A symbol costs its code length in the longest
context that knows it, plus an escape for each longer context that doesn't (method
C). The language whose frozen tree codes the whole text shortest wins.

Symbols are all byte values, with A-Z lower-cased and white space as one, so letters
of every script count. The trees are counted in Spark from a bounded sample. Only
contexts that occur in it are held, as sorted keys with their costs in each language.

Null texts and texts without a letter get ``und`` and score 0, and so does every text
if no language is known. Of equal code lengths the language first in order wins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.samples import bounded, held_out

#: Labelled texts that the trees are counted from at most, about.
SAMPLE = 8000
SYMBOLS = 256
_BLOCK = 1 << 18
_SYMBOL = np.arange(SYMBOLS, dtype=np.int64)
_SYMBOL[0x09:0x0E] = 0x20

#: For contexts of no to three symbols: the grams seen (context and next symbol) and their costs, the
#: contexts seen and the costs of escaping from them; a column of costs for each language.
Trees = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of some texts, three line ends before each, and where each begins."""
    held, size = [], 0
    for i, text in enumerate(texts):
        held.append(b"\n\n\n" + (text or "").encode("utf-8", "surrogatepass").lower())
        size += len(held[-1])
        if size > _BLOCK or i == len(texts) - 1:
            yield np.frombuffer(b"".join(held), dtype=np.uint8), np.cumsum([0] + [len(h) for h in held])
            held, size = [], 0


def _grams(raw: np.ndarray) -> np.ndarray:
    """For each byte, the number of the four symbols that it ends."""
    s = _SYMBOL[raw]
    gram = s.copy()
    for back in (1, 2, 3):
        gram[back:] += s[:-back] << (8 * back)
    return gram


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, the sum of their rows of values, and where each key is among them."""
    order = np.argsort(keys, kind="stable")
    different, at = np.unique(keys, return_inverse=True)
    starts = np.searchsorted(keys[order], different)
    return different, np.add.reduceat(values[order], starts, axis=0), at


def _trees(grams: np.ndarray, counts: np.ndarray) -> Trees:
    """Costs in nats, from the counts of grams of four symbols in each language."""
    seen = [(grams, counts)]
    for order in (2, 1, 0):
        seen.insert(0, _sums(seen[0][0] & ((1 << 8 * (order + 1)) - 1), seen[0][1])[:2])
    trees: Trees = []
    shorter = np.full((1, counts.shape[1]), 1 / SYMBOLS)
    for order, (keys, n) in enumerate(seen):
        contexts, total, at = _sums(keys >> 8, n)
        kinds = _sums(keys >> 8, (n > 0).astype(np.int64))[1]
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        below = shorter[np.searchsorted(trees[-1][0], keys & ((1 << 8 * order) - 1))] if trees else shorter
        shorter = np.where(n > 0, n / np.maximum(total + kinds, 1)[at], escape[at] * below)
        trees.append((keys, -np.log(shorter).astype(np.float32), contexts, -np.log(escape).astype(np.float32)))
    return trees


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys are among sorted ones, and which of them are."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def code_lengths(trees: Trees, grams: np.ndarray) -> np.ndarray:
    """The cost, in nats, of the last symbol of each gram after the three before it, in each language."""
    costs = np.zeros((len(grams), trees[0][1].shape[1]), dtype=np.float32)
    left = np.arange(len(grams))
    for order in (3, 2, 1, 0):
        keys, lengths, contexts, escapes = trees[order]
        part = grams[left] & ((1 << 8 * (order + 1)) - 1)
        at, known = _find(keys, part)
        costs[left[known]] += lengths[at[known]]
        left, part = left[~known], part[~known]
        at, known = _find(contexts, part >> 8)
        costs[left[known]] += escapes[at[known]]
    costs[left] += np.float32(np.log(SYMBOLS))
    return costs


def learn_trees(sample: DataFrame) -> tuple[list[str], Trees]:
    """Languages and their context trees, from ``sample`` (text, lang)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                for raw, starts in _blocks(batch["text"].filter(pa.array(langs == lang)).to_pylist()):
                    grams = np.delete(_grams(raw), (starts[:-1, None] + np.arange(3)).ravel())
                    used, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n)], names=["lang", "gram", "n"])

    rows = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return [], []
    own = np.array(rows["lang"].to_pylist(), dtype=object)
    langs = sorted(set(own))
    grams, at = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(langs)), dtype=np.int64)
    for i, lang in enumerate(langs):
        counts[at[own == lang], i] = rows["n"].to_numpy()[own == lang]
    return langs, _trees(grams, counts)


def tell_language(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (how likely it is, of the known languages) of each row of
    ``docs`` (doc_id, text), learned from ``sample`` (text, lang)."""
    langs, trees = learn_trees(sample.where("lang IS NOT NULL AND text IS NOT NULL"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found: list[str] = []
            scores: list[float] = []
            for raw, starts in _blocks(texts):
                cost = np.zeros((len(raw), 1), dtype=np.float32)
                if langs:
                    grams, at = np.unique(_grams(raw), return_inverse=True)
                    cost = code_lengths(shared.value, grams)[at]
                cost[(starts[:-1, None] + np.arange(3)).ravel()] = 0
                total = np.add.reduceat(cost, starts[:-1], axis=0).astype(np.float64)
                chance = np.exp(total.min(1, keepdims=True) - total)
                for best, score in zip(total.argmin(1).tolist(), (1 / chance.sum(1)).tolist(), strict=True):
                    known = bool(langs) and any(c.isalpha() for c in texts[len(found)] or "")
                    found.append(langs[best] if known else "und")
                    scores.append(score if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tell, f"doc_id {kind}, lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    known = docs.where(~held_out(3, 1) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    return tell_language(docs, bounded(known, SAMPLE, "language")).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
