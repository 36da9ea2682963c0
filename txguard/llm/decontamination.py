"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

An item counts as leaked into a document that contains at least ``containment``
of the item's distinct word shingles. Items are partitioned by size, and each is
stood for by its smallest shingle hashes: one more than an item of that partition
could miss in a document that contains it. A document that holds none of them is
surely clean; any hit is verified by counting the item's shingles exactly. Short
items in very long documents are found as surely as any.

Only the benchmark is held in memory, a bounded part at a time: each part takes
one more pass over the documents. Documents are never shuffled.

Words are runs of letters and digits, A-Z lower-cased. An item of fewer words
than a shingle is found only in a document of exactly these words. Items and
documents without words, or null, match nothing. Repeated rows give repeated
matches; repeated items with equal ids give one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from txguard.llm.shingles import PUNCTUATION, shingle_sets, shingles

WIDTH = 5
CONTAINMENT = 0.8
#: Characters of benchmark text held in memory at once.
PART_CHARS = 16_000_000
_SLOTS = 1 << 20


class _Items:
    """Items of one part: their shingles and an index from sketch hashes to items."""

    def __init__(self, texts: list[str | None], width: int, containment: float):
        self.width, self.containment = width, containment
        self.sets = list(shingle_sets(texts, width, PUNCTUATION))
        hashes, owners = [], []
        for i, own in enumerate(self.sets):
            largest = (1 << len(own).bit_length()) - 1  # of the size partition
            sketch = own[: math.floor((1 - containment) * largest + 1e-9) + 1]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), i))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        self.slots = np.zeros(_SLOTS, dtype=bool)
        self.slots[self.hashes & np.uint64(_SLOTS - 1)] = True

    def inside(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of each item found in each text."""
        for row, grams in enumerate(shingles(texts, self.width, PUNCTUATION)):
            near = grams[self.slots[grams & np.uint64(_SLOTS - 1)]]
            if not len(near):
                continue
            first = np.searchsorted(self.hashes, near)
            last = np.searchsorted(self.hashes, near, side="right")
            found = {i for a, b in zip(first.tolist(), last.tolist(), strict=True) for i in self.owners[a:b].tolist()}
            for i in sorted(found):
                shared = int(np.isin(self.sets[i], grams).sum())
                if shared >= self.containment * len(self.sets[i]) - 1e-9:
                    yield row, i, shared


def _parts(benchmark: DataFrame, width: int, containment: float) -> Iterator[tuple[_Items, pa.Array]]:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            yield _Items(own["text"].to_pylist(), width, containment), own["item_id"].combine_chunks()


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
               containment: float = CONTAINMENT) -> DataFrame:
    """A row for each item (item_id, text) found in a document (doc_id, text): doc_id, item_id,
    shared (the item's shingles that the document has), size (all of the item's) and containment."""
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("item_id", benchmark.schema["item_id"].dataType),
        StructField("shared", LongType()), StructField("size", LongType()), StructField("containment", DoubleType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for items, ids in _parts(benchmark, width, containment):
        def search(batches: Iterator[pa.RecordBatch], items=items, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := list(items.inside(batch["text"].to_pylist())):
                    rows, which, shared = (np.array(x) for x in zip(*found, strict=True))
                    size = np.array([len(items.sets[i]) for i in which])
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(rows)), ids.take(pa.array(which)), pa.array(shared),
                         pa.array(size), pa.array(shared / size)], names=schema.names)

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def drop_leaked(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` (text, any others) without the documents that hold an item."""
    for items, _ in _parts(benchmark, width, containment):
        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _, _ in items.inside(batch["text"].to_pylist())]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
