"""Removes every passage of ``LENGTH`` bytes or more that stands anywhere else in the documents too.

Each string of ``LENGTH`` bytes is named after the piece of it with the smallest hash, its
anchor. Equal strings have equal anchors, so only texts around anchors that occur more than
once have to be compared, and neighbouring strings mostly share one anchor. The texts around
an anchor are sorted by how they go on after it and by how they lead up to it. The mergesort
compares two of them by their prefix hashes: binary search finds how far they agree, and the
bytes are checked once. From its neighbours in both orders follows which strings of a text
occur in another one.

Texts around an anchor that are equal are compared as one. An anchor with more than ``MOST``
places is sorted in several blocks, each in one task; strings that occur once in their block
are then looked up in the others by their digests.

A null text counts as empty. Rows that repeat both id and text count as further documents,
as do rows with a null id. Other columns are left out. An empty table gives an empty one.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cmp_to_key
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.sources.workspace import stored

LENGTH = 200
MOST = 4096
#: Bytes of an anchor.
_PIECE = 32
#: Strings looked at together; a longer text is read in several parts.
_PART = 1 << 18
_INDEX = np.uint64(0xFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _PART + 2 * LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PART + 2 * LENGTH)


def _prefix_hashes(text: bytes) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of all beginnings of a text, the empty one included."""
    hashes = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[np.frombuffer(text, dtype=np.uint8)] * _UP[:len(text)], out=hashes[1:])
    return hashes


def _anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first string, number of strings, place and hash of the anchor."""
    sums = _prefix_hashes(text)
    key = (sums[_PIECE:] - sums[:-_PIECE]) * _DOWN[:len(sums) - _PIECE]
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least = key & ~_INDEX | np.arange(len(key), dtype=np.uint64)
    width, reach = 1, LENGTH - _PIECE + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _INDEX).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.diff(first, append=len(place)), place[first], key[place[first]].view(np.int64)


def _places(docs: DataFrame) -> DataFrame:
    """For each run of strings with one anchor: its document (doc_id, mark), anchor (key), ``first`` string,
    number of ``strings``, bytes ``before`` the anchor, ``print``, a digest of the text it covers, and ``times``,
    how often the run is repeated at once, as in a text of one letter."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                for start in range(0, len(text) - LENGTH + 1, _PART):
                    part = text[start: start + _PART + LENGTH - 1]
                    first, strings, place, key = _anchors(part)
                    prints = b"".join([hashlib.blake2b(part[a: a + n + LENGTH - 1], digest_size=8).digest()
                                       for a, n in zip(first.tolist(), strings.tolist())])
                    prints = np.frombuffer(prints, np.int64)
                    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (prints[1:] != prints[:-1])))
                    at = pa.array(np.full(len(new), row))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(at), batch["mark"].take(at), pa.array(key[new]), pa.array(prints[new]),
                         pa.array(first[new] + start), *[pa.array(c.astype(np.int32)) for c in (
                             strings[new], (place - first)[new], np.diff(new, append=len(first)))]],
                        names=["doc_id", "mark", "key", "print", "first", "strings", "before", "times"])

    return docs.mapInArrow(_joined(read), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long, key long, "
                                          "print long, first long, strings int, before int, times int")


def _joined(read: Callable) -> Callable:
    """``read`` with its many small batches put together."""
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in read(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 10_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return put_together


class _Order:
    """Texts in sorted order, with how much each has in common with the one before it."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.hashes = [_prefix_hashes(t).tolist() for t in texts]
        self.order = sorted(range(len(texts)), key=cmp_to_key(self._compare))
        self.rank = {i: at for at, i in enumerate(self.order)}
        self.shared = [-1, *map(self.common, self.order[:-1], self.order[1:]), -1]

    def common(self, a: int, b: int) -> int:
        """The number of bytes that two texts have in common at their beginning."""
        one, other = self.hashes[a], self.hashes[b]
        most = min(len(one), len(other))
        n = bisect_left(range(most), True, key=lambda i: one[i] != other[i]) - 1
        if self.texts[a][:n] != self.texts[b][:n]:  # different texts of one hash
            n = next(i for i in range(n) if self.texts[a][i] != self.texts[b][i])
        return n

    def _compare(self, a: int, b: int) -> int:
        n = self.common(a, b)
        one, other = self.texts[a][n: n + 1], self.texts[b][n: n + 1]
        return (one > other) - (one < other)

    def nearest(self, i: int) -> Iterator[tuple[int, int]]:
        """The other texts and what they have in common with text ``i``, most first."""
        low = high = self.rank[i]
        below, above = self.shared[low], self.shared[high + 1]
        while max(below, above) >= 0:
            if below >= above:
                low -= 1
                yield self.order[low], below
                below = min(below, self.shared[low])
            else:
                high += 1
                yield self.order[high], above
                above = min(above, self.shared[high + 1])


def _repeated(group: list[tuple[int, bytes, int, int]]) -> list[int]:
    """For each text around an anchor (copies, text, strings, before) a bit for each of its strings that occurs again."""
    if len(group) == 1:
        return [(1 << strings) - 1 if copies > 1 else 0 for copies, _, strings, _ in group]
    after = _Order([text[before:] for _, text, _, before in group])
    ahead = _Order([text[:before][::-1] for _, text, _, before in group])
    found = []
    for i, (copies, _, strings, before) in enumerate(group):
        every = (1 << strings) - 1

        def bits(lead: int, follow: int) -> int:
            # String s starts ``before - s`` bytes ahead of the anchor.
            start, end = max(before - lead, 0), min(before + follow - LENGTH + 1, strings)
            return (1 << end) - (1 << start) if end > start else 0

        marked = every if copies > 1 else 0
        if marked != every:
            for (a, follow), (b, lead) in zip(after.nearest(i), ahead.nearest(i)):
                # All texts still to come agree no further than these two in either direction.
                if not bits(lead, follow) & ~marked:
                    break
                marked |= bits(ahead.common(i, a), follow) | bits(lead, after.common(i, b))
        found.append(marked)
    return found


def _runs(marked: int) -> list[int]:
    """First and last place, in turn, of each run of set bits."""
    runs, at = [], 0
    while marked:
        gap = (marked & -marked).bit_length() - 1
        marked >>= gap
        size = (~marked & (marked + 1)).bit_length() - 1
        runs += [at + gap, at + gap + size - 1]
        marked >>= size
        at += gap + size
    return runs


def _texts_around(docs: DataFrame, places: DataFrame) -> DataFrame:
    """key, print, copies, strings, before and ``text`` of each different text around an anchor, dealt to ``blocks``."""
    classes = places.groupBy("key", "print").agg(
        F.sum("times").alias("copies"), F.max("blocks").alias("blocks"),
        F.min(F.struct("doc_id", "mark", "first", "strings", "before")).alias("one"))
    asked = classes.groupBy(F.col("one.doc_id").alias("_id"), F.col("one.mark").alias("_mark")).agg(F.collect_list(
        F.struct("key", "print", "copies", "blocks", "one.strings", "one.before", "one.first")).alias("asked"))
    rows = docs.join(asked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
    cut = rows.select("text", F.explode("asked").alias("a")).select(
        "a.key", "a.print", "a.copies", "a.blocks", "a.strings", "a.before",
        F.expr(f"substring(text, cast(a.first as int) + 1, a.strings + {LENGTH - 1})").alias("text"))
    return stored(cut.withColumn("block", F.pmod("print", "blocks")))


def _digests(group: list[tuple[int, bytes, int, int]], marked: list[int]) -> list[list[dict]]:
    """What each text of a block has to ask of the others: digests of its strings, with their places if they occur
    only here. Of those that occur again in the block, one is enough, without a place."""
    known, out = set(), []
    for (_, text, strings, _), bits in zip(group, marked):
        out.append([])
        for at in range(strings):
            string = hashlib.blake2b(text[at: at + LENGTH], digest_size=16).digest()
            if string not in known:
                known.add(string)
                out[-1].append({"at": None if bits >> at & 1 else at, "string": string})
    return out


_FOUND = pa.schema([("key", pa.int64()), ("print", pa.int64()), ("runs", pa.list_(pa.int32())),
                    ("asks", pa.list_(pa.struct([("at", pa.int32()), ("string", pa.binary())])))])


def _found(texts: DataFrame) -> DataFrame:
    """key, print and ``runs`` (first and last, in turn) of the strings that occur again."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in (
            "key", "block", "print", "blocks", "copies", "text", "strings", "before")]))
        out = []
        for (key, _), group in groupby(rows, key=lambda r: r[:2]):
            group = {r[2]: r[3:] for r in group}  # a repeated row gives its texts twice
            around = [r[1:] for r in group.values()]
            marked = _repeated(around)
            cut = next(iter(group.values()))[0] > 1
            asks = _digests(around, marked) if cut else [[]] * len(around)
            out += [{"key": key, "print": one, "runs": _runs(bits), "asks": asked}
                    for one, bits, asked in zip(group, marked, asks) if bits or asked]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, _FOUND)
                out = []
        yield pa.RecordBatch.from_pylist(out, _FOUND)

    found = stored(texts.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(
        read, "key long, print long, runs array<int>, asks array<struct<at: int, string: binary>>"))
    asks = found.select("key", "print", F.explode("asks").alias("a")).select("key", "print", "a.at", "a.string")
    # A string asks once for each block, so none has many rows here.
    again = asks.where("at IS NOT NULL").join(asks.groupBy("string").count().where("count > 1"), "string")
    return found.where("size(runs) > 0").select("key", "print", "runs").unionByName(again.groupBy("key", "print").agg(
        F.flatten(F.collect_list(F.array("at", "at"))).alias("runs")))


def find_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, its ``text`` as bytes, ``spans``, the (start, end) of each
    stretch that is covered by strings of ``LENGTH`` bytes found elsewhere too, and ``kept``, the other bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("mark"))
    places = stored(_places(docs))
    common = places.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1")
    places = stored(places.join(common.select("key", F.ceil(F.col("n") / MOST).alias("blocks")), "key"))
    found = _found(_texts_around(docs, places))
    every = F.array(F.lit(0), F.col("times") * F.col("strings") - 1)
    spans = places.join(found, ["key", "print"]).select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"),
        F.struct("first", F.when(F.col("times") > 1, every).otherwise(F.col("runs")).alias("runs")).alias("run"))
    spans = spans.groupBy("_id", "_mark").agg(F.collect_set("run").alias("runs"))
    marked = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                own, rest, end = [], [], 0
                for a, b in sorted((r["first"] + a, r["first"] + b + LENGTH) for r in runs or []
                                   for a, b in zip(r["runs"][::2], r["runs"][1::2])):
                    if own and a <= end:
                        own[-1]["end"] = end = max(end, b)
                    else:
                        rest.append(text[end:a])
                        own.append({"start": a, "end": b})
                        end = b
                spans.append(own)
                kept.append(b"".join([*rest, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"],
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "text", "spans", "kept"])

    return marked.select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, "
             "spans array<struct<start: long, end: long>>, kept binary")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it stands elsewhere too, and a digest of what is left without that."""
    found = find_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
