"""Links documents with similar sets of word n-grams, by a token-group matrix.

Documents with equal sets count as one set. Similar sets are put into groups, and
a matrix says which groups hold a token. A set can only have a partner in a group
whose token union covers enough of it, so a set is held against the groups that
pass this bound, and only they are opened and compared exactly. No link is lost.

How it runs:

1. A table of fixed size counts how common shingles are. Each set then stands for
   its rarest shingles: so many that two linked sets share ``SHARED`` of them.
2. Of the sets that share a shingle, the smallest id leads; a set joins the group
   of the leader it shares most with. Large groups are cut into blocks.
3. The matrix of shingles and blocks gives the blocks that share enough with a set.
   Sets of small groups ask large ones, never the other way round.
4. Each block is opened in one task with the sets that ask for it. Inside, a search
   visits each linked set once, so that thousands of near copies are not compared
   pair by pair. Every block of a cut group also holds the group's leader; only
   sets not joined to it go on to ask the other blocks.
5. The links give connected components.

Words are runs of anything but ASCII white space, A-Z lower-cased. A text with
fewer words than a shingle has its word sequence as its one shingle. Null, empty
and blank texts have no shingles and no links. Repeated rows are linked like other
copies; a null id never names a component that has another id.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.blocks import Opener, cut_groups, link_groups
from txguard.llm.components import components
from txguard.llm.key_filter import filter_of, with_hit
from txguard.llm.shingles import shingle_sets
from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize

WIDTH = 5
PERCENT = 80
#: Rare shingles that two linked sets share at least, if they have as many.
SHARED = 3
#: Slots of the table of shingle counts.
COUNT_SLOTS = 1 << 18
#: Shingles in a block, about: bounds what a task holds.
BLOCK_TOKENS = 1 << 21


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all sets fall into each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for tokens in shingle_sets(batch["text"].to_pylist(), width):
                np.add.at(counts, (tokens & np.uint64(COUNT_SLOTS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _signatures(texts: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """doc_id, the size and id of its set, and its rarest shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, rare = [], [], []
            for tokens in shingle_sets(batch["text"].to_pylist(), width):
                n = len(tokens)
                overlap = -(-percent * n // 100)
                common = counts[(tokens & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)]
                first = np.argsort(common, kind="stable")[: n - overlap + min(SHARED, overlap)]
                sizes.append(n)
                ids.append(_set_id(tokens) if n else None)
                rare.append(tokens[first].view(np.int64))
            offsets = np.cumsum([0] + [len(r) for r in rare]).astype(np.int32)
            flat = np.concatenate(rare) if rare else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["doc_id", "n", "id", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n long, id long, rare array<long>")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """The whole set of each document, with the set's id."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = list(shingle_sets(part["text"].to_pylist(), width))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "id", "tokens"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(whole, f"doc_id {kind}, id long, tokens binary")


def _enough(n: Column, percent: int) -> Column:
    """Rare shingles that a set of ``n`` shares with a linked one at least."""
    part = lambda x: F.ceil(x * percent / 100)
    return F.least(F.lit(SHARED), part(part(n)))


def _groups(hits: DataFrame, percent: int) -> DataFrame:
    """(id, n, home, block): the group and block of each set."""
    votes = hits.groupBy("id", "n", "leader").count().where(F.col("count") >= _enough(F.col("n"), percent))
    first = votes.groupBy("id").agg(F.max(F.struct("count", -F.col("leader"))).alias("v")).select(
        "id", (-F.col("v")["col2"]).alias("to"))
    home = hits.select("id", "n").distinct().join(first, "id", "left").withColumn("to", F.coalesce("to", "id"))
    home = materialize(home)
    up = home.select(F.col("id").alias("to"), F.col("to").alias("home"))
    home = home.join(up, "to").select("id", "n", "home")
    return materialize(cut_groups(home, BLOCK_TOKENS))


def _asks(hits: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(id, n, home, block): the blocks of other groups that a set is held against."""
    sizes = groups.groupBy("home", "block").agg(
        F.count("id").alias("size"), F.min("n").alias("low"), F.max("n").alias("high"))
    rows = hits.select("token", "id").join(
        with_group(groups.drop("cut"), ["home", "block"], "id", size=(F.count("id"), "sum")), "id")
    matrix = rows.select("token", "home", "block").distinct().join(sizes, ["home", "block"]).withColumnsRenamed(
        {"home": "to_home", "block": "to_block", "size": "to_size"})
    other = (F.struct("to_size", "to_home") > F.struct("size", "home")) & (F.col("to_home") != F.col("home"))
    near = (F.col("n") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("n") * percent)
    shared = rows.join(matrix, "token").where(other & near).groupBy("id", "n", "to_home", "to_block").count()
    return shared.where(F.col("count") >= _enough(F.col("n"), percent)).select(
        "id", "n", F.col("to_home").alias("home"), F.col("to_block").alias("block"))


def _opener(percent: int) -> Opener:
    """Holds sets against the members of a block, with the union of their tokens."""
    def open_sets(raw: list[bytes]):
        sets = [np.frombuffer(r, dtype=np.uint64) for r in raw]
        union, column = np.unique(np.concatenate(sets), return_inverse=True)
        size = np.array([len(s) for s in sets])
        start = np.cumsum(size) - size
        marks = np.zeros(len(union), dtype=np.int32)

        def compare(columns: np.ndarray, n: int, among: np.ndarray) -> np.ndarray:
            marks[columns] = 1
            if len(among) * 4 > len(sets):
                shared = np.add.reduceat(marks[column], start)[among]
            else:
                shared = np.array([marks[column[start[j]: start[j] + size[j]]].sum() for j in among.tolist()])
            marks[columns] = 0
            return among[100 * shared >= percent * (n + size[among] - shared)]

        def linked(i: int, among: np.ndarray) -> np.ndarray:
            return compare(column[start[i]: start[i] + size[i]], size[i], among)

        def asked(content: bytes) -> np.ndarray:
            tokens = np.frombuffer(content, dtype=np.uint64)
            at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
            at = at[union[at] == tokens]
            if 100 * len(at) < percent * len(tokens):
                return at[:0]  # the union covers too little of this set: the group stays closed
            return compare(at, len(tokens), np.arange(len(sets)))

        return linked, asked
    return open_sets


def similar_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to. Two sets link if ``percent`` of their union is shared, at least."""
    texts = docs.select("doc_id", "text")
    signed = materialize(_signatures(texts, width, percent, _counts(texts, width)))
    unique = signed.where("id IS NOT NULL").groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("rare").alias("rare"))
    tokens = unique.select("id", "n", F.explode("rare").alias("token"))
    # Most shingles stand in one set only: those are left out before whole rows are shuffled.
    shared = materialize(filter_of(tokens.groupBy("token").count().where("count > 1"), "token"))
    hits = materialize(with_group(with_hit(tokens, "token", shared).where("hit").drop("hit"), ["token"], "id",
                                  sets=(F.count("id"), "sum"), leader=(F.min("id"), "min"))
                       .where("sets > 1").select("token", "id", "n", "leader"))
    groups = _groups(hits, percent)
    asks = materialize(_asks(hits, groups, percent))

    one = signed.groupBy("id").agg(F.min("doc_id").alias("one"))

    def contents(ids: DataFrame) -> DataFrame:
        sets = with_hit(_sets(texts, width), "id", materialize(filter_of(ids, "id"))).where("hit")
        return sets.join(one, "id").where(F.col("doc_id").eqNullSafe(F.col("one"))).select("id", F.col("tokens").alias("content"))

    edges = link_groups(groups, asks, contents, _opener(percent), BLOCK_TOKENS)
    roots = components(edges)
    ids = signed.where("id IS NOT NULL").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    named = ids.join(roots, ids["id"] == roots["node"], "left").select(
        "id", F.coalesce("root", "id").alias("root"), "doc_id")
    least = materialize(with_group(named, ["root"], "id", component=(F.min("doc_id"), "min")).select(
        F.col("id").alias("set"), "component"))
    return signed.join(least, signed["id"] == least["set"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents it shares nine tenths of its three-word shingles with."""
    return similar_sets(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)


def drop_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` (doc_id, text, any others) with one document, the smallest id, of each component.

    Each pair of id and text is judged on its own, so texts that share an id or have none don't
    share their fate. A null id comes last. Rows that repeat both id and text are one document.
    """
    mark = F.xxhash64("text")
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", mark.alias("mark")).alias("doc_id"), "text")
    away = similar_sets(rows, width, percent).where("component_id != doc_id").select("doc_id").distinct()
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), mark.alias("mark"))
    return whole.join(away, whole["id"].eqNullSafe(away["doc_id"]["doc_id"]) & (whole["mark"] == away["doc_id"]["mark"]),
                      "left_anti").select("row.*")
