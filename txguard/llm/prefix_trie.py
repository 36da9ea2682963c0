"""Finds what conversations share from their first turn on, as a trie of their prefixes.

Every turn gets an id, a hash of its role and text. Conversations are dealt to shards by
ranges of their sequences of turn ids, so that those with a common beginning stand
together. A shard lays its turn ids out as padded matrices, sorts the rows and compares
each with the one before it: the running OR of the columns that differ marks where nodes
of the trie begin, at every depth. All figures of a node are sums over its rows. A node
that goes on in a neighbouring shard sends its partial sums, which are added up; all
other nodes are finished where they are. Each shard holds about ``SHARD_TURNS`` turns,
also when many conversations are equal, because these are dealt by conv_id. One
conversation has to fit into memory, with about 100 bytes for each turn.

A null role or text counts as an empty one, null turns as none. Conversations without
turns belong to the root only. Rows with a null conv_id are left out; rows that repeat a
conv_id count as further conversations. An empty table gives an empty one.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize

SHARD_TURNS = 1 << 20
#: Columns of a matrix. Longer conversations go on in further matrices that hold only them.
_COLUMNS = 64
_ID_BYTES = 16
#: Ids that are written as one piece of text.
_PIECE = 1000
_NONE = hashlib.sha256(b"").hexdigest()
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                    ("parent", pa.binary()), ("node", pa.binary()), *[(c, pa.int64()) for c in _FIGURES],
                    ("ends_sha256", pa.string()), ("ends", pa.list_(pa.string())), ("shard", pa.int32())])


class _Paths:
    """Conversations as rows of turn ids, in the order of these."""

    def __init__(self, paths: list[bytes], convs: np.ndarray, sizes: np.ndarray):
        self.ids = np.frombuffer(b"".join(paths), dtype=f"S{_ID_BYTES}")
        self.length = np.array([len(p) // _ID_BYTES for p in paths], dtype=np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.rank = np.unique(self.ids, return_inverse=True)[1] + 1
        #: Text sizes added up, so that a difference gives those of consecutive turns.
        self.sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        order = np.argsort(convs, kind="stable")
        for start in reversed(range(0, self.length.max(initial=0), _COLUMNS)):
            reach = self.length[order] > start
            rows = order[reach]
            order = np.concatenate([order[~reach], rows[np.lexsort(self._matrix(rows, start).T[::-1])]])
        self.convs, self.length, self.first = convs[order], self.length[order], self.first[order]

    def _matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn ids of some rows from turn ``start`` on, zero where a row has ended."""
        column = np.arange(start, min(start + _COLUMNS, self.length[rows].max()))
        at = np.minimum(self.first[rows][:, None] + column, len(self.rank) - 1)
        return np.where(column < self.length[rows][:, None], self.rank[at], 0)

    def shared(self) -> np.ndarray:
        """The number of turns that each row has in common with the one before it."""
        shared, differs = np.zeros(len(self.length), dtype=np.int64), np.zeros(len(self.length), dtype=bool)
        for start in range(0, self.length.max(initial=0), _COLUMNS):
            rows = np.flatnonzero(self.length > start)
            matrix = self._matrix(rows, start)
            change = np.ones(matrix.shape, dtype=bool)
            change[1:] = matrix[1:] != matrix[:-1]
            change[:, 0] |= differs[rows] | (np.diff(rows, prepend=-2) > 1)
            change = np.logical_or.accumulate(change, axis=1)
            shared[rows] += (~change & (matrix > 0)).sum(axis=1)
            differs[rows] = change[:, -1]
        return shared

    def text(self, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """The size of the texts of turns ``start`` to ``end`` of some rows."""
        return self.sums[self.first[rows] + end] - self.sums[self.first[rows] + start]

    def nodes(self, row: int, depth: int) -> list[bytes]:
        """A name for each node from the root down to ``depth`` on the way of one row."""
        state, names = hashlib.blake2b(digest_size=16), []
        for turn in range(depth + 1):
            names.append(state.digest())
            if turn < depth:
                state.update(self.ids[self.first[row] + turn].ljust(_ID_BYTES, b"\0"))
        return names


def _ends(convs: np.ndarray) -> list[str]:
    """The ids joined by commas, in pieces."""
    texts = list(map(str, convs.tolist()))
    return [("," if at else "") + ",".join(texts[at: at + _PIECE]) for at in range(0, len(texts), _PIECE)]


def _shard_nodes(paths: _Paths, before: int, after: int, shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard. ``before`` and ``after`` are the turns that its first and last row have in
    common with the neighbouring shards, -1 without such a shard."""
    n, length, shared = len(paths.length), paths.length, paths.shared()
    shared[0] = before
    leaf = np.append(shared[1:], after) < length
    open_first, open_last = paths.nodes(0, max(before, 0)), paths.nodes(n - 1, max(after, 0))
    parent, parent_conv = np.full(n, None, dtype=object), np.full(n, -1)
    for depth in range(length.max() + 1):
        live = np.flatnonzero(length >= depth)
        new = shared[live] < depth
        new[0] = True
        start = np.flatnonzero(new)
        rows = np.diff(np.append(start, len(live)))
        conv = np.minimum.reduceat(paths.convs[live], start)
        top = max(depth, 1)
        again = np.where(shared[live] >= top, paths.text(live, np.minimum(top - 1, length[live]), np.maximum(shared[live], 0)), 0)
        node = np.full(len(start), None, dtype=object)
        if before >= depth:
            node[0] = open_first[depth]
        if after >= depth:
            node[-1] = open_last[depth]
        ended = length[live] == depth
        # The rows that end in a node are its first ones.
        ends = {i: _ends(paths.convs[live[start[i]: start[i] + k]])
                for i, k in enumerate(np.add.reduceat(ended.astype(np.int64), start).tolist()) if k}
        digest = [hashlib.sha256("".join(ends[i]).encode()).hexdigest() if i in ends else _NONE for i in range(len(start))]
        closed = [name is None for name in node]
        of = live[start]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(start), depth)), pa.array(conv),
            pa.array(parent_conv[of], mask=np.array([depth == 0 or p is not None for p in parent[of]])),
            pa.array(parent[of].tolist(), pa.binary()), pa.array(node.tolist(), pa.binary()), pa.array(rows),
            pa.array(np.add.reduceat((length[live] > depth) & (shared[live] <= depth), start, dtype=np.int64)),
            pa.array(np.add.reduceat(leaf[live], start, dtype=np.int64)), pa.array(np.add.reduceat(again, start)),
            pa.array(digest), pa.array([None if done else ends.get(i, []) for i, done in enumerate(closed)], pa.list_(pa.string())),
            pa.array(np.full(len(start), shard, dtype=np.int32))], schema=_PARTS)
        parent[live], parent_conv[live] = np.repeat(node, rows), np.repeat(conv, rows)


def _in_common(one: bytes, other: bytes) -> int:
    turns = min(len(one), len(other)) // _ID_BYTES
    return next((i for i in range(turns) if one[i * _ID_BYTES: (i + 1) * _ID_BYTES] != other[i * _ID_BYTES: (i + 1) * _ID_BYTES]), turns)


def _seams(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, the turns that its first and last row have in common with its neighbours.

    The driver sees two rows of each shard."""
    edges = sorted(shards.groupBy("shard").agg(F.min("path"), F.max("path")).collect())
    common = [-1, *[_in_common(bytes(a[2]), bytes(b[1])) for a, b in zip(edges[:-1], edges[1:])], -1]
    return {r["shard"]: (common[i], common[i + 1]) for i, r in enumerate(edges)}


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id, ``path``, its turn ids, and ``sizes``, the lengths of its texts."""
    def turn_id(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _ID_BYTES)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("path"),
        F.transform(turns, lambda t: F.char_length(F.coalesce(t["text"], F.lit("")))).alias("sizes"))


def _hashed_ends(parts: DataFrame) -> DataFrame:
    """node and ends_sha256 of nodes whose ids come in pieces from several shards. A piece is read at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for name, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                    text = text.lstrip(",")
                state.update(text.encode())
        if node is not None:
            done.append((node, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         names=["node", "ends_sha256"])

    pieces = parts.select("node", "shard", F.posexplode("ends").alias("piece", "text"))
    # The first piece of a shard has no comma before it.
    joined = F.when(F.col("piece") == 0, F.concat(F.lit(","), "text")).otherwise(F.col("text"))
    return pieces.withColumn("text", joined).repartition("node").sortWithinPartitions("node", "shard", "piece").select(
        "node", "text").mapInArrow(add, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of ``conversations`` (conv_id, turns: an array of role and text).

    A node of depth d is a sequence of d turns; its members are the conversations that begin with
    it. Columns: conv_id, the smallest member, depth, parent_conv_id, n_convs, n_children, n_leaves
    (nodes without children from here on), saved_tokens (the characters that need no second
    processing if each node from here on is processed once) and ends_sha256, the hash of the
    members that end here, as ascending ids joined by commas.
    """
    spark = conversations.sparkSession
    paths = materialize(_paths(conversations))
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    count = max(math.ceil(turns / SHARD_TURNS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = materialize(paths.repartitionByRange(count, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    seams = _seams(shards)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            shard = table["shard"][0].as_py()
            sizes = table["sizes"].combine_chunks().flatten().to_numpy()
            yield from _shard_nodes(_Paths(table["path"].to_pylist(), table["conv_id"].to_numpy(), sizes), *seams[shard], shard)

    kinds = ", ".join(f"{c} long" for c in _FIGURES)
    parts = materialize(shards.mapInArrow(read, (
        f"depth long, conv_id long, parent_conv_id long, parent binary, node binary, {kinds}, ends_sha256 string, "
        "ends array<string>, shard int")))
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]
    across = parts.where("node IS NOT NULL")
    joined = across.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _FIGURES])
    joined = materialize(joined.join(_hashed_ends(across), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NONE))))
    # The smallest member of a node that several shards hold is also the least of itself and its children.
    own = joined.select(F.col("node").alias("parent"), "conv_id", F.lit(True).alias("own"))
    below = parts.where("node IS NULL").unionByName(joined, allowMissingColumns=True).where("parent IS NOT NULL")
    placed = with_group(below.drop("parent_conv_id").unionByName(own, allowMissingColumns=True), ["parent"], "conv_id",
                        parent_conv_id=(F.min("conv_id"), "min"))
    root = joined.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return parts.where("node IS NULL AND parent IS NULL").select(columns).unionByName(
        placed.where("own IS NULL").select(columns)).unionByName(root.select(columns))
