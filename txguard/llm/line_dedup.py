"""Finds lines that repeat across documents, also with a few characters changed.

This is a segment-partition edit join. Two lines repeat each other if at most
``EDITS`` characters must be inserted, deleted or replaced. A line is cut into one
segment more than that, so one of them must stand unchanged in any near copy, close
to its old place. Segments are indexed by their hash with the length of their line;
a line then probes for those of lines as long as it or up to ``EDITS`` shorter.
Lines that meet are verified with a banded bit-parallel edit distance, unless a count of
their characters already tells them apart.

Lines can be linked in a long chain, as numbered ones are. The first line of a chain stays,
and only lines within ``EDITS`` of that one are dropped for it. Other lines of the chain stay
too, once each. So every dropped line has a near copy that is kept.

Equal lines count once. A bit table of bounded size says which probes can hit at all;
only these are shuffled, and only lines that meet others are read again. When the
table fills up, more probes are shuffled and the result stays the same.

White space at both ends of a line doesn't count, and blank lines never repeat. Lines
of fewer than ``SHORTEST`` characters repeat each other only if they are equal: a few
edits make another heading or list item of them. The first line is that of the least doc_id and line number; a
null doc_id comes last. Rows that repeat both doc_id and text share their decisions.
Null and empty texts have no lines.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.blocks import Opener, cut_groups, link_groups
from txguard.llm.components import components
from txguard.llm.shingles import mix
from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize, stored

EDITS = 2
#: Characters of the shortest lines that are also compared with edits.
SHORTEST = 20
#: Characters of lines in a block, about: bounds what a task holds.
BLOCK_CHARS = 1 << 21
#: Slots of the largest bit tables. A hash sets two, named by its lowest bits and the next ones.
SLOT_BITS = 28
#: Slots of a chunk, the part of a bit table that one task fills at a time.
CHUNK_BITS = 20
#: Slots for each one that is set, at least, as far as ``SLOT_BITS`` allows.
SPARSE = 8
#: Columns of the keys of a line's segments.
KEYS = [f"key{i}" for i in range(EDITS + 1)]
_BATCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15


class _Text:
    """Characters of some lines, for hashing any part of them."""

    def __init__(self, lines: list[str]):
        self.length = np.array([len(s) for s in lines], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.codes = mix(codes.astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * _powers(len(codes)), dtype=np.uint64)])

    def hashes(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        down = _inverse(len(self.codes) + 1)[start]
        return mix((self.sums[start + length] - self.sums[start]) * down + length.astype(np.uint64))


_TABLES: dict[str, np.ndarray] = {}


def _table(name: str, base: int, n: int) -> np.ndarray:
    if len(_TABLES.get(name, ())) < n:
        steps = np.full(max(n, 2 * _BATCH), base, dtype=np.uint64)
        steps[0] = 1
        _TABLES[name] = np.cumprod(steps, dtype=np.uint64)
    return _TABLES[name]


def _powers(n: int) -> np.ndarray:
    return _table("up", _BASE, n)[:n]


def _inverse(n: int) -> np.ndarray:
    return _table("down", pow(_BASE, -1, 2**64), n)[:n]


def split_lines(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n")]


def _batches(batches: Iterator[pa.RecordBatch],
             shortest: int = SHORTEST) -> Iterator[tuple[list[int], list[int], list[str], pa.RecordBatch]]:
    """Row in its batch, number and text of each line that is long enough, some at a time."""
    for batch in batches:
        rows, numbers, lines, size = [], [], [], 0
        for row, text in enumerate(batch["text"].to_pylist()):
            for number, line in enumerate(split_lines(text)):
                if len(line) >= shortest:
                    rows.append(row)
                    numbers.append(number)
                    lines.append(line)
                    size += len(line)
            if size > _BATCH:
                yield rows, numbers, lines, batch
                rows, numbers, lines, size = [], [], [], 0
        if lines:
            yield rows, numbers, lines, batch


def _segments(length: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each segment of lines of some lengths."""
    cuts = [length * i // (EDITS + 1) for i in range(EDITS + 2)]
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _key(text: _Text, start: np.ndarray, length: np.ndarray, line_length: np.ndarray, segment: int) -> np.ndarray:
    return mix(text.hashes(start, length) ^ mix(line_length.astype(np.uint64) * np.uint64(8) + np.uint64(segment)))


def _own_keys(text: _Text) -> list[np.ndarray]:
    """For each segment, its key in every line."""
    return [_key(text, text.start + at, n, text.length, i) for i, (at, n) in enumerate(_segments(text.length))]


def _probes(text: _Text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines, keys): where segments of other lines, as long or shorter, may stand in these."""
    for less in range(EDITS + 1):
        other = text.length - less
        for i, (at, n) in enumerate(_segments(other)):
            # With i segments before it free of the one match, the shift is bounded from both sides.
            for shift in range(max(-i, less - (EDITS - i)), min(i, less + EDITS - i) + 1):
                if less == shift == 0:
                    continue  # that is the line's own segment
                start = at + shift
                fits = np.flatnonzero((start >= 0) & (start + n <= text.length) & (other >= SHORTEST))
                yield fits, _key(text, (text.start + start)[fits], n[fits], other[fits], i)


def _slots_for(keys: int) -> int:
    """Slots of a bit table for so many keys: a power of two."""
    return 1 << min(SLOT_BITS, max(CHUNK_BITS, (2 * SPARSE * keys).bit_length()))


def _bits(rows: DataFrame, columns: list[str], size: int, least: int = 1) -> np.ndarray:
    """A bit table of the ``size`` slots that the hashes in some columns set ``least`` times or more."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([batch[c].to_numpy().view(np.uint64) for c in columns])
            slots = np.sort(np.concatenate([_slot(values, by, size) for by in (0, SLOT_BITS)]))
            chunks, first = np.unique(slots >> np.uint64(CHUNK_BITS), return_index=True)
            own = [part.astype(np.uint32).tobytes() for part in np.split(slots, first[1:])] if len(slots) else []
            yield pa.RecordBatch.from_arrays([pa.array(chunks.astype(np.int64)), pa.array(own, pa.binary())], names=["chunk", "slots"])

    def fill(chunk: pa.Table) -> pa.Table:
        slots = np.frombuffer(b"".join(chunk["slots"].to_pylist()), dtype=np.uint32) & np.uint32((1 << CHUNK_BITS) - 1)
        times = np.bincount(slots, minlength=1 << CHUNK_BITS)
        return pa.table({"chunk": chunk["chunk"][:1], "bits": pa.array([np.packbits(times >= least, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros(size // 8, dtype=np.uint8)
    # The table has a bounded number of chunks, whatever the input.
    for chunk in rows.select(*columns).mapInArrow(deal, "chunk long, slots binary").groupBy("chunk").applyInArrow(
            fill, "chunk long, bits binary").toLocalIterator():
        at = chunk["chunk"] << (CHUNK_BITS - 3)
        table[at: at + len(chunk["bits"])] = np.frombuffer(chunk["bits"], dtype=np.uint8)
    return table.view(np.uint64)


def _slot(values: np.ndarray, by: int, size: int) -> np.ndarray:
    return (values >> np.uint64(by)) & np.uint64(size - 1)


def _has(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    found = np.ones(len(values), dtype=np.uint64)
    for by in (0, SLOT_BITS):
        slot = _slot(values, by, 64 * len(bits))
        found &= bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))
    return found > 0


def _ids(text: _Text) -> np.ndarray:
    return text.hashes(text.start, text.length)


def _occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, its text's hash, the number, id, length and segment keys of each line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, lines, batch in _batches(batches, 1):
            text = _Text(lines)
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["row"].take(at), pa.array(numbers, pa.int32()), pa.array(_ids(text).view(np.int64)),
                 pa.array(text.length), *[pa.array(keys.view(np.int64)) for keys in _own_keys(text)]],
                names=["doc_id", "row", "line", "id", "n", *KEYS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("row")).mapInArrow(
        read, f"doc_id {kind}, row long, line int, id long, n long, " + ", ".join(f"{key} long" for key in KEYS))


def _found_probes(docs: DataFrame, own: Broadcast) -> DataFrame:
    """(id, n, home) of each line and each key that it probes for and may find."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, lines, _ in _batches(batches):
            text = _Text(list(dict.fromkeys(lines)))
            ids = _ids(text)
            found = [(at[hit], keys[hit]) for at, keys in _probes(text) for hit in [_has(own.value, keys)]]
            at, keys = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(ids[at].view(np.int64)), pa.array(text.length[at]),
                                              pa.array(keys.view(np.int64))], names=["id", "n", "home"])

    return docs.select("text").mapInArrow(probe, "id long, n long, home long")


def _shared_keys(unique: DataFrame, shared: Broadcast) -> DataFrame:
    """(id, n, home) of each line and each of its own keys that may be shared."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in KEYS:
                hit = pa.array(_has(shared.value, batch[key].to_numpy().view(np.uint64)))
                yield pa.RecordBatch.from_arrays([batch[c].filter(hit) for c in ("id", "n", key)], names=["id", "n", "home"])

    return unique.select("id", "n", *KEYS).mapInArrow(read, "id long, n long, home long")


def _line_texts(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """(id, content) of each line whose id may be in the bit table."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, lines, _ in _batches(batches):
            lines = list(dict.fromkeys(lines))
            ids = _ids(_Text(lines))
            at = np.flatnonzero(_has(wanted.value, ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at].view(np.int64)), pa.array([lines[i].encode("utf-32-le", "surrogatepass") for i in at], pa.binary())],
                names=["id", "content"])

    return docs.select("text").mapInArrow(read, "id long, content binary").groupBy("id").agg(F.first("content").alias("content"))


def _with_table(bits: np.ndarray, read: Callable[[Broadcast], DataFrame], spark: SparkSession) -> DataFrame:
    """The stored result of ``read``, whose tasks get a bit table. Their copies of it are removed afterwards."""
    table = spark.sparkContext.broadcast(bits)
    rows = materialize(read(table))
    table.destroy()
    return rows


def _core(one: np.ndarray, other: np.ndarray) -> tuple[list[int], list[int]]:
    """Both lines without what they have in common at the beginning and at the end."""
    n = min(len(one), len(other))
    differ = one[:n] != other[:n]
    first = int(differ.argmax()) if differ.any() else n
    differ = one[len(one) - n + first:][::-1] != other[len(other) - n + first:][::-1]
    last = int(differ.argmax()) if differ.any() else n - first
    return one[first: len(one) - last].tolist(), other[first: len(other) - last].tolist()


def within_edits(one: np.ndarray, other: np.ndarray, most: int = EDITS) -> bool:
    """Whether two lines, arrays of characters, are within ``most`` edits of each other.

    The distance is worked out in a band around the diagonal, whose cells are the top
    bits of one word, and given up once it can't come down to ``most`` again.
    """
    if abs(len(one) - len(other)) > most:
        return False
    pattern, text = _core(one, other)
    if max(len(pattern), len(text)) <= most:
        return True
    if len(pattern) < len(text):
        pattern, text = text, pattern
    size, full = len(pattern), (1 << 64) - 1
    plus, minus, distance = full ^ ((1 << (63 - most)) - 1), 0, most
    for j, letter in enumerate(text):
        match = 0
        for row in range(max(0, j - most), min(size, j + most + 1)):
            if pattern[row] == letter:
                match |= 1 << (63 - (j + most - row))
        zero = ((((match & plus) + plus) & full) ^ plus) | match | minus
        right = minus | (full & ~(zero | plus))
        left = zero & plus
        if j < size - most:
            distance += not zero >> 63
        else:
            last = 1 << (62 - (j - size + most))
            distance += bool(right & last) - bool(left & last)
        if distance > 3 * most:
            return False
        plus = left | (full & ~((zero >> 1) | right))
        minus = (zero >> 1) & right
    return distance <= most


def _counts(lines: list[np.ndarray]) -> np.ndarray:
    """How often each of 64 kinds of characters stands in each line."""
    row = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    letters = np.concatenate([*lines, np.zeros(0, np.uint32)]).astype(np.int64) % 64
    return np.bincount(row * 64 + letters, minlength=64 * len(lines)).reshape(-1, 64).astype(np.int32)


def _opener() -> Opener:
    def open_lines(raw: list[bytes]):
        lines = [np.frombuffer(r, dtype=np.uint32) for r in raw]
        counts = _counts(lines)

        def near(line: np.ndarray, own: np.ndarray, among: np.ndarray) -> np.ndarray:
            # An edit changes two counts by one at most.
            among = among[np.abs(counts[among] - own).sum(axis=1) <= 2 * EDITS]
            return np.array([j for j in among.tolist() if within_edits(line, lines[j])], dtype=np.int64)

        def asked(content: bytes) -> np.ndarray:
            line = np.frombuffer(content, dtype=np.uint32)
            return near(line, _counts([line])[0], np.arange(len(lines)))

        return lambda i, among: near(lines[i], counts[i], among), asked
    return open_lines


def _place() -> Column:
    return F.struct(F.col("doc_id").isNull(), "doc_id", "line")


def _near_first(unique: DataFrame, texts: DataFrame, chains: DataFrame) -> DataFrame:
    """(id, first) of each line within ``EDITS`` of the first line of its chain (node, root), and that one's place."""
    members = materialize(chains.select(F.col("node").alias("id"), "root").join(unique.select("id", "place"), "id").join(texts, "id"))
    headed = with_group(members, ["root"], "id", head=(F.min(F.struct("place", "id", "content")), "min")).select(
        "id", "content", F.col("head")["place"].alias("first"), F.col("head")["content"].alias("first_content"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(np.frombuffer(a.as_py(), dtype=np.uint32), np.frombuffer(b.as_py(), dtype=np.uint32))
                    for a, b in zip(batch["content"], batch["first_content"])]
            yield batch.select(["id", "first"]).filter(pa.array(near, pa.bool_()))

    return headed.mapInArrow(check, headed.select("id", "first").schema)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """A row for each line of ``docs`` (doc_id, text) that repeats an earlier one: doc_id, ``row`` (the
    text's hash), ``line`` (its number from 0), and keep_id and keep_line, where the first one stands."""
    spark = docs.sparkSession
    lines = stored(_occurrences(docs))
    unique = stored(lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("times"), F.min(_place()).alias("place"), *[F.max(c).alias(c) for c in ("n", *KEYS)]))
    long = unique.where(F.col("n") >= SHORTEST)
    size = _slots_for(len(KEYS) * long.count())
    found = _with_table(_bits(long, KEYS, size), lambda table: _found_probes(docs, table).distinct(), spark)
    # Most keys stand in one line only: those are left out before anything is shuffled.
    shared = _bits(long, KEYS, size, least=2) | _bits(found, ["home"], size)
    every = _with_table(shared, lambda table: _shared_keys(long, table), spark).unionByName(found)
    met = materialize(with_group(every, ["home"], "id", lines=(F.count("id"), "sum")).where("lines > 1").select("id", "n", "home"))
    texts = _with_table(_bits(met, ["id"], _slots_for(met.count())), lambda table: _line_texts(docs, table), spark)
    groups = materialize(cut_groups(met, BLOCK_CHARS))
    edges = link_groups(groups, groups.select("id", "n", "home", "block").limit(0), lambda _: texts, _opener(), BLOCK_CHARS)
    near = materialize(_near_first(unique, texts, materialize(components(edges))))
    firsts = unique.join(near, "id", "left").where("times > 1 OR first IS NOT NULL").select("id", F.coalesce("first", "place").alias("first"))
    kept = F.col("doc_id").eqNullSafe(F.col("first")["doc_id"]) & (F.col("line") == F.col("first")["line"])
    return lines.select("doc_id", "row", "line", "id").join(firsts, "id").where(~kept).select(
        "doc_id", "row", "line", F.col("first")["doc_id"].alias("keep_id"), F.col("first")["line"].alias("keep_line"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with only the first of lines that repeat, and ``dropped_lines``,
    the numbers of those that went."""
    dropped = repeated_lines(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("row").alias("_mark")).agg(
        F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    columns = [c for c in docs.columns if c.lower() != "dropped_lines"]
    # The text is shuffled once, inside its row.
    rows = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    joined = rows.join(dropped, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_mark")), "left")
    left = F.expr("array_join(filter(split(row.text, '\\n'), (x, i) -> NOT array_contains(dropped_lines, i)), '\\n')")
    text = F.when(F.col("dropped_lines").isNull(), F.col("row")["text"]).otherwise(left)
    return joined.select(*[text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns],
                         F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
