"""Interleaves the rows of several sources by target weights, with Pfair scheduling.

Each source's rows are shuffled and cut into blocks. A source of weight w gets
block k released at slot floor(k / w) and due by slot ceil((k + 1) / w); of the
released blocks, the one due first takes the next slot. At every slot each
source then has within one block of its weighted share.

The weights are taken exactly, as ratios of whole numbers, so this holds however long
the mix gets. The order of the blocks is worked out once on the driver, which keeps
only how many blocks each source has had at the beginning of every ``SPAN`` slots;
Spark's tasks work out the slots of each span again from there. The driver needs a
few microseconds for a block. When a source runs out, the others go on with their
weights scaled up, in a new phase that counts from its first slot.
"""

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.hashing import hash_bucket
from txguard.operators.ranking import rank_within

#: Rows in a block.
BLOCK = 32
#: Slots that a task works out at once, at least.
SPAN = 1 << 12
#: Each source's rows are ranked in two to this power ranges at once.
RANGE_BITS = 12


def timetable(weights: list[int], had: list[int], slot: int) -> Iterator[int]:
    """The source of each slot from ``slot`` on, without end, for whole weights of any sum; ``had`` says how
    many blocks each source had before. Sources of weight 0 get none."""
    whole = sum(weights)
    waiting = [(k * whole // w, -(-(k + 1) * whole // w), i, k) for i, (w, k) in enumerate(zip(weights, had, strict=True)) if w]
    ready: list[tuple[int, int, int]] = []
    heapq.heapify(waiting)
    while True:
        while waiting and waiting[0][0] <= slot:
            _, due, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, i, k))
        _, i, k = heapq.heappop(ready)
        heapq.heappush(waiting, ((k + 1) * whole // weights[i], -(-(k + 2) * whole // weights[i]), i, k + 1))
        yield i
        slot += 1


def _whole(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the ratio of the weights."""
    exact = [Fraction(w) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    return [int(w * unit) for w in exact]


def _spans(blocks: list[int], weights: list[int]) -> Iterator[tuple[int, int, int, list[int], list[int]]]:
    """(first slot of the phase, first slot, slots, blocks that each source had before the phase, and before
    the span) of each span."""
    most, slot, had = max(SPAN, 16 * len(blocks)), 0, [0] * len(blocks)
    while slot < sum(blocks):
        phase, before = slot, list(had)
        begin, known = slot, list(had)
        for i in timetable(_alive(blocks, weights, before), [0] * len(blocks), 0):
            had[i] += 1
            slot += 1
            if had[i] == blocks[i] or slot - begin == most:
                yield phase, begin, slot - begin, before, known
                begin, known = slot, list(had)
                if had[i] == blocks[i]:
                    break


def _alive(blocks: list[int], weights: list[int], before: list[int]) -> list[int]:
    return [w if k < n else 0 for n, w, k in zip(blocks, weights, before, strict=True)]


def _places(spark: SparkSession, blocks: dict[str | None, int], goal: Mapping[str | None, float]) -> DataFrame:
    """(_mixed, _number, slot, on_target) of each block; ``_mixed`` is the source with = before it, or empty."""
    names = ["" if s is None else f"={s}" for s in blocks]
    sizes, weights = list(blocks.values()), _whole([goal[s] for s in blocks])

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                had, phase, begin, n = list(span["known"]), span["phase"], span["begin"], span["n"]
                slots = timetable(_alive(sizes, weights, span["before"]),
                                  [k - b for k, b in zip(had, span["before"], strict=True)], begin - phase)
                sources, numbers = [], []
                for _, i in zip(range(n), slots):
                    sources.append(names[i])
                    numbers.append(had[i])
                    had[i] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sources, pa.string()), pa.array(numbers, pa.int64()), pa.array(range(begin, begin + n), pa.int64()),
                     pa.array([phase == 0] * n)], names=["_mixed", "_number", "slot", "on_target"])

    spans = spark.createDataFrame(list(_spans(sizes, weights)), "phase long, begin long, n long, before array<long>, known array<long>")
    return spans.mapInArrow(work_out, "_mixed string, _number long, slot long, on_target boolean")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5,
                block: int = BLOCK) -> DataFrame:
    """``docs`` (doc_id, source, any others) with ``slot``, the place of the row's block in the mix,
    ``position``, the place of the row (``slot * block`` and on; a source's last block may leave a
    gap), and ``on_target``, true while no source has run out.

    ``weights`` gives the target weight of every source (null is one too); without it, a source's
    weight is its number of rows to the power ``flatten``. No row is dropped: what is left when
    other sources have run out comes last. Repeated rows and ids are rows like others. An empty
    table gives an empty one. Columns that have the names of new ones get ``_in`` at their end.
    The driver walks through the blocks once, at about two microseconds each: with very many rows,
    take larger blocks.
    """
    taken, own = {c.lower() for c in docs.columns}, []
    for name in docs.columns:
        while name.lower() in ("slot", "position", "on_target") or name not in docs.columns and name.lower() in taken:
            name += "_in"
        taken.add(name.lower())
        own.append(name)
    docs = docs.toDF(*own)
    counts = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    goal = {s: float(n) ** flatten for s, n in counts.items()} if weights is None else dict(weights)
    if missing := [s for s in counts if not goal.get(s, 0) > 0]:
        raise ValueError(f"sources without a positive weight: {missing[:5]}")
    places = _places(docs.sparkSession, {s: -(-n // block) for s, n in counts.items()}, goal)

    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), source.alias("_source"),
                        F.xxhash64(F.col("doc_id"), F.lit("mix")).alias("_key"))
    ranked = rank_within(keyed, ["_source"], ["_key", "_id"], hash_bucket(F.col("_key"), RANGE_BITS), "_rank")
    number = F.floor((F.col("_rank") - 1) / block).cast("long")
    placed = ranked.withColumn("_block", number).join(
        places, (F.col("_source") == F.col("_mixed")) & (F.col("_block") == F.col("_number")))
    return placed.select(
        "row.*", "slot", (F.col("slot") * block + (F.col("_rank") - 1) % block).alias("position"), "on_target")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed as ``mix_sources`` does by default, and stored in that order."""
    return mix_sources(docs).repartitionByRange("position").sortWithinPartitions("position")


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix whose sources weigh the square root of their size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source"))
