"""Bloom filters of a fixed size as small tables, built and read with DataFrame operations.

A key sets two slots, one in each half of ``size`` slots. The filter is a table
of 64-slot words, so it has ``size / 64`` rows at most whatever the input, which
is what makes it safe to broadcast. A key that was put in is always found; as
the filter fills, more keys pass that were not, so callers check them exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**27 slots: two million words at most, about 100 MB as a broadcast table.
SLOTS = 1 << 27


def _slots(key: str, size: int) -> list[Column]:
    half = F.lit(size // 2).cast("long")
    return [F.pmod(F.xxhash64(F.col(key)), half), half + F.pmod(F.xxhash64(F.col(key), F.lit("second")), half)]


def filter_of(keys: DataFrame, key: str, at_least: int = 1, size: int = SLOTS) -> DataFrame:
    """Words of the slots that ``at_least`` rows of ``keys`` set."""
    slots = keys.select(F.explode(F.array(*_slots(key, size))).alias("slot"))
    if at_least > 1:
        slots = slots.groupBy("slot").count().where(F.col("count") >= at_least)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    return slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def with_hit(rows: DataFrame, key: str, words: DataFrame, size: int = SLOTS) -> DataFrame:
    """Adds boolean ``hit``: false where the filter surely lacks the row's key."""
    hit = F.lit(True)
    for i, slot in enumerate(_slots(key, size)):
        word = F.broadcast(words.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        rows = rows.withColumn(f"_slot{i}", slot)
        rows = rows.join(word, F.shiftright(f"_slot{i}", 6) == F.col(f"_word{i}"), "left")
        set_here = F.expr(f"shiftright(_bits{i}, cast(_slot{i} & 63 as int)) & 1") == 1
        hit = hit & F.coalesce(set_here, F.lit(False))
    return rows.withColumn("hit", hit).drop(*[f"_{c}{i}" for i in (0, 1) for c in ("slot", "word", "bits")])
