"""Group figures joined to the rows they were made from, even when one group holds much of the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
PARTS = 64


def with_group(rows: DataFrame, keys: list[str], by: str, **figures: tuple[Column, str]) -> DataFrame:
    """``rows`` with figures of their group, the rows of equal ``keys``.

    A figure is an aggregate and the name of the SQL function that merges its
    partial values. The rows of a key are dealt to ``PARTS`` parts by a hash of
    column ``by`` and summed up part by part; the merged figures go back to the
    parts that have rows. So no task gets a whole large group, and no more group
    rows are joined than ``rows`` has.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    parts = dealt.groupBy(*keys, "_part").agg(*[figure.alias(name) for name, (figure, _) in figures.items()])
    groups = parts.groupBy(*keys).agg(
        *[F.expr(f"{merge}({name})").alias(name) for name, (_, merge) in figures.items()],
        F.collect_list("_part").alias("_parts"))
    return dealt.join(groups.withColumn("_part", F.explode("_parts")).drop("_parts"), [*keys, "_part"]).drop("_part")
