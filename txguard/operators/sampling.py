"""Exact, repeatable sampling, balancing, splitting and fold assignment.

Every random choice orders rows by a seeded hash of their key (see
``functions.hashing``) and keeps a rank prefix of the exact size the rule
asks for. Ranks come from ``ranking.exact_rank``, which never puts a whole
class or table into one task. Only counts per class or per file reach the
driver, to work out the sizes.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.hashing import seeded_hash
from txguard.operators.features import class_label
from txguard.operators.ranking import exact_rank
from txguard.schema import DEFAULT_SEED
from txguard.sources.workspace import materialize


#: Training rows that one task reads at least, about, where there are several.
TASK_ROWS = 1 << 14


def laid_out(rows: DataFrame, key: str = "row_key") -> DataFrame:
    """Training rows stored in even parts whose content and order depend on the keys alone.

    Tree models draw rows by their place, so the same rows give the same model whatever came before.
    Each part sends its counts for every node of a forest, whatever its length. So both the number of
    parts and their length grow with the square root of the rows.
    """
    rows = materialize(rows)
    parts = math.ceil(math.sqrt(rows.count() / TASK_ROWS)) or 1
    return materialize(rows.repartition(parts, key).sortWithinPartitions(key))


def class_counts(df: DataFrame, label: str = "isFraud") -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _quota_table(spark, strata_name: str, quotas: dict, dtype: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{strata_name} {dtype}, quota long")


def take_per_stratum(df: DataFrame, strata: str, quotas: dict, seed: int, purpose: str, dtype: str = "int",
                     key: str = "row_key") -> DataFrame:
    """Rows of each stratum whose hash rank is within the stratum's quota."""
    qt = _quota_table(df.sparkSession, strata, quotas, dtype)
    ranked = exact_rank(df, [strata], seeded_hash(seed, purpose, key), key, "_rank", quotas=qt)
    # ``qt`` holds one row per stratum.
    return ranked.join(F.broadcast(qt), strata).where(F.col("_rank") <= F.col("quota")).drop("_rank", "quota")


def balance_classes(clean: DataFrame, ratio: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """All fraud rows plus exactly min(L, ratio * F) seeded legitimate rows."""
    counts = class_counts(clean)
    fraud, legit = counts.get(1, 0), counts.get(0, 0)
    quota = min(legit, int(math.floor(ratio * fraud)))
    chosen = take_per_stratum(clean.select("row_key", "isFraud"), "isFraud", {0: quota, 1: fraud}, seed, "balance")
    return chosen.select("row_key", "isFraud", class_label().alias("class_label"))


def sample_rows(clean: DataFrame, n: int = 100000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely; repeatable for a seed."""
    keys = clean.select("row_key")
    ranked = exact_rank(keys, [], seeded_hash(seed, "sample", "row_key"), "row_key", "_rank", limit=n)
    return ranked.where(F.col("_rank") <= n).select("row_key")


def shuffle_rows(clean: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded permutation: each row's position from 1 to n."""
    ranked = exact_rank(clean.select("row_key"), [], seeded_hash(seed, "shuffle", "row_key"), "row_key", "position")
    return ranked.select("row_key", F.col("position").cast("bigint"))


def random_undersample(df: DataFrame, seed: int = DEFAULT_SEED, minority_share: float = 0.2) -> DataFrame:
    """Keeps the minority class and exactly min(M, m / share) majority rows."""
    counts = class_counts(df)
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    minority, majority = (1, 0) if n1 <= n0 else (0, 1)
    m, big = counts.get(minority, 0), counts.get(majority, 0)
    keep = min(big, int(round(m / minority_share)))
    return take_per_stratum(df, "isFraud", {minority: m, majority: keep}, seed, "undersample")


def largest_remainder(total: int, counts: dict[int, int], prefer: list[int]) -> dict[int, int]:
    """Shares ``total`` among classes in proportion to ``counts``.

    Each class gets floor(total * n_c / n); leftover units go to the largest
    fractional parts, ties to the classes earliest in ``prefer``.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: Fraction(total * k, n) for c, k in counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - base[c]), prefer.index(c) if c in prefer else len(prefer)))
    for c in order[:left]:
        base[c] += 1
    return base


def split_sizes(counts: dict[int, int], test_share: float = 0.2, validation_share: float = 0.15) -> dict:
    """Exact stratified sizes: test, then validation out of the rest."""
    n = sum(counts.values())
    k_test = math.ceil(test_share * n)
    test = largest_remainder(k_test, counts, prefer=[1, 0])
    train = {c: counts[c] - test[c] for c in counts}
    k_val = math.ceil(validation_share * sum(train.values()))
    val = largest_remainder(k_val, train, prefer=[1, 0])
    return {"test": test, "validation": val, "fit": {c: train[c] - val[c] for c in counts}}


def stratified_split(ds: DataFrame, seed: int = DEFAULT_SEED, test_share: float = 0.2,
                     validation_share: float = 0.15) -> DataFrame:
    """Adds ``split`` ('test', 'validation' or 'fit') with exact sizes per class."""
    counts = class_counts(ds)
    sizes = split_sizes(counts, test_share, validation_share)
    ranked = exact_rank(ds, ["isFraud"], seeded_hash(seed, "split", "row_key"), "row_key", "_rank")
    t = F.col("isFraud")

    def by_class(d: dict):
        expr = F.lit(0)
        for c, v in d.items():
            expr = F.when(t == c, F.lit(int(v))).otherwise(expr)
        return expr
    k_test = by_class(sizes["test"])
    k_val = by_class({c: sizes["test"][c] + sizes["validation"][c] for c in counts})
    split = (F.when(F.col("_rank") <= k_test, "test").when(F.col("_rank") <= k_val, "validation")
             .otherwise("fit"))
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(ds: DataFrame, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = exact_rank(ds, ["isFraud"], seeded_hash(seed, "fold", "row_key"), "row_key", "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def proportional_quotas(target: int, per_file: dict[str, int]) -> dict[str, int]:
    """round(target * L_f / L), half to even, capped at L_f."""
    total = sum(per_file.values())
    out = {}
    for f, lf in per_file.items():
        share = Fraction(target * lf, total) if total else Fraction(0)
        out[f] = min(lf, round(share))
    return out


def balance_across_parts(kept: DataFrame, files: list[str], ratio: float = 1.0,
                         seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Chooses legitimate rows per export file in proportion to the file's legitimate rows.

    Returns (chosen legitimate rows, per-file summary). If the rounded quotas
    exceed the target, the excess is removed at random across files; a
    shortfall stays.
    """
    spark = kept.sparkSession
    legit = kept.where(F.col("isFraud") == 0)
    fraud_n = kept.where(F.col("isFraud") == 1).count()
    per_file = {f: 0 for f in files}
    for r in legit.groupBy("source_file").count().collect():
        per_file[r[0]] = r[1]
    total = sum(per_file.values())
    target = min(total, int(math.floor(ratio * fraud_n)))
    quotas = proportional_quotas(target, per_file)
    chosen = take_per_stratum(legit, "source_file", quotas, seed, "part", dtype="string")
    if sum(quotas.values()) > target:
        ranked = exact_rank(chosen, [], seeded_hash(seed, "trim", "row_key"), "row_key", "_trim", limit=target)
        chosen = ranked.where(F.col("_trim") <= target).drop("_trim")
    summary = spark.createDataFrame(
        [(f, per_file[f], quotas[f]) for f in files],
        "source_file string, legit_available long, quota long")
    taken = chosen.groupBy("source_file").agg(F.count(F.lit(1)).alias("selected"))
    # One row per export file on both sides.
    summary = summary.join(F.broadcast(taken), "source_file", "left").select(
        "source_file", "legit_available", "quota", F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"))
    return chosen, summary
