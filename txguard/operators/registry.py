"""The registry of known-good accounts and membership flags against it.

The registry is a table of distinct ``(role, name)`` pairs: senders
(``orig``) and receivers (``dest``) seen in legitimate transactions. It grows
with the transaction table (one entry per distinct account), so it is never
force-broadcast. Membership is a left join against the distinct names of one
role. Adaptive execution broadcasts the names when their measured size is small;
otherwise it splits the rows of a name that stands in many of them, such as a
merchant that receives a large share of all payments (see ``per_name``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROLE_OF = {"nameOrig": "orig", "nameDest": "dest"}


def registry_entries(rows: DataFrame) -> DataFrame:
    """(role, name) pairs of the senders and receivers of the given rows."""
    return rows.select(F.explode(F.array(
        F.struct(F.lit("orig").alias("role"), F.col("nameOrig").alias("name")),
        F.struct(F.lit("dest").alias("role"), F.col("nameDest").alias("name")),
    )).alias("e")).select("e.role", "e.name").where(F.col("name").isNotNull())


def registry_build(clean: DataFrame) -> DataFrame:
    """Distinct senders and receivers of legitimate rows."""
    return registry_entries(clean.where(F.col("isFraud") == 0)).distinct()


def per_name(rows: DataFrame, *figures: Column) -> DataFrame:
    """Each ``name`` of ``rows`` that is not NULL, with figures over its rows, ready to be joined by name.

    Grouping by the name alone would let the join take over the partitioning of the names, and
    adaptive execution only splits the rows of a hot name where both sides are shuffled for the join.
    """
    named = rows.where(F.col("name").isNotNull()).withColumn("_hash", F.xxhash64("name"))
    return (named.groupBy("name", "_hash").agg(*figures) if figures else named.select("name", "_hash").distinct()).drop("_hash")


def role_names(registry: DataFrame, role: str) -> DataFrame:
    return per_name(registry.where(F.col("role") == role).select("name"))


def flag_membership(df: DataFrame, name_col: str, names: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag`` = 1 when ``name_col`` is one of ``names`` (distinct), else 0.

    The row count is unchanged: ``names`` holds each name once, and a NULL
    name never matches.
    """
    marked = names.select(F.col("name").alias("_member_name"), F.lit(1).alias("_member"))
    joined = df.join(marked, F.col(name_col) == F.col("_member_name"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_member"), F.lit(0))).drop("_member_name", "_member")


def add_registry_flags(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds orig_in_global_legit and dest_in_global_legit to rows with names."""
    out = flag_membership(df, "nameOrig", role_names(registry, "orig"), "orig_in_global_legit")
    return flag_membership(out, "nameDest", role_names(registry, "dest"), "dest_in_global_legit")


def registry_enrich(clean: DataFrame, registry: DataFrame) -> DataFrame:
    return add_registry_flags(clean.select("row_key", "nameOrig", "nameDest"), registry).select(
        "row_key", "orig_in_global_legit", "dest_in_global_legit")


def registry_lookup_pairs(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Known flags of each distinct (sender, receiver) pair of the records."""
    pairs = records.select("nameOrig", "nameDest").distinct()
    out = add_registry_flags(pairs, registry)
    return out.select("nameOrig", "nameDest",
                      F.col("orig_in_global_legit").alias("orig_known"),
                      F.col("dest_in_global_legit").alias("dest_known"))


def registry_merge(prior: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Union of a stored registry and new entries; ``is_new`` marks additions."""
    old = prior.select("role", "name").distinct().withColumn("_old", F.lit(1))
    new = new_entries.select("role", "name").distinct().withColumn("_new", F.lit(1))
    both = old.join(new, ["role", "name"], "full")
    return both.select("role", "name", F.when(F.col("_old").isNull(), 1).otherwise(0).alias("is_new"))


def registry_audit(registry: DataFrame, min_entries: int = 1) -> DataFrame:
    """Per role: entries, distinct, NULL and repeated names, and a ready verdict."""
    roles = registry.sparkSession.createDataFrame([("orig",), ("dest",)], "role string")
    counts = registry.groupBy("role").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
    )
    per_role = F.broadcast(roles).join(counts, "role", "left").select(
        "role",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("entries", "distinct_names", "null_names")])
    per_role = per_role.withColumn(
        "repeated_names", F.col("entries") - F.col("null_names") - F.col("distinct_names"))
    ok: Column = ((F.col("entries") >= min_entries) & (F.col("null_names") == 0)
                  & (F.col("repeated_names") == 0)).cast("int")
    # Two rows, one per role: the verdict is the minimum over both.
    verdict = F.min(ok).over(Window.partitionBy())
    return per_role.withColumn("ready", verdict)
