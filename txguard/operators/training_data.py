"""The balanced, featured training table built from complete export files.

All fraud rows are kept; legitimate rows are chosen per export file in
proportion to the file's legitimate rows (``sampling.balance_across_parts``).
Features are derived after sampling, so only chosen rows pay for them. The
registry flags come from a registry of every legitimate kept row of the
complete files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.operators import registry as reg
from txguard.operators.features import features_base
from txguard.operators.sampling import balance_across_parts
from txguard.schema import DEFAULT_SEED, REGISTRY_FLAGS
from txguard.sources.workspace import stored

DATASET_KEYS = ("row_key",)


def ratio_text(ratio: float) -> str:
    if ratio == 1:
        return "50/50"
    r = int(ratio) if float(ratio).is_integer() else ratio
    return f"{r}:1"


def build_training_dataset(kept: DataFrame, files: list[str], ratio: float = 1.0,
                           seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (dataset, balance report, registry) for the kept lines of ``files``."""
    fraud = kept.where(F.col("isFraud") == 1)
    legit_chosen, per_file = balance_across_parts(kept, files, ratio, seed)
    chosen = fraud.unionByName(legit_chosen)
    # The flags, the report and the caller read the registry: build it once.
    registry = stored(reg.registry_build(kept))
    flagged = reg.add_registry_flags(chosen, registry)
    dataset = features_base(flagged, extra=tuple(REGISTRY_FLAGS))
    report = balance_report(kept, per_file, registry, files, ratio)
    return dataset, report, registry


def balance_report(kept: DataFrame, per_file: DataFrame, registry: DataFrame, files: list[str],
                   ratio: float) -> DataFrame:
    """One row: rows available and chosen per class, ratio, files used, registry sizes."""
    classes = kept.agg(F.count_if(F.col("isFraud") == 1).alias("fraud_available"),
                       F.count_if(F.col("isFraud") == 0).alias("legit_available"))
    chosen = per_file.agg(F.coalesce(F.sum("selected"), F.lit(0)).cast("bigint").alias("legit_selected"))
    sizes = registry.agg(F.count_if(F.col("role") == "orig").alias("registry_orig"),
                         F.count_if(F.col("role") == "dest").alias("registry_dest"))
    # Each side is a single-row aggregate.
    one = classes.join(chosen, how="inner", on=F.lit(True)).join(sizes, how="inner", on=F.lit(True))
    return one.select(
        "fraud_available", "legit_available", F.col("fraud_available").alias("fraud_selected"),
        "legit_selected", (F.col("fraud_available") + F.col("legit_selected")).alias("total_selected"),
        F.lit(ratio_text(ratio)).alias("ratio_text"),
        F.array(*[F.lit(f) for f in sorted(files)]).cast("array<string>").alias("files_used"),
        "registry_orig", "registry_dest")
