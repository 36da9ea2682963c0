"""Cleaning, feature, registry and profiling jobs over the export lines.

Each function takes a SparkSession and the folder holding the input tables
and returns the job's result. Nothing is collected: the caller decides how
the result is consumed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.operators import cleaning, features, profiling, registry
from txguard.sources import tables, workspace


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.txn_rows(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(_raw(spark, data_dir))


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_missing(cleaning.clean_lenient(_raw(spark, data_dir)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its eight numeric columns parsed from text."""
    return cleaning.coerce_numeric(_raw(spark, data_dir))


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line's transaction type, trimmed and upper-cased."""
    return cleaning.normalize_types(_raw(spark, data_dir))


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line's account names, trimmed with case kept."""
    return cleaning.normalize_accounts(_raw(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row key and copy count of each distinct normalised line."""
    return cleaning.dedupe_rows(_raw(spark, data_dir))


def dedupe_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """As dedupe_rows, with copies counted within one export file only."""
    return cleaning.dedupe_rows(_raw(spark, data_dir), per_file=True)


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training and scoring cleaner's output."""
    return _clean(spark, data_dir)


def clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration cleaner's output."""
    return cleaning.clean_lenient(_raw(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient rows with missing balances set to 0. The NULL counts before and after are written to
    ``out_dir/null_counts``."""
    lenient = workspace.materialize(cleaning.clean_lenient(_raw(spark, data_dir)))
    out = out_dir or workspace.job_dir(spark, "impute")
    cleaning.impute_report(lenient).coalesce(1).write.mode("overwrite").json(f"{out}/null_counts")
    return cleaning.impute_missing(lenient)


def impute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts before and after imputing, and the rows left."""
    return cleaning.impute_report(cleaning.clean_lenient(_raw(spark, data_dir)))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each lenient rule, in order, and rows left."""
    return cleaning.cleaning_report(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column at the raw, lenient and imputed stages."""
    return cleaning.null_profile(_raw(spark, data_dir))


def features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 training features of every clean row."""
    return features.features_base(_clean(spark, data_dir))


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 exploration features of every imputed row."""
    return features.features_basic(_imputed(spark, data_dir))


def registry_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-good senders and receivers of the clean table."""
    return registry.registry_build(_clean(spark, data_dir))


def registry_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry flags of every clean row against the stored registry."""
    return registry.registry_enrich(_clean(spark, data_dir), tables.prior_registry(spark, data_dir))


def registry_audit(spark: SparkSession, data_dir: str, min_entries: int = 1) -> DataFrame:
    """Readiness checks of the stored registry."""
    return registry.registry_audit(tables.prior_registry(spark, data_dir), min_entries)


def type_risk_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: fraud, unknown senders, balance errors and emptied senders.

    The registry is built from the same clean rows, so the clean table is
    computed once and shared by both branches of the plan.
    """
    clean = _clean(spark, data_dir)
    feats = features.with_base_features(clean)
    senders = registry.role_names(registry.registry_build(clean), "orig")
    flagged = registry.flag_membership(
        feats.select("type", "isFraud", "nameOrig", "has_orig_balance_error", "orig_account_emptied"),
        "nameOrig", senders, "_known")
    counts = flagged.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("isFraud").cast("bigint").alias("fraud"),
        F.count_if(F.col("_known") == 0).alias("sender_not_in_registry"),
        F.count_if(F.col("has_orig_balance_error") == 1).alias("sender_balance_error"),
        F.count_if(F.col("orig_account_emptied") == 1).alias("sender_emptied"))
    out = counts.withColumn("fraud_rate", profiling.rate(F.col("fraud"), F.col("rows")))
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_rate"), F.asc("type")))
    return out.select("type", "rows", "fraud", "fraud_rate", "sender_not_in_registry",
                      "sender_balance_error", "sender_emptied", rank.alias("rank"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_clean(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(_clean(spark, data_dir))


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.type_distribution(_clean(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(_clean(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary_approx(_clean(spark, data_dir))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_by_type(_clean(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_by_hour(_clean(spark, data_dir))


def fraud_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_by_flag(_clean(spark, data_dir))


def large_amount_count(spark: SparkSession, data_dir: str, limit: float = 200000.0) -> DataFrame:
    return profiling.large_amount_count(_clean(spark, data_dir), limit)


def balance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.balance_consistency(features.with_base_features(_clean(spark, data_dir)))


def diagnose_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.diagnose_transactions(features.with_base_features(_clean(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(features.with_base_features(_clean(spark, data_dir)))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_correlation(correlation_matrix(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_box_stats(_clean(spark, data_dir))


def distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_accounts_approx(_clean(spark, data_dir))
