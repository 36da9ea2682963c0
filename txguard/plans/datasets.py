"""Jobs that load export files and build, sample, split and store datasets.

Jobs that store results write under ``<work root>/txguard/<job>/...`` (see
``sources.workspace``) unless given an output folder.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.parsing import parse_number
from txguard.operators import cleaning, features, registry, sampling, scaling
from txguard.operators.ranking import rank_within
from txguard.operators.training_data import build_training_dataset as build_dataset
from txguard.schema import (BUSINESS_COLUMNS, COMPLETE_CSV_BYTES, COMPLETE_EXPORT_BYTES, DEFAULT_SEED, FULL_FEATURES,
                            REGISTRY_FLAGS, SCALED_FEATURES)
from txguard.sources import csv_exports, exports, tables, versions, workspace
from txguard.sources.registry_store import read_registry, store_registry


def _stable_id(*parts) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def inputs_id(spark: SparkSession, data_dir: str) -> str:
    """A name for the complete export files of a folder. It changes when one is added, replaced or removed."""
    files = tables.txn_files(spark, data_dir).where(csv_exports.is_complete(F.col("size_bytes"), COMPLETE_EXPORT_BYTES))
    mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name", "size_bytes", "modified_at"))).first()
    return _stable_id(data_dir, *mark)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(tables.txn_rows(spark, data_dir))


def discover_parts(spark: SparkSession, data_dir: str, min_bytes: int = COMPLETE_EXPORT_BYTES) -> DataFrame:
    """Complete export files of the folder listing, in name order."""
    return exports.discover_parts(tables.txn_files(spark, data_dir), min_bytes)


def read_csv_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     min_bytes: int = COMPLETE_CSV_BYTES) -> DataFrame:
    """One row of text for each good record of the complete raw CSV files.

    Writes three tables under ``out_dir``: ``records``, everything read from the files;
    ``headers``, the files that lack a column, with its name; and ``quarantine``, the
    records left out, with the reason.
    """
    out = out_dir or workspace.job_dir(spark, "csv_exports")
    files = tables.csv_exports(spark, data_dir).where(csv_exports.is_complete(F.octet_length("content"), min_bytes))
    csv_exports.export_records(files).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    bad = F.col("reason").isNotNull()
    records.where(bad & (F.col("record_no") == 0)).select("file_name", F.col("fields").alias("missing_columns")).write.mode(
        "overwrite").parquet(f"{out}/headers")
    records.where(bad & (F.col("record_no") > 0)).select("file_name", "record_no", "line_no", "reason", "fields").write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    return records.where(~bad & (F.col("record_no") > 0)).select("file_name", "record_no", *BUSINESS_COLUMNS)


def ingest_txn_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads complete export files into typed and quarantine tables; returns both."""
    out = out_dir or workspace.job_dir(spark, "ingest")
    return exports.ingest_txn_exports(spark, tables.txn_rows(spark, data_dir), tables.txn_files(spark, data_dir), out)


def registry_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry straight from the raw lines of complete files: no cleaning, no trimming."""
    names = exports.complete_file_names(tables.txn_files(spark, data_dir))
    lines = exports.lines_of(tables.txn_rows(spark, data_dir), names)
    legit = lines.where(parse_number("isFraud") == 0)
    return registry.registry_entries(legit).distinct()


def _kept(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    files = tables.txn_files(spark, data_dir)
    names = exports.complete_file_names(files)
    return exports.kept_lines(exports.lines_of(tables.txn_rows(spark, data_dir), names)), names


def dataset_dir(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED) -> str:
    """The stored training dataset's folder for these inputs and settings."""
    return workspace.job_dir(spark, "training_dataset", _stable_id(inputs_id(spark, data_dir), ratio, seed))


def write_training_dataset(spark: SparkSession, kept: DataFrame, names: list[str], out_dir: str, ratio: float, seed: int) -> str:
    """Builds the dataset from kept lines and stores it with its balance report and registry; returns its folder."""
    # The kept lines feed the counts, the sampling and the registry: store them once.
    dataset, report, reg = build_dataset(workspace.stored(kept), names, ratio, seed)
    folder = versions.new_version(out_dir)
    dataset.write.parquet(f"{folder}/dataset")
    report.coalesce(1).write.json(f"{folder}/balance_report")
    store_registry(reg, f"{folder}/registry")
    versions.publish(spark, out_dir, folder)
    return folder


def _training_folder(spark: SparkSession, data_dir: str, ratio: float, seed: int, force: bool, out_dir: str | None) -> str:
    out = out_dir or dataset_dir(spark, data_dir, ratio, seed)
    stored = None if force else versions.current(spark, out)
    if stored and set(REGISTRY_FLAGS) <= set(spark.read.parquet(f"{stored[0]}/dataset").columns):
        return stored[0]
    kept, names = _kept(spark, data_dir)
    return write_training_dataset(spark, kept, names, out, ratio, seed)


def build_training_dataset(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED,
                           force: bool = False, out_dir: str | None = None) -> DataFrame:
    """Balanced, featured training rows of the complete files.

    They are stored for these files, ratio and seed, and built again if ``force`` is given or
    the stored ones lack a registry flag. An ``out_dir`` of the caller's own is not tied to files.
    """
    return spark.read.parquet(f"{_training_folder(spark, data_dir, ratio, seed, force, out_dir)}/dataset")


def cached_dataset(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED,
                   force: bool = False, out_dir: str | None = None) -> DataFrame:
    """The stored training dataset when usable, else rebuilt and stored."""
    return build_training_dataset(spark, data_dir, ratio, seed, force, out_dir)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return cached_dataset(spark, data_dir)


def training_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry(spark, f"{_training_folder(spark, data_dir, 1.0, DEFAULT_SEED, False, None)}/registry")


def balance_report(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class counts available and chosen, ratio, files used and registry sizes."""
    kept, names = _kept(spark, data_dir)
    kept = workspace.stored(kept)
    _, report, _ = build_dataset(kept, names, ratio, seed)
    return report


def balance_across_parts(spark: SparkSession, data_dir: str, ratio: float = 1.0,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Legitimate rows available, quota and chosen per complete export file."""
    kept, names = _kept(spark, data_dir)
    kept = workspace.stored(kept)
    _, summary = sampling.balance_across_parts(kept, names, ratio, seed)
    return summary


def balance_classes(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    clean = workspace.materialize(_clean(spark, data_dir))
    return sampling.balance_classes(clean, ratio, seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100000, seed: int = DEFAULT_SEED) -> DataFrame:
    clean = workspace.materialize(_clean(spark, data_dir).select("row_key"))
    return sampling.sample_rows(clean, n, seed)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.shuffle_rows(_clean(spark, data_dir), seed)


def random_undersample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    clean = workspace.materialize(_clean(spark, data_dir).select("row_key", "isFraud"))
    return sampling.random_undersample(clean, seed)


def head_rows(spark: SparkSession, data_dir: str, n: int = 200000) -> DataFrame:
    """The first n lines in (source_file, line_no) order with their position.

    Lines are ranked within (file, block of 4096 line numbers); only blocks
    that start before position n are ranked at all.
    """
    raw = tables.txn_rows(spark, data_dir).select("row_key", "source_file", "line_no")
    block = F.struct(F.col("source_file"), F.floor(F.col("line_no") / F.lit(4096)))
    ranked = rank_within(raw, [], [F.col("source_file"), F.col("line_no"), F.col("row_key")], block,
                         "position", limit=n)
    return ranked.where(F.col("position") <= n).select("row_key", F.col("position").cast("bigint"),
                                                       "source_file", "line_no")


def _split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.stratified_split(training_dataset(spark, data_dir), seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact stratified test / validation / fit assignment of the training rows."""
    return _split(spark, data_dir, seed).select("row_key", "isFraud", "split")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _split(spark, data_dir)
    counts = s.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                    F.coalesce(F.sum("isFraud"), F.lit(0)).cast("bigint").alias("fraud"))
    splits = spark.createDataFrame([("fit",), ("validation",), ("test",)], "split string")
    # Three split names on one side, at most three rows on the other.
    out = F.broadcast(splits).join(counts, "split", "left")
    rows, fraud = F.coalesce("rows", F.lit(0)), F.coalesce("fraud", F.lit(0))
    return out.select("split", rows.cast("bigint").alias("rows"), fraud.cast("bigint").alias("fraud"),
                      F.coalesce(F.round(F.try_divide(fraud * 100.0, rows), 2), F.lit(0.0)).alias("fraud_pct"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.stratified_folds(training_dataset(spark, data_dir), k, seed).select("row_key", "isFraud", "fold")


def standard_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 17 continuous features of every clean row, standardised over all rows.

    The fitted mean and scale per column are stored beside the result.
    """
    feats = workspace.materialize(features.features_base(_clean(spark, data_dir)))
    stats = scaling.fit_scaler(feats)
    out = out_dir or workspace.job_dir(spark, "scaler")
    stats.coalesce(1).write.mode("overwrite").parquet(f"{out}/scaler")
    values = scaling.scaler_values(spark.read.parquet(f"{out}/scaler"))
    return scaling.apply_scaler(feats, values).select("row_key", *SCALED_FEATURES)


def write_feature_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes scaled train and test tables with labels, scaler state and registry; reads them back."""
    out = out_dir or workspace.job_dir(spark, "feature_datasets")
    split = _split(spark, data_dir)
    train = split.where(F.col("split") != "test")
    stats = scaling.fit_scaler(train)
    stats.coalesce(1).write.mode("overwrite").parquet(f"{out}/scaler")
    values = scaling.scaler_values(spark.read.parquet(f"{out}/scaler"))
    scaled = scaling.apply_scaler(split, values).select("row_key", "split", "isFraud", *FULL_FEATURES)
    scaled.where(F.col("split") != "test").write.mode("overwrite").parquet(f"{out}/train")
    scaled.where(F.col("split") == "test").write.mode("overwrite").parquet(f"{out}/test")
    store_registry(training_registry(spark, data_dir), f"{out}/registry")
    return spark.read.parquet(f"{out}/train").unionByName(spark.read.parquet(f"{out}/test"))


def registry_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replaces the stored registry with the prior registry and reads it back."""
    out = out_dir or workspace.job_dir(spark, "registry_store")
    store_registry(tables.prior_registry(spark, data_dir), f"{out}/registry")
    return read_registry(spark, f"{out}/registry")


def refresh_account_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges legitimate accounts of the clean rows into the prior registry and stores it.

    The stored table is audited after writing; an audit that is not ready
    fails the job.
    """
    out = out_dir or workspace.job_dir(spark, "registry_refresh")
    prior = tables.prior_registry(spark, data_dir)
    merged = registry.registry_merge(prior, registry.registry_build(_clean(spark, data_dir)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("role").parquet(f"{out}/registry")
    stored = spark.read.parquet(f"{out}/registry").select("role", "name", "is_new")
    audit = registry.registry_audit(stored.select("role", "name"))
    if audit.where(F.col("ready") == 0).count() > 0 and stored.limit(1).count() > 0:
        raise ValueError(f"stored registry at {out}/registry failed its audit")
    return stored
