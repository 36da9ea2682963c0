"""Turns raw documents into a clean, mixed training corpus, stage by stage.

Each stage reads what the one before it wrote. A run that is given a name can be started
again after a failure: stages that it finished are not repeated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txguard.llm.decontamination import drop_leaked
from txguard.llm.exact_dedup import drop_copies
from txguard.llm.jaccard_join import drop_near_copies
from txguard.llm.source_mixing import mix_documents
from txguard.llm.toxicity import drop_toxic, labelled_texts
from txguard.sources.exports import table_exists
from txguard.sources.workspace import job_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels table doesn't find toxic."""
    return drop_toxic(docs, labelled_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in training order, with their place in the mix."""
    return mix_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_by_source),
]


def run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The documents of ``data_dir`` after all stages. With the ``run_id`` of a run that
    failed, it goes on where that run stopped; a new folder needs a new one."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), job_dir(spark, "corpus", run_id)
    for name, stage in STAGES:
        if not table_exists(spark, f"{folder}/{name}_done", "json"):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
            spark.range(1).write.mode("overwrite").json(f"{folder}/{name}_done")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
