"""Stored datasets and models follow their export files, and new versions take over at once."""

from pyspark.sql import functions as F

from txguard.plans import datasets, training
from txguard.sources import tables, versions


def test_the_last_published_version_is_current(spark, tmp_path):
    path = f"{tmp_path}/result"
    assert versions.current(spark, path) is None
    one, two = versions.new_version(path), versions.new_version(path)
    versions.publish(spark, path, one, {"n": 1})
    assert versions.current(spark, path) == (one, {"n": 1})
    spark.range(3).write.parquet(f"{two}/part")  # written, not yet published
    assert versions.current(spark, path) == (one, {"n": 1})
    versions.publish(spark, path, two)
    assert versions.current(spark, path) == (two, {})


def test_a_new_export_file_gives_new_rows_and_a_new_model(spark, tiny, tmp_path):
    data = str(tmp_path / "data")
    lines, files = tables.txn_rows(spark, tiny), tables.txn_files(spark, tiny)

    def write(extra):
        more = lines.where("isFraud IN (\'0\', \'1\')").withColumns({"row_key": F.col("row_key") + 10**9, "source_file": F.lit("z-part-99-1.csv")})
        listed = files.orderBy("file_name").where(F.col("file_name").endswith(".csv")).limit(1).withColumns(
            {"file_name": F.lit("z-part-99-1.csv"), "size_bytes": F.lit(200 * 2**20)})
        for name, table in (("txn_rows", lines.unionByName(more) if extra else lines), ("txn_files", files.unionByName(listed) if extra else files)):
            table.write.mode("overwrite").parquet(f"{data}/{name}.parquet")

    write(extra=False)
    first, model = datasets.cached_dataset(spark, data), training.deployment_dir(spark, data)
    keys = {r[0] for r in first.select("row_key").collect()}
    assert datasets.build_training_dataset(spark, data).inputFiles() == first.inputFiles()
    assert datasets.build_training_dataset(spark, data, force=True).inputFiles() != first.inputFiles()
    assert first.count() == len(keys)  # the old version can still be read
    write(extra=True)
    again = {r[0] for r in datasets.cached_dataset(spark, data).select("row_key").collect()}
    assert any(k >= 10**9 for k in again) and not any(k >= 10**9 for k in keys)
    assert training.deployment_dir(spark, data) != model
