import os

from pyspark.sql import functions as F
from txguard.plans.training import deployed_bundle
from txguard.sources import tables
from txguard.streaming.monitor import read_monitor, start_monitor
from txguard.streaming.scoring import read_stream_output, start_scoring_stream


def test_a_log_in_many_files_takes_few_batches(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bundle = deployed_bundle(spark, data_dir)
    requests = tables.score_requests(spark, data_dir)
    source, out = str(tmp_path / "log"), tmp_path / "out"
    requests.repartition(12, "request_id").write.parquet(source)
    start_scoring_stream(spark, source, str(out / "scores"), bundle).awaitTermination()
    start_monitor(spark, source, str(out / "monitor"), bundle).awaitTermination()
    assert len(list((out / "scores" / "scored").glob("batch=*"))) == len(list((out / "monitor" / "sums").glob("batch=*"))) == 1
    ids = requests.select("request_id").distinct().count()
    assert read_stream_output(spark, str(out / "scores")).select("request_id").distinct().count() == ids
    assert read_monitor(spark, str(out / "monitor")).agg(F.sum("requests")).first()[0] == ids
