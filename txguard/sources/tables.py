"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Readers select the columns a job needs, so the scan prunes everything else.
"""

from pyspark.sql import DataFrame, SparkSession

TXN_ROWS = "txn_rows"
TXN_FILES = "txn_files"
PRIOR_REGISTRY = "prior_registry"
HOLDOUT_SCORES = "holdout_scores"
SCORE_REQUESTS = "score_requests"
CSV_EXPORTS = "csv_exports"

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# The JVM only interprets longer methods, which is several times slower.
COMPILED_METHOD_BYTES = 8000

TXN_ROW_COLUMNS = [
    "row_key", "source_file", "line_no", "step", "type", "amount", "nameOrig",
    "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def compile_all_code(spark: SparkSession) -> None:
    """Has Spark split up generated methods that are too long for the JVM to compile.

    Parsing all text columns of a line in one step needs such methods. A lower limit of the session's own stays.
    """
    if int(spark.conf.get(METHOD_LIMIT)) > COMPILED_METHOD_BYTES:
        spark.conf.set(METHOD_LIMIT, COMPILED_METHOD_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    compile_all_code(spark)
    return spark.read.parquet(table_path(data_dir, name))


def txn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines: load key, file, line number and text columns."""
    df = read_table(spark, data_dir, TXN_ROWS)
    check_columns(df, TXN_ROW_COLUMNS, TXN_ROWS)
    return df.select(*TXN_ROW_COLUMNS)


def txn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, TXN_FILES)
    check_columns(df, ["file_name", "size_bytes", "modified_at"], TXN_FILES)
    return df.select("file_name", "size_bytes", "modified_at")


def prior_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, PRIOR_REGISTRY)
    check_columns(df, ["role", "name"], PRIOR_REGISTRY)
    return df.select("role", "name")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, HOLDOUT_SCORES)
    cols = ["row_key", "model", "candidate", "split", "isFraud", "p"]
    check_columns(df, cols, HOLDOUT_SCORES)
    return df.select(*cols)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SCORE_REQUESTS)
    cols = ["request_id", "received_at", "channel", "body"]
    check_columns(df, cols, SCORE_REQUESTS)
    return df.select(*cols)


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, CSV_EXPORTS)
    check_columns(df, ["file_name", "content"], CSV_EXPORTS)
    return df.select("file_name", "content")


def check_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")
