"""Reading raw CSV export files, each by its own header.

Exports differ in the order of their columns, in white space around names, in quoting and in
line ends, and some have columns of their own. A file is read whole by one task, because only
its beginning tells whether a line break stands inside quotes; files are at most a few hundred
megabytes, and there are many of them.

``export_records`` gives one row for each record, good or not, and one for each header.
``read_export_lines`` gives the records of a folder in the layout that the cleaning jobs read.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txguard.schema import BUSINESS_COLUMNS, EXPORT_MARKER, EXPORT_SUFFIX

# A field with the comma or line end after it; an opening quote without a closing one takes the rest.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"([^,\n]*?)|"((?:[^"]|"")*)\Z|([^,\n]*?))(,|\r?\n|\Z)')
_ROWS = 20_000
_RECORDS = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("line_no", pa.int64()),
                      *[(c, pa.string()) for c in BUSINESS_COLUMNS],
                      ("reason", pa.string()), ("fields", pa.list_(pa.string()))])


def split_records(content: str) -> Iterator[tuple[int, list[str], bool]]:
    """Line number, fields and whether all quotes are closed, for each record of a file; empty lines are skipped."""
    fields, line, start, at = [], 1, 1, 0
    while at < len(content):
        found = _FIELD.match(content, at)
        quoted, rest, open_quote, plain, end = found.groups()
        if quoted is not None:
            fields.append(quoted.replace('""', '"') + rest)
        else:
            fields.append(plain if open_quote is None else open_quote.replace('""', '"'))
        line += content.count("\n", at, found.end())
        at = found.end()
        if end == "," and at < len(content):
            continue
        if end == ",":
            fields.append("")  # the file ends right after a comma
        if len(fields) > 1 or plain != "":
            yield start, fields, open_quote is None
        fields, start = [], line


def _file_records(name: str, content: str) -> Iterator[dict]:
    records = split_records(content.removeprefix("\ufeff"))
    _, header, _ = next(records, (1, [], True))
    names = [h.strip() for h in header]
    place = {c: names.index(c) for c in BUSINESS_COLUMNS if c in names}
    missing = [c for c in BUSINESS_COLUMNS if c not in place]
    yield {"file_name": name, "record_no": 0, "line_no": 1, "reason": "missing columns" if missing else None, "fields": missing}
    if missing:
        return
    for number, (line, fields, closed) in enumerate(records, 1):
        row = {"file_name": name, "record_no": number, "line_no": line}
        if not closed or len(fields) > len(names):
            yield row | {"reason": "too many fields" if closed else "unclosed quote", "fields": fields}
        else:
            yield row | {c: fields[i] or None for c, i in place.items() if i < len(fields)}


def export_records(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (file_name, content), with ``record_no`` from 1 and the line it starts in.

    Fields keep their text; empty and missing ones are NULL. A record that cannot be trusted has a
    ``reason``, and its ``fields`` as they stand. Record 0 tells of the header: with a ``reason``, the
    file lacks the columns named in ``fields``, and none of its records are read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                held = []
                for record in _file_records(name.as_py(), content.as_py() or ""):
                    held.append(record)
                    if len(held) == _ROWS:
                        yield pa.RecordBatch.from_pylist(held, _RECORDS)
                        held = []
                yield pa.RecordBatch.from_pylist(held, _RECORDS)

    texts = ", ".join(f"`{c}` string" for c in BUSINESS_COLUMNS)
    return files.select("file_name", "content").mapInArrow(
        read, f"file_name string, record_no long, line_no long, {texts}, reason string, fields array<string>")


def is_complete(size: Column, min_bytes: int) -> Column:
    """Whether ``file_name`` names an export part that was downloaded to its end."""
    name = F.col("file_name")
    return name.endswith(EXPORT_SUFFIX) & name.contains(EXPORT_MARKER) & (size >= min_bytes)


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, size_bytes, modified_at) of every file in ``folder``; contents are not read."""
    files = spark.read.format("binaryFile").load(folder.rstrip("/"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def read_export_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of every ``.csv`` file in ``folder``."""
    text = spark.read.option("pathGlobFilter", "*.csv").text(folder.rstrip("/"), wholetext=True)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Good records of the folder's CSV parts with text columns, file, line number and a unique key."""
    files = read_export_texts(spark, folder)
    # One row per file, numbered in one small task.
    numbers = files.select("file_name").withColumn("_no", F.row_number().over(Window.orderBy("file_name")).cast("long"))
    good = export_records(files).where("record_no > 0 AND reason IS NULL").join(numbers, "file_name")
    return good.select((F.col("_no") * F.lit(1 << 32) + F.col("line_no")).alias("row_key"), F.col("file_name").alias("source_file"),
                       F.col("line_no").cast("int").alias("line_no"), *BUSINESS_COLUMNS)
