import csv
import io
import os

import pytest

from txguard.operators import cleaning
from txguard.plans.datasets import read_csv_exports
from txguard.schema import BUSINESS_COLUMNS
from txguard.sources.csv_exports import list_export_files, read_export_lines, split_records

HEADER = " step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


def _line(i: int) -> list[str]:
    # Made-up transactions; lines 7, 14, ... (0-based) repeat the line before them.
    j = i - 1 if i and i % 7 == 0 else i
    return [str(1 + j % 30), "TRANSFER" if j % 3 else " cash_out ", f"{100 + j}.5", f"C{1000 + j}", "500.0", "0.0",
            f"M{2000 + j}", "0", "0", str(j % 2), "0"]


def _write(folder, name, lines):
    with open(folder / name, "w") as fh:
        fh.write(HEADER + "\n")
        for fields in lines:
            fh.write(",".join(fields) + "\n")


def test_lines_round_trip_with_exact_numbers(spark, tmp_path):
    want = {}
    for name, n in (("export-part-01-1.csv", 40), ("export-part-02-1.csv", 25)):
        rows = [_line(i) for i in range(n)]
        _write(tmp_path, name, rows)
        for k, fields in enumerate(rows):
            want[(name, k + 2)] = tuple(fields)
    (tmp_path / "notes.txt").write_text("not an export\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got_df = read_export_lines(spark, str(tmp_path))
        got = {(r["source_file"], r["line_no"]): tuple(r[c] for c in BUSINESS_COLUMNS) for r in got_df.collect()}
        keys = [r[0] for r in got_df.select("row_key").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want
    assert len(set(keys)) == len(keys)


def test_listing_includes_stray_files(spark, tmp_path):
    _write(tmp_path, "export-part-01-1.csv", [_line(0)])
    (tmp_path / "export-part-02-1.csv.crdownload").write_text("partial")
    names = {r["file_name"]: r["size_bytes"] for r in list_export_files(spark, str(tmp_path)).collect()}
    assert set(names) == {"export-part-01-1.csv", "export-part-02-1.csv.crdownload"}
    assert names["export-part-02-1.csv.crdownload"] == len("partial")


def test_read_lines_feed_the_cleaner(spark, tmp_path):
    _write(tmp_path, "export-part-01-1.csv", [_line(i) for i in range(14)])
    clean = cleaning.clean_strict(read_export_lines(spark, str(tmp_path)))
    # Of the fourteen lines, line 7 repeats line 6.
    assert clean.count() == 13
    assert {r["type"] for r in clean.collect()} == {"TRANSFER", "CASH_OUT"}


def test_records_are_split_as_quotes_say():
    text = 'a, b ,c\r\n\r\n1,"x, ""y""\nz",\n"",,\n\n"","q" r,s"t\r\n""\nlast,"open\n1,2'
    assert list(split_records(text)) == [
        (1, ["a", " b ", "c"], True), (3, ["1", 'x, "y"\nz', ""], True), (5, ["", "", ""], True),
        (7, ["", "q r", 's"t'], True), (8, [""], True), (9, ["last", "open\n1,2"], False)]
    assert list(split_records("")) == list(split_records("\n\r\n")) == []
    assert list(split_records("a,b\n1,")) == [(1, ["a", "b"], True), (2, ["1", ""], True)]


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    names = [c.strip() for c in HEADER.split(",")]
    made = [dict(zip(names, _line(i))) for i in range(3)]

    def text(columns, records):
        return "\n".join([",".join(columns), *records])

    other = [" memo ", *reversed(names), "amount"]
    files = {
        "x-part-1.csv": text(names, [",".join(r[c] for c in names) for r in made] + [",".join(["1"] * 12), "7, PAYMENT "]),
        "x-part-2.csv": text([f" {c}" for c in other], [",".join(['"a,\nb"', *[r[c] for c in reversed(names)], "0"]) for r in made]
                             + ['"never closed,1,2\n3,4']),
        "x-part-3.csv": text(names[1:], ["1,2"]), "x-part-4.csv": "", "x-part-5.csv.crdownload": text(names, ["1"]),
        "notes.csv": text(names, ["1"])}
    spark.createDataFrame(list(files.items()), "file_name string, content string").write.parquet(f"{tmp_path}/csv_exports.parquet")
    rows = read_csv_exports(spark, str(tmp_path), f"{tmp_path}/out", min_bytes=0)
    got = {(r["file_name"], r["record_no"]): {c: r[c] for c in names} for r in rows.collect()}
    want = {(f"x-part-{f}.csv", i + 1): r for f in (1, 2) for i, r in enumerate(made)}
    assert got == want | {("x-part-1.csv", 5): dict.fromkeys(names) | {"step": "7", "type": " PAYMENT "}}
    left_out = spark.read.parquet(f"{tmp_path}/out/quarantine").orderBy("file_name").collect()
    assert [(r["file_name"], r["record_no"], r["reason"]) for r in left_out] == [
        ("x-part-1.csv", 4, "too many fields"), ("x-part-2.csv", 4, "unclosed quote")]
    headers = {r["file_name"]: r["missing_columns"] for r in spark.read.parquet(f"{tmp_path}/out/headers").collect()}
    assert headers == {"x-part-3.csv": ["step"], "x-part-4.csv": names}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_exports_equal_a_plain_csv_reader(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {}
    for f in spark.read.parquet(f"{data_dir}/csv_exports.parquet").collect():
        if not f["file_name"].endswith(".csv") or "-part-" not in f["file_name"] or len(f["content"].encode()) < 65536:
            continue
        header, *records = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        header = [h.strip() for h in header]
        if set(BUSINESS_COLUMNS) <= set(header):
            for i, r in enumerate(records, 1):
                if len(r) <= len(header):
                    r += [""] * (len(header) - len(r))
                    want[f["file_name"], i] = tuple(r[header.index(c)] or None for c in BUSINESS_COLUMNS)
    got = {(r["file_name"], r["record_no"]): tuple(r)[2:] for r in read_csv_exports(spark, data_dir).collect()}
    assert got == want and len(got) > 1000
