import math

from pyspark.sql import functions as F

from txguard.functions.parsing import normalize_name, normalize_type, parse_number, parse_whole_int

# Made-up export cells covering padding, exponents, words and non-ASCII digits.
CELLS = [
    ("12.5", 12.5), (" 12.5 ", 12.5), (" 7 ", 7.0), ("\t-3\n", -3.0), ("+.5", 0.5),
    ("5.", 5.0), ("1e3", 1000.0), ("2.5E-1", 0.25), ("", None), ("   ", None), (None, None),
    ("NaN", None), ("inf", None), ("1d", None), ("0x10", None), ("1 2", None), ("١٢", None),
    ("--1", None), ("1e", None), (".", None), ("0X1F1", None), ("0x1p3", None), ("7\x01", None), ("\x1f7", None),
]


def test_parse_number_matches_expected(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CELLS)], "i int, c string")
    got = dict(df.select("i", parse_number("c").alias("v")).collect())
    for i, (cell, want) in enumerate(CELLS):
        assert got[i] == want or (want is not None and got[i] is not None and math.isclose(got[i], want)), cell


def test_parse_whole_int_keeps_only_whole_numbers(spark):
    cells = [("1", 1), (" 0 ", 0), ("1.0", 1), ("10e-1", 1), ("0.5", None), ("x", None), (None, None),
             ("3000000000", None)]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cells)], "i int, c string")
    got = dict(df.select("i", parse_whole_int("c").alias("v")).collect())
    assert [got[i] for i in range(len(cells))] == [w for _, w in cells]


def test_names_and_types_trim_unicode_space(spark):
    df = spark.createDataFrame([(" C12 ", " transfer\t"), (None, None)], "n string, t string")
    rows = df.select(normalize_name("n").alias("n"), normalize_type("t").alias("t")).collect()
    assert (rows[0].n, rows[0].t) == ("C12", "TRANSFER")
    assert (rows[1].n, rows[1].t) == (None, "NAN")
