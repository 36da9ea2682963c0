import hashlib
import re

from txguard.llm.exact_dedup import drop_copies, label_copies
from txguard.llm.key_filter import filter_of, with_hit

ROWS = [
    (1, "A b\tc", "x"), (2, "Abc", "x"), (3, "abc", None), (4, None, "x"), (5, "", "y"), (6, " \n", "y"),
    (7, "word " * 30000, "z"), (8, "word" * 30000, "z"), (9, "einzig  ", "z"), (9, "einzig  ", "z"),
    (None, "abc", "n"), (11, "a b c ", None), (12, "\U0001f600 ü", None), (13, "\U0001f600ü ", None),
]


def _expected(rows):
    digest = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for _, t, _ in rows]
    groups = {}
    for (i, t, _), d in zip(rows, digest):
        groups.setdefault(d, []).append((-len(t or ""), i is None, i or 0, i))
    return sorted(((i, min(groups[d])[3], len(groups[d]), i == min(groups[d])[3], d)
                   for (i, _, _), d in zip(rows, digest)), key=str)


def test_labels_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    assert sorted(map(tuple, label_copies(docs).collect()), key=str) == _expected(ROWS)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    stays = drop_copies(docs)
    assert stays.columns == docs.columns
    expected = {(i, k) for i, k, _, kept, _ in _expected(ROWS) if kept}
    assert sorted(r["doc_id"] for r in stays.collect()) == sorted(i for i, _ in expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert label_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_a_full_filter_still_finds_every_repeated_key(spark):
    keys = spark.range(4000).selectExpr("cast(id % 3900 as string) as k")
    for size in (256, 1 << 20):
        hits = with_hit(keys, "k", filter_of(keys, "k", at_least=2, size=size), size=size).where("hit")
        found = {r["k"] for r in hits.collect()}
        assert {str(i) for i in range(100)} <= found
        assert size == 256 or len(found) < 300
