import random
from collections import Counter

import pytest

from txguard.llm import suffix_dedup as dedup


def _expected(texts):
    size = dedup.LENGTH
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i: i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if count[text[i: i + size]] > 1:
                gone[i: i + size] = [True] * size
        spans = [i for i in range(len(text)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(spans)))
    return out


def _made_up():
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdeü", k=pick.randint(1, 8))) for _ in range(60)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage, phrase = prose(60), prose(12)
    texts = [prose(pick.randint(0, 200)) for _ in range(25)]
    texts += [prose(pick.randint(0, 30)) + passage[pick.randint(0, 60):] + prose(20) for _ in range(25)]
    texts += [prose(9) + phrase + prose(9) + phrase for _ in range(20)] + [texts[3]] * 3
    for _ in range(20):  # near copies
        text = list(pick.choice(texts[:25]))
        for _ in range(pick.randint(1, 4)):
            text[pick.randint(0, max(len(text) - 1, 0)): 0] = pick.choice("xyz")
        texts.append("".join(text))
    return texts + [None, "", "x" * 199, "y" * 200, "y" * 199, "ab" * 150, "z" * 900, "q" * 200, "q" * 201, "ü" * 130]


@pytest.mark.parametrize("most,part", [(4096, 1 << 18), (5, 1 << 18), (4096, 150)])
def test_repeats_equal_a_full_comparison(spark, monkeypatch, most, part):
    monkeypatch.setattr(dedup, "MOST", most)
    monkeypatch.setattr(dedup, "_PART", part)
    texts = _made_up()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r["doc_id"]: (bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]))
           for r in dedup.find_repeats(table).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


def test_repeated_rows_and_ids(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=400))
    rows = [(1, text), (1, text), (1, "other"), (None, text[:250]), (None, None), (2, text[150:] + "!")]
    got = [bytes(r["kept"]) for r in dedup.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy(
        "doc_id", "text").collect()]
    assert sorted(got) == [b"", b"", b"", b"", b"!", b"other"]


def test_texts_of_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(dedup, "_prefix_hashes", lambda text: dedup.np.zeros(len(text) + 1, dtype=dedup.np.uint64))
    texts = [b"abcd", b"abxd", b"ab", b"b", b"abcd"]
    order = dedup._Order(texts)
    assert [texts[i] for i in order.order] == sorted(texts) and order.common(0, 1) == 2


def test_empty_table(spark):
    assert dedup.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
