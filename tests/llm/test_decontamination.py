import random
import re

from txguard.llm import decontamination
from txguard.llm.decontamination import drop_leaked, find_leaks


def _shingles(text, width=5):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _cases():
    pick = random.Random(7)
    word = lambda: "".join(pick.choices("abcdeü", k=pick.randint(1, 4)))
    items = [(i, " ".join(word() for _ in range(pick.randint(5, 60)))) for i in range(60)]
    docs = []
    for i in range(240):
        words = [word() for _ in range(pick.randint(0, 300) if i % 40 else 30000)]
        own = items[i % 60][1].split()
        for _ in range(i % 5):  # some words of the item differ
            own[pick.randrange(len(own))] = "Other"
        if i % 3:
            words[len(words) // 2: len(words) // 2] = [w.encode().upper().decode() + "," for w in own]
        docs.append((i, " ".join(words), "x"))
    odd = [(900, None), (901, ""), (902, "two words"), (902, "two words"), (None, items[0][1] + " and more of it")]
    return docs + [(1000, None, None), (1001, "", None), (1002, "TWO, words!", None), docs[1]], items + odd


def test_matches_equal_brute_force(spark, monkeypatch):
    docs, items = _cases()
    sets = [(i, _shingles(t)) for i, t in dict.fromkeys(items)]
    expected = sorted(((d, i, len(s & own), len(s)) for d, t, _ in docs for own in [_shingles(t)]
                       for i, s in sets if s and len(s & own) >= 0.8 * len(s)), key=str)
    assert len(expected) > 60
    tables = (spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
              spark.createDataFrame(items, "item_id long, text string"))
    for chars in (10**6, 2000):  # one part and several
        monkeypatch.setattr(decontamination, "PART_CHARS", chars)
        found = find_leaks(*tables)
        assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == expected
        stays = drop_leaked(*tables)
        leaked = {d for d, *_ in expected}
        assert stays.columns == tables[0].columns
        assert sorted(r["doc_id"] for r in stays.collect()) == sorted(d for d, *_ in docs if d not in leaked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert drop_leaked(docs, none).count() == 1
    assert find_leaks(docs.where("doc_id > 1"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
