import random

import pytest

from txguard.llm import jaccard_join
from txguard.llm.components import components
from txguard.llm.jaccard_join import drop_near_copies, similar_sets


def _set(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _brute(rows, width, percent):
    sets = [_set(t, width) for _, t in rows]
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                top[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted(((d, len(sets[i]), least.get(find(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str)


def _docs(seed, n=260):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefü", k=pick.randint(1, 3)))
    passage = [word() for _ in range(40)]
    texts = [[word() for _ in range(pick.choice((1, 2, 4, 30, 120, 200)))] for _ in range(12)]
    rows = []
    for i in range(n):  # chains of edits, so that components are wider than their links
        words = list(pick.choice(texts[-20:]))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = word()
        texts.append(words)
        rows.append((pick.randrange(10**6), " ".join(words + passage * (i % 7 == 0)).title() if i % 2 else " ".join(words)))
    long = [word() for _ in range(30000)]
    return rows + [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE\t"), (9, "ONE\t"), (None, "one"), (None, "zz zz zz q"),
                   (10, " ".join(long)), (11, " ".join(long[:-900]))]


@pytest.mark.parametrize("seed,width,percent,block", [(1, 3, 90, 1 << 21), (2, 5, 80, 1 << 21), (3, 3, 70, 3000)])
def test_components_equal_brute_force(spark, monkeypatch, seed, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", block)
    rows = _docs(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_sets(docs, width, percent).collect()), key=str) == _brute(rows, width, percent)


def test_one_document_of_each_component_stays(spark):
    same = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    docs = spark.createDataFrame([(3, same, "x"), (1, same + " 1", "y"), (2, "other words", None), (4, None, None)],
                                 "doc_id long, text string, id string")
    stays = drop_near_copies(docs)
    assert stays.columns == docs.columns
    assert sorted(r["doc_id"] for r in stays.collect()) == [1, 2, 4]
    assert drop_near_copies(docs.where("doc_id > 9")).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    same = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(1, same), (1, same + " 1"), (1, "a wholly different text of some length"), (2, same + " 2"),
            (None, "k l m n o p q r s t u v w x y z a b c d e f g"), (None, "k l m n o p q r s t u v w x y z a b c d e f g h"),
            (None, None), (3, "short")]
    stays = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(stays) == 5
    assert sorted(str(r["doc_id"]) for r in stays) == ["1", "1", "3", "None", "None"]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (900, 101)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in [*range(100, 160), 900]} | {500: 500}
