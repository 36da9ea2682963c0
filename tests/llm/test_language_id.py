import math
import random

import numpy as np

from txguard.llm import language_id
from txguard.llm.language_id import code_lengths, learn_trees, tell_language


def _texts(n, seed):
    pick = random.Random(seed)
    letters = {"aa": "abcdeé", "bb": "abxyzü", "cc": "Жизньмр"}
    return [(i, " ".join("".join(pick.choices(letters[lang], k=pick.randint(1, 8))) for _ in range(pick.randint(8, 60))), lang)
            for i in range(n) for lang in [list(letters)[i % 3]]]


def test_held_out_texts_and_odd_rows(spark):
    sample = spark.createDataFrame(_texts(300, 1), "doc_id long, text string, lang string")
    rows = _texts(300, 2)
    odd = [(900, None), (901, ""), (902, "12 !? ..."), (903, "abcdeé " * 60000), (None, "é"), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string")
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in tell_language(docs, sample).collect()]
    assert len(got) == 306 and all(0 <= s <= 1 for _, _, s in got)
    found = {i: lang for i, lang, _ in got}
    assert [found[i] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert np.mean([found[i] == lang for i, _, lang in rows]) > 0.99
    assert {r["lang_pred"] for r in tell_language(docs, sample.limit(0)).collect()} == {"und"}
    assert tell_language(docs.limit(0), sample).count() == 0


def test_costs_equal_escape_by_escape_coding(spark):
    text = "abracadabra abba\tcad"
    sample = spark.createDataFrame([(text, "x")], "text string, lang string")
    _, trees = learn_trees(sample)
    stream = [32, 32, 32, *text.replace("\t", " ").encode()]

    def chance(context, s):
        follows = [stream[i] for i in range(3, len(stream)) if tuple(stream[i - len(context): i]) == context]
        kinds = len(set(follows))
        if s in follows:
            return follows.count(s) / (len(follows) + kinds)
        escape = kinds / (len(follows) + kinds) if follows else 1
        return escape * (chance(context[1:], s) if context else 1 / language_id.SYMBOLS)

    pick = random.Random(5)
    for _ in range(300):
        gram = pick.choices(b"abrcd x\xd0", k=4)
        cost = code_lengths(trees, np.array([int.from_bytes(bytes(gram), "big")]))[0, 0]
        assert math.isclose(cost, -math.log(chance(tuple(gram[:3]), gram[3])), rel_tol=1e-4)


def test_rare_scripts_keep_their_letters(spark):
    pick = random.Random(3)
    letters = {"latin": "abcdefghijklmnopqrstuvwxyz0123456789äöüßéèçñ", "one": "абвгде", "two": "жзийкл"}
    text = lambda lang: " ".join("".join(pick.choices(letters[lang], k=5)) for _ in range(30))
    sample = spark.createDataFrame([(text(lang), lang) for lang in ["latin"] * 300 + ["one", "two"] * 5], "text string, lang string")
    rows = [(i, text(lang), lang) for i, lang in enumerate(["one", "two", "latin"] * 20)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in tell_language(docs, sample).collect()}
    assert found == {i: lang for i, _, lang in rows}
