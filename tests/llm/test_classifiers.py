"""Texts and labels here are made up for the tests."""

import random
import zlib

import numpy as np

from txguard.llm.quality import class_prior, fit_scorer, quality_scores, score_quality
from txguard.llm.text_features import FEATURES, blocks, describe
from txguard.llm.toxicity import drop_toxic, score_toxicity, toxicity_scores


def _tables(spark, folder, n=3000):
    pick = random.Random(3)
    plain = ["".join(pick.choices("abcdefghilmnoprstuü", k=pick.randint(2, 9))) for _ in range(800)]
    docs, labels = [], []
    for i in range(n):
        words = pick.choices(plain, k=pick.randint(20, 200))
        toxic, good = i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(pick.randint(3, 8)):
                words[pick.randrange(len(words))] = "grumpf" + pick.choice(plain)[:3]
        text = " ".join(words)
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join([words[0]] * len(words))
        docs.append((i, text))
        labels.append((i, int(good), int(toxic) if i % 8 else 0))
    docs += [(n, None), (n + 1, ""), (n + 2, "x" * 300_000), (None, "some text"), (3, docs[3][1])]
    labels += [(n, None, None), (None, 1, 0), labels[3]]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, {i: (q, t) for i, q, t in labels if i is not None}


def test_held_out_accuracy(spark, tmp_path):
    docs, labels = _tables(spark, tmp_path)
    for query, place, cut in ((quality_scores, 0, 0.3), (toxicity_scores, 1, 0.5)):
        rows = query(spark, str(tmp_path)).collect()
        assert sorted((r["doc_id"] for r in rows), key=str) == sorted((i for i, _ in docs), key=str)
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= cut) for r in rows)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows if r["doc_id"] is not None)
        held = [r for r in rows if r["held_out"] and labels.get(r["doc_id"], (None, None))[place] is not None]
        assert len(held) > 400
        assert np.mean([r["predicted"] == labels[r["doc_id"]][place] for r in held]) > 0.95


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a text", "s"), (None, None, None)], "doc_id long, text string, row string")
    labelled = docs.selectExpr("doc_id", "text", "1 as toxic")
    assert [r["score"] for r in score_toxicity(docs, labelled.limit(0), ["doc_id"]).collect()] == [0.0, 0.0]
    assert drop_toxic(docs, labelled).columns == docs.columns
    assert drop_toxic(docs, labelled).count() == 2
    assert [r["score"] for r in score_quality(docs, docs.limit(0), docs).collect()] == [0.0, 0.0]
    assert score_quality(docs.limit(0), docs, docs).count() == 0


def test_positive_unlabelled_risk_finds_the_prior():
    draw = np.random.default_rng(0)
    good = lambda n: draw.normal(1.5, 1, (n, 3))
    bad = lambda n: draw.normal(-1.5, 1, (n, 3))
    score = fit_scorer(good(3000), np.concatenate([good(1800), bad(1200)]))
    assert (score(good(1000)) > 0.5).mean() > 0.95
    assert (score(bad(1000)) < 0.5).mean() > 0.95
    assert abs(class_prior(score(good(3000)), score(np.concatenate([good(1800), bad(1200)]))) - 0.6) < 0.06


def test_features_of_known_texts():
    texts = ["AB cd! 12", None, "", "no no no\nno"]
    rows = np.concatenate([describe(b) for b in blocks(texts)])
    got = dict(zip(FEATURES, rows[0], strict=True))
    assert np.isclose(got["capitals"], 2 / 9) and np.isclose(got["digits"], 2 / 9) and np.isclose(got["exclamations"], 1 / 9)
    assert (rows[1] == rows[2]).all() and np.isfinite(rows).all()
    assert np.isclose(rows[3][FEATURES.index("repeats")], 0.75) and np.isclose(rows[3][FEATURES.index("top_word")], 1)
