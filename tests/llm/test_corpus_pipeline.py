"""The texts are made up for the tests."""

import random
import uuid

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghij", k=6))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = [prose(60) for _ in range(80)]
    items = [prose(30) for _ in range(3)]
    rude = [f"{prose(25)} you vile grunk, {prose(5)} you grunk!" for _ in range(40)]
    rows = texts + rude + [texts[0], texts[1] + " more", prose(20) + " " + items[1] + " " + prose(20)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {"documents": ([(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in enumerate(rows)],
                            "doc_id long, text string, lang string, source string, n_chars int"),
              "labels": ([(i, 1, int(80 <= i < 120)) for i in range(0, 120)], "doc_id long, quality int, toxic int"),
              "benchmark": (list(enumerate(items)), "item_id long, text string")}
    for name, (data, kind) in tables.items():
        spark.createDataFrame(data, kind).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_all_stages_take_effect(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"] for r in out.collect()} == set(range(80))


def test_a_stopped_run_goes_on_after_its_last_stage(spark, corpus, monkeypatch):
    ran = []

    def stage(name, fails=()):
        def work(spark, docs, data_dir):
            ran.append(name)
            if len(ran) in fails:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id != {len(ran)}")
        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two"), stage("three", fails=[3]), stage("four")])
    name = uuid.uuid4().hex
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus, name)
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, corpus, name).collect()}
    assert ran == ["one", "two", "three", "three", "four"] and left == set(range(123)) - {1, 2, 4, 5}
