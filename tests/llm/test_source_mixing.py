from itertools import islice

import pytest

from txguard.llm import source_mixing
from txguard.llm.source_mixing import mix_sources, timetable


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 700, "b": 299, "c": 1},
                                    {str(i): 1 + i % 7 for i in range(60)}])
def test_every_prefix_is_within_one_block_of_the_weights(shares):
    period, taken, names = sum(shares.values()), dict.fromkeys(shares, 0), list(shares)
    slots = [names[i] for i in islice(timetable(list(shares.values()), [0] * len(shares), 0), period)]
    for t, source in enumerate(slots, 1):
        taken[source] += 1
        assert all(abs(taken[s] - t * w / period) < 1 for s, w in shares.items())
    assert taken == shares


def test_long_mixes_stay_within_one_block_of_uneven_weights(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SPAN", 1000)
    sizes = {"big": 30_000, "rare": 20} | {f"s{i}": 3_000 for i in range(19)}
    goal = {"big": 10_000 ** 0.5, "rare": 0.07} | {f"s{i}": 1_000 ** 0.5 / 3 for i in range(19)}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), goal, block=1)
    got = out.orderBy("slot").collect()
    assert [r["slot"] for r in got] == list(range(len(rows)))
    taken, whole = dict.fromkeys(sizes, 0), sum(goal.values())
    on_target = [r["source"] for r in got if r["on_target"]]
    for t, source in enumerate(on_target, 1):
        taken[source] += 1
        assert all(abs(taken[s] - t * w / whole) < 1 + 1e-6 for s, w in goal.items())
    assert len(on_target) > 20_000


def test_rows_follow_the_weights_until_a_source_runs_out(spark):
    rows = [(i, "big" if i < 6000 else "small" if i < 7000 else None, f"t{i}") for i in range(7100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    out = mix_sources(docs, {"big": 0.5, "small": 0.3, None: 0.2, "unused": 0.9}, block=10)
    got = sorted(out.collect(), key=lambda r: r["position"])
    assert out.columns == ["doc_id", "source", "slot_in", "slot", "position", "on_target"]
    assert sorted(r["doc_id"] for r in got) == list(range(7100))
    assert len({r["position"] for r in got}) == 7100
    taken = {"big": 0, "small": 0, None: 0}
    for r in (r for r in got if r["on_target"]):
        taken[r["source"]] += 1
        whole = sum(taken.values())
        assert all(abs(taken[s] - w * whole) < 20 for s, w in {"big": 0.5, "small": 0.3, None: 0.2}.items())
    assert taken[None] == 100
    assert got[-1]["source"] == "big"


def test_columns_with_any_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "a", "mine", 5, 6, 7, 8), (2, "b", None, 6, 7, 8, 9)],
                                 "doc_id long, source string, _source string, Slot int, slot_in int, _rank int, row int")
    got = mix_sources(docs, block=1)
    assert got.columns == ["doc_id", "source", "_source", "Slot_in_in", "slot_in", "_rank", "row", "slot", "position", "on_target"]
    assert sorted(tuple(r)[:7] for r in got.collect()) == sorted(map(tuple, docs.collect()))


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    assert mix_sources(twice).count() == 3
    with pytest.raises(ValueError, match="weight"):
        mix_sources(twice, {"a": 1.0})
