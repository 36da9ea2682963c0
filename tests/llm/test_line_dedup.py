import random

import numpy as np
import pytest

from txguard.llm import line_dedup
from txguard.llm.line_dedup import EDITS, SHORTEST, drop_repeated_lines, repeated_lines, within_edits


def _distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def _edited(pick, line, edits):
    line = list(line)
    for _ in range(edits):
        at, kind = pick.randrange(len(line)), pick.random()
        line[at: at + (kind < 0.7)] = pick.choice("abü") if kind > 0.3 else ""
    return "".join(line)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_distances_equal_the_full_table(most):
    pick = random.Random(most)
    code = lambda s: np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
    for _ in range(150):
        one = "".join(pick.choices("abü", k=pick.randint(4, 40)))
        others = [_edited(pick, one, pick.randint(0, 5)) for _ in range(12)]
        assert [within_edits(code(one), code(o), most) for o in others] == [_distance(one, o) <= most for o in others]


@pytest.mark.parametrize("block", [1 << 21, 400])
def test_repeats_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", block)
    pick = random.Random(9)
    lines = ["".join(pick.choices("abcdeü ", k=pick.choice((12, 20, 21, 22, 45)))).strip() or "a" for _ in range(25)]
    docs = []
    for i in range(60):
        own = []
        for _ in range(pick.randint(0, 5)):
            lines.append(_edited(pick, pick.choice(lines[-40:]), pick.randint(0, 2)))
            own.append(pick.choice(("", " ")) + lines[-1])
        docs.append((i, "\n".join(own), "x"))
    docs += [(70, None, None), (71, "", None), (None, lines[3] + "\n\n" + lines[3], "n")]
    if block > 400:
        docs.append((72, "w" * 20_000 + "\n" + "w" * 19_999, "n"))
    places = sorted(((d is None, d or 0, n, s.strip()) for d, t, _ in docs for n, s in enumerate((t or "").split("\n"))
                     if s.strip()))
    top = list(range(len(places)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(places):
        for j, b in enumerate(places[:i]):
            if find(i) != find(j) and abs(len(a[3]) - len(b[3])) <= EDITS and (
                    a[3] == b[3] or len(a[3]) > 1000
                    or min(len(a[3]), len(b[3])) >= SHORTEST and _distance(a[3], b[3]) <= EDITS):
                top[max(find(i), find(j))] = min(find(i), find(j))
    kept = []
    for i, (*_, line) in enumerate(places):
        head = places[find(i)][3]
        same = line == head or len(line) > 1000 or min(len(line), len(head)) >= SHORTEST and _distance(line, head) <= EDITS
        kept.append(find(i) if same else next(j for j, p in enumerate(places) if p[3] == line))
    name = lambda p: (None if p[0] else p[1], p[2])
    expected = sorted(((*name(p), *name(places[k])) for i, (p, k) in enumerate(zip(places, kept)) if k != i), key=str)
    assert any(find(i) != k for i, k in enumerate(kept))
    table = spark.createDataFrame(docs, "doc_id long, text string, row string")
    got = sorted(((r["doc_id"], r["line"], r["keep_id"], r["keep_line"]) for r in repeated_lines(table).collect()), key=str)
    assert got == expected and len(got) > 50
    if block > 400:
        gone = {(d, n) for d, n, *_ in expected}
        left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(table).collect()}
        assert left == {d: None if t is None else "\n".join(s for n, s in enumerate(t.split("\n")) if (d, n) not in gone)
                        for d, t, _ in docs}


def test_numbered_lines_stay_unless_near_the_first(spark):
    lines = [f"Invoice number {i:05} of this year" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r["doc_id"] for r in repeated_lines(docs).collect()}
    assert gone == {i for i in range(1, 300) if _distance(lines[i], lines[0]) <= EDITS}


def test_many_lines_with_a_common_part():
    pick = random.Random(3)
    lines = [f"Posted by member {pick.randrange(10**12):012} on" for _ in range(4000)] + ["Posted by member 1 on"]
    linked, asked = line_dedup._opener()([s.encode("utf-32-le") for s in lines])
    assert all(len(linked(i, np.arange(i + 1, len(lines)))) == 0 for i in range(len(lines)))
    assert asked("Posted by member 12 on".encode("utf-32-le")).tolist() == [4000]


def test_short_lines_repeat_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "Read more\n\n-", 1), (2, " Read more\n\nRead mere", 2), (3, "-\nown", 3)],
                                 "doc_id long, text string, _row int")
    left = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in drop_repeated_lines(docs).collect()}
    assert left == {1: ("Read more\n\n-", []), 2: ("\nRead mere", [0]), 3: ("own", [0])}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tasks_get_bit_tables_that_fit_their_keys(spark):
    keys = spark.range(10_000).selectExpr("xxhash64(id) AS key", "xxhash64(id % 9000, 1) AS other")
    size = line_dedup._slots_for(20_000)
    assert 16 * 20_000 <= size <= 1 << 20 and line_dedup._slots_for(10**10) == 1 << line_dedup.SLOT_BITS
    once, twice = (line_dedup._bits(keys, ["key", "other"], size, least) for least in (1, 2))
    rows = keys.toPandas()
    key, other = (rows[column].to_numpy().view(np.uint64) for column in ("key", "other"))
    assert line_dedup._has(once, key).all() and line_dedup._has(once, other).all() and line_dedup._has(twice, other[:1000]).all()
    strange = np.random.default_rng(1).integers(0, 1 << 63, 10_000, np.uint64)
    assert line_dedup._has(once, strange).mean() < 0.02 and line_dedup._has(twice, key).mean() < 0.02
