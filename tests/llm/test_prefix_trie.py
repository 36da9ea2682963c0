"""The chat turns are made up for the tests."""

import hashlib
import random

import pytest

from txguard.llm import prefix_trie as trie


def _expected(conversations):
    turns = [(c, [((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in ts or []])
             for c, ts in conversations if c is not None]
    nodes = {}
    for c, ts in turns:
        for d in range(len(ts) + 1):
            nodes.setdefault(tuple(ts[:d]), []).append((c, len(ts)))
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        yield path
        for child in children.get(path, []):
            yield from below(child)

    rows = []
    for path, members in nodes.items():
        ends = ",".join(map(str, sorted(c for c, n in members if n == len(path))))
        rows.append((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members),
                     len(children.get(path, [])), sum(p not in children for p in below(path)),
                     sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below(path) if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _made_up():
    pick = random.Random(4)
    conversations = []
    for i in range(150):
        start = pick.choice(conversations)[1][: pick.randint(0, 5)] if conversations and pick.random() < 0.8 else []
        own = [(pick.choice(["user", "assistant"]), pick.choice("abcü") * pick.randint(0, 3)) for _ in range(pick.randint(0, 4))]
        conversations.append((i * 7 % 150, start + own))
    conversations += [(200 + i, [("user", "hello"), ("assistant", "hi")]) for i in range(60)]
    return conversations + [(300, None), (301, []), (302, [(None, None), None]), (302, [("", "")]), (None, [("user", "x")]),
                            (303, [("user", str(i)) for i in range(150)]), (304, [("user", str(i)) for i in range(128)]),
                            (305, [("user", str(i)) for i in range(140)] + [("user", "\U0001f600" * 5000)]), (-3, [("a", "b")])]


@pytest.mark.parametrize("shard,piece", [(1 << 20, 1000), (40, 7), (3, 1)])
def test_trie_equals_plain_python(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(trie, "_PIECE", piece)
    conversations = _made_up()
    table = spark.createDataFrame([(c, t, "x") for c, t in conversations],
                                  "conv_id long, turns array<struct<role string, text string>>, node string")
    got = sorted(map(tuple, trie.prefix_trie(table).collect()), key=str)
    assert got == _expected(conversations)


def test_small_tables(spark):
    kind = "conv_id long, turns array<struct<role string, text string>>"
    assert trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0
    for rows in ([(5, None)], [(5, [("user", "x")])], [(5, [("user", "x")]), (6, [("user", "x")])]):
        assert sorted(map(tuple, trie.prefix_trie(spark.createDataFrame(rows, kind)).collect()), key=str) == _expected(rows)
