"""Finds the links inside groups of items that may be similar, however large a group is.

A group is cut into blocks of a bounded size, and each block is opened in one task
together with the items that ask for it. Every block of a cut group also holds the
group's leader. Items that are joined to the leader are joined to each other, so only
the others go on to ask the remaining blocks of the group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.spread import with_group
from txguard.sources.workspace import materialize

#: Gives, for the raw contents of a block's members, two functions. The first takes a member and an
#: array of others and returns those of them that it is linked with; the second takes the raw content
#: of an item that asks and returns the members linked with it.
Opener = Callable[[list[bytes]], tuple[Callable[[int, np.ndarray], np.ndarray], Callable[[bytes], np.ndarray]]]


def cut_groups(items: DataFrame, most: int) -> DataFrame:
    """``items`` (id, n, home) with ``block`` and ``cut``: whether the group ``home`` has several
    blocks. A block holds ``most`` in sum of ``n``, about."""
    sized = with_group(items, ["home"], "id", total=(F.sum("n"), "sum"))
    blocks = F.ceil(F.col("total") / most)
    return sized.select("id", "n", "home", F.pmod(F.xxhash64("id"), blocks).alias("block"), (blocks > 1).alias("cut"))


def _classes(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """A member of its component for each member. Each is compared only with those not yet reached."""
    label = np.full(size, -1)
    rest = np.arange(size)
    while len(rest):
        root, front, rest = rest[0], [int(rest[0])], rest[1:]
        label[root] = root
        while front and len(rest):
            found = linked(front.pop(), rest)
            if len(found):
                label[found] = root
                front += found.tolist()
                rest = rest[label[rest] < 0]
    return label


def _links(opener: Opener) -> Callable[[pa.Table], pa.Table]:
    def open_block(table: pa.Table) -> pa.Table:
        ids, raw = table["id"].to_numpy(), table["content"]
        asks, lead = (table[c].to_numpy(zero_copy_only=False) for c in ("asks", "lead"))
        leaders = set(ids[lead].tolist())
        members = list({i: row for row, i in enumerate(ids.tolist()) if not asks[row]}.values())
        own = ids[members]
        linked, asked = opener([raw[i].as_py() for i in members])
        label = _classes(len(members), linked)
        led = {label[j] for j, i in enumerate(own.tolist()) if i in leaders}
        a, b = own.tolist(), own[label].tolist()
        alone = [bool(led) and root not in led for root in label.tolist()]
        for i, row in {ids[row]: row for row in np.flatnonzero(asks).tolist()}.items():
            for j in np.unique(label[asked(raw[row].as_py())]).tolist():
                a.append(int(i))
                b.append(int(own[j]))
                alone.append(False)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "alone": pa.array(alone, pa.bool_()),
                         "home": pa.array([table["home"][0].as_py()] * len(a), pa.int64())})
    return open_block


def _open(members: DataFrame, asks: DataFrame, contents: DataFrame, opener: Opener, most: int) -> DataFrame:
    # The items that ask for one block are dealt to as many copies of it as bound a task.
    crowd = with_group(asks, ["home", "block"], "id", crowd=(F.sum("n"), "sum"))
    copies = F.ceil(F.col("crowd") / most)
    dealt = crowd.select("id", "home", "block", F.pmod(F.xxhash64("id"), copies).alias("copy"),
                         F.lit(True).alias("asks"), F.lit(False).alias("lead"))
    times = crowd.groupBy("home", "block").agg(F.max(copies).alias("copies"))
    every = F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1)
    rows = members.join(times, ["home", "block"], "left").select(
        "id", "home", "block", F.explode(every).alias("copy"), F.lit(False).alias("asks"), "lead")
    return rows.unionByName(dealt).join(contents, "id").groupBy("home", "block", "copy").applyInArrow(
        _links(opener), "a long, b long, alone boolean, home long")


def link_groups(groups: DataFrame, asks: DataFrame, contents: Callable[[DataFrame], DataFrame], opener: Opener,
                most: int) -> DataFrame:
    """Links (a, b) that give the components of all items in ``groups``, as ``cut_groups`` returns them,
    and in ``asks``: the blocks (home, block) that an item (id, n) asks for besides.

    ``contents`` gets the ids that are needed and returns their contents (id, content).
    """
    asked = asks.select("home", "block").distinct().withColumn("asked", F.lit(True))
    crowds = with_group(groups, ["home", "block"], "id", size=(F.count("id"), "sum"))
    opened = crowds.join(asked, ["home", "block"], "left").where("size > 1 OR cut OR asked")
    cut = groups.where("cut")
    leader = cut.groupBy("home").agg(F.min(F.struct("id", "n")).alias("first"))
    extra = cut.select("home", "block").distinct().join(leader, "home").select(
        F.col("first")["id"].alias("id"), F.col("first")["n"].alias("n"), "home", "block", F.lit(True).alias("lead"))
    members = materialize(opened.select("id", "n", "home", "block", F.lit(False).alias("lead")).unionByName(extra))
    own = materialize(contents(members.select("id").unionByName(asks.select("id"))))
    links = materialize(_open(members, asks, own, opener, most))
    alone = links.where("alone").select(F.col("a").alias("id"), "home").join(cut, ["id", "home"])
    if alone.isEmpty():
        return links.select("a", "b")
    others = cut.select("home", F.col("block").alias("to")).distinct()
    again = alone.join(others, "home").where("to != block").select("id", "n", "home", F.col("to").alias("block"))
    return links.select("a", "b").unionByName(_open(members, again, own, opener, most).select("a", "b"))
