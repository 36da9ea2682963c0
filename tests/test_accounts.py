"""Stolen money is followed along every way it may have taken."""

import random

import pytest

from txguard.operators import cleaning, history, tracing
from txguard.plans import accounts
from txguard.schema import MODEL_FAMILIES
from txguard.sources import tables
from txguard.sources.workspace import materialize

SCHEMA = "row_key long, step double, type string, amount double, nameOrig string, nameDest string, isFraud int"


def traced_by_hand(rows):
    """(hops, previous row_key) by row_key, found by comparing all pairs of transactions."""
    found = {r[0]: (0, None) for r in rows if r[6] == 1}
    hops = 0
    while True:
        last = [r for r in rows if found.get(r[0], (None,))[0] == hops and r[2] == "TRANSFER" and r[5] is not None]
        new = {}
        for b in rows:
            if b[0] not in found and b[2] in ("TRANSFER", "CASH_OUT"):
                before = [a[0] for a in last if a[5] == b[4] and a[1] <= b[1]]
                if before:
                    new[b[0]] = (hops + 1, min(before))
        if not new:
            return found
        found.update(new)
        hops += 1


def traced(frame):
    return {r["row_key"]: (r["hops"], r["previous_row_key"]) for r in tracing.trace_funds(frame).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_all_chains_are_found(spark, seed):
    rng = random.Random(seed)
    names = [f"C{i}" for i in range(25)] + [None]
    rows = [(i, float(rng.randrange(12)), rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "PAYMENT"]), 1.0,
             rng.choice(names), rng.choice(names), int(rng.random() < 0.02)) for i in range(150)]
    expected = traced_by_hand(rows)
    assert max(hops for hops, _ in expected.values()) >= 2
    assert traced(spark.createDataFrame(rows, SCHEMA)) == expected


def test_a_later_but_shorter_way_does_not_hide_an_earlier_one(spark):
    rows = [(1, 1.0, "TRANSFER", 1.0, "A", "B", 1), (2, 9.0, "TRANSFER", 1.0, "A", "D", 1), (3, 2.0, "TRANSFER", 1.0, "B", "D", 0),
            (4, 3.0, "CASH_OUT", 1.0, "D", "X", 0), (5, 9.0, "CASH_OUT", 1.0, "D", "X", 0), (6, 1.0, "CASH_OUT", 1.0, "D", "X", 0)]
    assert traced(spark.createDataFrame(rows, SCHEMA)) == {1: (0, None), 2: (0, None), 3: (1, 1), 4: (2, 3), 5: (1, 2)}


def test_nothing_is_traced_without_fraud(spark):
    rows = [(1, 1.0, "TRANSFER", 1.0, "A", "B", 0), (2, 2.0, "CASH_OUT", 1.0, "B", "C", 0)]
    assert traced(spark.createDataFrame(rows, SCHEMA)) == {} == traced(spark.createDataFrame([], SCHEMA))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exports_are_traced_as_by_hand(spark, folder, request):
    clean = materialize(cleaning.clean_strict(tables.txn_rows(spark, request.getfixturevalue(folder))))
    rows = [tuple(r) for r in clean.select("row_key", "step", "type", "amount", "nameOrig", "nameDest", "isFraud").collect()]
    assert traced(clean) == traced_by_hand(rows)


def test_later_rows_change_no_history(spark):
    rows = [(i, float(i % 5), "TRANSFER", 1.0 + i, f"C{i % 3}", f"C{i % 4}", 0) for i in range(40)]
    whole = {r["row_key"]: r for r in history.account_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    early = history.account_history(spark.createDataFrame([r for r in rows if r[1] < 3], SCHEMA)).collect()
    assert early and all(whole[r["row_key"]] == r for r in early)


def test_accuracy_of_all_families_is_reported(spark, sf001, tmp_path):
    accounts.account_history_features(spark, sf001, str(tmp_path))
    report = {r["model"]: r for r in spark.read.json(f"{tmp_path}/accuracy").collect()}
    assert set(report) == set(MODEL_FAMILIES)
    assert all(0 <= r[c] <= 1 for r in report.values() for c in ("accuracy_base", "accuracy_history"))
