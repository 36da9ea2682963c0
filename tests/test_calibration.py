import pytest

from txguard.operators.calibration import calibrate, pool_starts

SCHEMA = "model string, candidate int, p double, isFraud int"


def test_neighbours_are_pooled_while_the_odds_fall():
    assert pool_starts([0, 1, 0, 1, 1], [1, 0, 1, 1, 0]) == [0, 1, 1, 1, 4]
    assert pool_starts([1, 0], [0, 1]) == [0, 0] and pool_starts([], []) == []


def test_the_natural_fraud_rate_is_restored(spark):
    scores = [("m", 1, p, y) for p, y in [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 1), (0.9, 1), (0.95, 0), (1.0, 1)]]
    got = calibrate(spark.createDataFrame(scores, SCHEMA), 10, 990).orderBy("p").collect()
    values, weight = [r["calibrated_p"] for r in got], 99 * 4 / 3
    assert values == sorted(values) and [r["rows"] for r in got] == [1, 1, 2, 1, 1, 1]
    sums = [(r["fraud"] + weight * (r["rows"] - r["fraud"])) for r in got]
    assert sum(v * s for v, s in zip(values, sums)) / sum(sums) == pytest.approx(0.01)


def test_candidates_of_one_label_have_no_result(spark):
    scores = spark.createDataFrame([("m", 1, 0.5, 1), ("m", 2, 0.5, 1), ("m", 2, 0.4, 0)], SCHEMA)
    assert {r["candidate"] for r in calibrate(scores, 1, 1).collect()} == {2}
    assert calibrate(scores, 0, 1).isEmpty() and calibrate(scores, 1, 0).isEmpty()
