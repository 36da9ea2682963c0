import random

import numpy as np
import pytest

from txguard.operators.quantiles import exact_quantiles, value_counts

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("lower", [False, True])
def test_quantiles_equal_sorted_rows(spark, lower):
    pick = random.Random(5)
    groups = {"many": [round(pick.lognormvariate(3, 2), 2) for _ in range(3000)], "ties": [pick.choice([1.0, 2.0, 2.0, 9.5]) for _ in range(501)],
              "hot": [7.0] * 900 + [float(i) for i in range(-40, 60)], "one": [4.0], "two": [1.0, 2.0], None: [3.0, 1.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]] + [("none", None)], "k string, v double")
    counts = value_counts(rows.where("k IS NOT NULL"), ["k"], "v")
    got = {r["k"]: r["q"] for r in exact_quantiles(counts, ["k"], "v", SHARES, lower).collect()}
    assert set(got) == set(groups) - {None}
    for k, q in got.items():
        assert np.allclose(q, np.quantile(groups[k], SHARES, method="lower" if lower else "linear"), rtol=1e-12)
    plan = exact_quantiles(counts, ["k"], "v", SHARES)._jdf.queryExecution().toString()
    assert "percentile(" not in plan
