"""Each job with a reference statement returns the statement's rows."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from txguard.plans import accounts, datasets, evaluation, exploration, monitoring
from txguard.plans.reference_sql import ORACLE_SQL

MODULES = [exploration, evaluation, datasets, monitoring, accounts]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_dir
    d = data_dir(folder)
    actual = job(name)(spark, d).toPandas()
    expected = duck_for(d).sql(ORACLE_SQL[name]).df()
    assert_same_rows(actual, expected, rtol=1e-9, atol=1e-6)
