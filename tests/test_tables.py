from txguard.sources import tables


def test_long_generated_code_is_split_up_so_that_the_jvm_compiles_it(spark, tiny):
    session = spark.newSession()
    assert int(session.conf.get(tables.METHOD_LIMIT)) > 8000
    tables.txn_rows(session, tiny)
    assert int(session.conf.get(tables.METHOD_LIMIT)) == 8000
    session.conf.set(tables.METHOD_LIMIT, 5000)
    tables.txn_rows(session, tiny)
    assert int(session.conf.get(tables.METHOD_LIMIT)) == 5000
