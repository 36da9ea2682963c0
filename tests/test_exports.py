from txguard.sources import exports, tables


def test_kept_lines_are_those_without_a_reason_and_take_one_shuffle(spark, odd, tiny):
    for folder in (odd, tiny):
        lines = tables.txn_rows(spark, folder)
        kept = exports.kept_lines(lines)
        want = exports.typed_lines_with_reason(lines).where("reject_reason IS NULL").drop("reject_reason")
        assert kept.columns == want.columns and kept.count() > 0
        assert kept.exceptAll(want).count() == want.exceptAll(kept).count() == 0
        assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()
