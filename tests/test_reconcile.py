from revwatch.operators.reconcile import differing_groups
from revwatch.plans.late_data import rollup_late_gap
from revwatch.plans.streams import rollup_reconcile

ROLLUP = "window struct<start:long,end:long>, account_id string, source_system string, total_amount double, txn_count long"


def test_only_groups_that_differ_are_listed(spark):
    nan = float("nan")
    final = [((0, 2), "same", "s", 1.0, 1), ((0, 2), None, None, 1.0, 1), ((0, 2), "nan", "s", nan, 1),
             ((0, 2), "altered", "s", 1.0, 1), ((0, 2), "null", "s", None, 1), ((0, 2), "counts", "s", 1.0, 1)]
    complete = [((0, 2), "same", "s", 1.004, 1), ((0, 2), None, None, 1.0, 1), ((0, 2), "nan", "s", nan, 1),
                ((0, 2), "altered", "s", 1.01, 1), ((0, 2), "null", "s", 0.0, 1), ((0, 2), "counts", "s", 1.0, 2), ((2, 4), "late", "s", 5.0, 1)]
    found = differing_groups(spark.createDataFrame(final, ROLLUP), spark.createDataFrame(complete, ROLLUP)).collect()
    assert {r.account_id: (r.txn_count_final, r.txn_count_all) for r in found} == {
        "altered": (1, 1), "null": (1, 1), "counts": (1, 2), "late": (None, 1)}


def test_stream_and_batch_name_the_same_groups(spark, sf001):
    """The groups found in the stream's table are those that the late-data report works out in batch."""
    def key(row):
        return row.window.start, row.account_id, row.source_system, row.txn_count_final, row.txn_count_all

    late = rollup_late_gap(spark, sf001).filter("NOT txn_count_final <=> txn_count_all")
    found = rollup_reconcile(spark, sf001).filter("NOT txn_count_final <=> txn_count_all")
    listed = {key(row) for row in found.collect()}
    assert listed and listed == {key(row) for row in late.collect()}
