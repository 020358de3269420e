"""Account totals before each micro-batch, kept as small tables of changes."""

import os

from revwatch.streaming.batch_scorer import AccountTotals

ROWS = "account_id string, amount double"


def test_a_micro_batch_writes_the_accounts_it_touches(spark, scratch):
    totals = AccountTotals(scratch, fold_every=3)
    many = spark.createDataFrame([(f"A{k}", 1.0) for k in range(50)] + [(None, 5.0), (None, float("nan")), ("B", None)], ROWS)
    assert totals.before(many, 0) is None
    totals.add(many, 0)
    one = spark.createDataFrame([("A1", 4.0)], ROWS)
    for batch_id in range(1, 8):
        totals.add(one, batch_id)
        totals.add(one, batch_id)  # a micro-batch that runs again counts once
        assert spark.read.parquet(f"{scratch}/changes/batch={batch_id}").count() == 1
        got = {r.account_id: (r.base_count, r.base_sum) for r in totals.before(one, batch_id + 1).collect()}
        assert len(got) == 51 and got["A1"] == (1 + batch_id, 1.0 + 4 * batch_id) and got[None] == (1, 5.0)
        again = AccountTotals(scratch, fold_every=3).before(one, batch_id)
        assert {r.account_id: r.base_count for r in again.collect()}["A1"] == batch_id
    assert sorted(os.listdir(f"{scratch}/changes")) == [f"batch={k}" for k in (3, 4, 5, 6, 7)]


def test_totals_start_from_saved_ones(spark, scratch):
    totals = AccountTotals(scratch)
    saved = spark.createDataFrame([("A", 7, 70.0)], "account_id string, base_count int, base_sum double")
    totals.start_from(saved)
    rows = spark.createDataFrame([("A", 10.0), ("B", 1.0)], ROWS)
    totals.add(rows, 0)
    totals.start_from(saved.limit(0))  # a restart keeps what is there
    assert {tuple(r) for r in totals.before(rows, 1).collect()} == {("A", 8, 80.0), ("B", 1, 1.0)}
