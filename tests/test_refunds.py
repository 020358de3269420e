"""Refunds and payments matched one by one, against a plain first-come, first-served loop."""

import datetime as dt
import math
import random

from revwatch.operators import refunds
from revwatch.operators.history import time_blocks
from revwatch.operators.refunds import match_refunds
from revwatch.plans import landing

FIELDS = ("transaction_id", "account_id", "source_system", "amount", "currency", "event_time")
T0 = dt.datetime(2024, 1, 1)


def plain_matches(rows):
    once = {}
    for row in rows:
        key = tuple("nan" if isinstance(row[f], float) and math.isnan(row[f]) else row[f] for f in FIELDS)
        once[key] = min(once.get(key, row), row, key=lambda r: r["ingest_seq"])
    usable = [r for r in once.values() if r["amount"] is not None and not math.isnan(r["amount"]) and r["amount"] != 0]
    timed = sorted((r for r in usable if r["event_time"] is not None), key=lambda r: (r["event_time"], r["ingest_seq"]))
    waiting, out = {}, {r["ingest_seq"]: None for r in usable if r["amount"] < 0}
    for r in timed:
        group = (r["account_id"], r["currency"], abs(r["amount"]))
        if None in group:
            continue
        if r["amount"] > 0:
            waiting.setdefault(group, []).append(r["ingest_seq"])
        elif waiting.get(group):
            out[r["ingest_seq"]] = waiting[group].pop(0)
    return out


def test_matches_of_landed_rows(spark, odd):
    got = {r.refund_seq: r.payment_seq for r in landing.refund_matching(spark, odd).collect()}
    assert got == plain_matches([r.asDict() for r in spark.read.parquet(f"{odd}/txn_landing.parquet").collect()])


def test_one_common_amount_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(refunds, "time_blocks", lambda rows, column: time_blocks(rows, column, 40))
    rng = random.Random(3)
    rows = [(k, f"t{k}", rng.choice(["A", "A", "A", None]), "s", rng.choice([9.99, -9.99, -9.99, 5.0, -5.0]), "USD",
             T0 + dt.timedelta(minutes=rng.randrange(600))) for k in range(2000)]
    rows += [(k + 5000, *row[1:]) for k, row in enumerate(rows[::3])]  # delivered again
    names = ["ingest_seq", *FIELDS]
    table = spark.createDataFrame(rows, "ingest_seq long, transaction_id string, account_id string, source_system string, amount double, "
                                        "currency string, event_time timestamp")
    got = match_refunds(table).collect()
    assert {r.refund_seq: r.payment_seq for r in got} == plain_matches([dict(zip(names, row)) for row in rows])
    used = [r.payment_seq for r in got if r.payment_seq is not None]
    assert len(used) == len(set(used)) > 100 and all(r.payment_time <= r.event_time for r in got if r.payment_time)
