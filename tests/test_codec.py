"""Message decoding and encoding on hand-made payloads.

All payloads below are made up for the test.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from revwatch.functions.codec import decode_transactions, encode_transactions

BASE = ('"transaction_id": "t1", "account_id": "ACC-0001", "source_system": "pos", '
        '"currency": "USD", "event_time": "2024-01-01T00:00:30.123456"')


def _decode(spark, payloads):
    rows = [(i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i int, value binary")
    return {r["i"]: r for r in decode_transactions(df, keep=["i"]).collect()}


def test_field_rules(spark):
    got = _decode(spark, [
        "{" + BASE + ', "amount": 120.5, "extra": {"x": [1, 2]}}',
        '{"transaction_id": "t2", "amount": 2}',
        '{"transaction_id": "t3", "amount": "1.5", "account_id": 7}',
        '{"transaction_id": "t4", "amount": NaN}',
        '{"transaction_id": "t5", "amount": "NaN", "account_id": " acc-1 "}',
        '{"transaction_id": null, "amount": null, "source_system": "Billing"}',
    ])
    assert got[0]["amount"] == 120.5 and got[0]["account_id"] == "ACC-0001"
    assert got[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 30, 123456)
    assert got[1]["amount"] == 2.0 and got[1]["account_id"] is None
    assert got[2]["amount"] is None and got[2]["account_id"] == "7" and got[2]["transaction_id"] == "t3"
    assert math.isnan(got[3]["amount"])
    assert math.isnan(got[4]["amount"]) and got[4]["account_id"] == " acc-1 "
    assert got[5]["transaction_id"] is None and got[5]["source_system"] == "Billing"


def test_undecodable_payloads_give_all_null_rows(spark):
    bad = ['{"transaction_id": "t', "heartbeat", '[{"transaction_id": "t1"}]', "null", "{}", "", None]
    got = _decode(spark, bad)
    assert len(got) == len(bad)
    for r in got.values():
        assert all(r[c] is None for c in ("transaction_id", "account_id", "source_system",
                                          "amount", "currency", "event_time"))


def test_event_time_forms(spark):
    times = {
        "2024-01-01T00:00:05": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01 00:00:05.5": dt.datetime(2024, 1, 1, 0, 0, 5, 500000),
        "2024-01-01T00:00:05Z": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T02:00:05+02:00": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01T00:00:05.000001-01:30": dt.datetime(2024, 1, 1, 1, 30, 5, 1),
        "1704067200": None,
        "junk": None,
        "2024-02-30T00:00:00": None,
        "2024-1-1T00:00:05": None,
    }
    payloads = ['{"event_time": "%s", "transaction_id": "x"}' % t for t in times]
    got = _decode(spark, payloads)
    for i, expected in enumerate(times.values()):
        assert got[i]["event_time"] == expected, list(times)[i]
        assert got[i]["transaction_id"] == "x"


def test_encode_then_decode_is_exact(spark):
    rows = [
        ("t1", "ACC-0001", "pos", 12.34, "USD", dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        ("t2", None, " Ledger", float("nan"), None, dt.datetime(2026, 3, 2, 23, 59, 59, 999999)),
        (None, "acc", None, None, "eur", None),
        ("t4", "ACC-ü", "src", -5000.0, "GBP", dt.datetime(2024, 2, 29, 12, 0)),
    ]
    df = spark.createDataFrame(
        rows, "transaction_id string, account_id string, source_system string, amount double, "
              "currency string, event_time timestamp")
    msgs = encode_transactions(df, keep=["transaction_id"]).withColumnRenamed("transaction_id", "tid")
    back = decode_transactions(msgs, keep=["tid", "key"]).collect()
    by_id = {r["tid"]: r for r in back}
    for src in rows:
        r = by_id[src[0]]
        assert r["key"] == (None if src[1] is None else bytearray(src[1].encode()))
        for name, v in zip(("transaction_id", "account_id", "source_system", "amount", "currency",
                            "event_time"), src):
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(r[name])
            else:
                assert r[name] == v, (name, r[name], v)


def test_time_text_keeps_microseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 5),)], "event_time timestamp")
    enc = encode_transactions(df.select(
        F.lit("t").alias("transaction_id"), F.lit("a").alias("account_id"),
        F.lit("s").alias("source_system"), F.lit(1.0).alias("amount"),
        F.lit("USD").alias("currency"), "event_time"))
    text = enc.select(F.col("value").cast("string")).first()[0]
    assert '"event_time":"2024-01-01T00:00:00.000005"' in text


def test_payloads_must_be_one_json_object_to_the_end(spark):
    """Made-up faulty payloads: none of them yields a field."""
    faulty = ['{"transaction_id":"t1","amount":1} trailing', '{"transaction_id":"t1"}{"transaction_id":"t2"}',
              '{"transaction_id":"t1"},{"transaction_id":"t2"}', '{"transaction_id":"t1"}]', '{"transaction_id":"t1"}] junk',
              '{"transaction_id":"t1"},{}]', "{'transaction_id':'t1','amount':1}"]
    rows = spark.createDataFrame([(v.encode(),) for v in faulty], "value binary")
    assert all(set(r) == {None} for r in decode_transactions(rows).collect())


def test_infinite_amounts_and_line_ends_after_times_are_null(spark):
    values = ['{"transaction_id":"t","amount":"Infinity"}', '{"transaction_id":"t","amount":Infinity}',
              '{"transaction_id":"t","event_time":"2026-03-02T10:00:00Z\\n"}']
    rows = decode_transactions(spark.createDataFrame([(v.encode(),) for v in values], "value binary")).collect()
    assert [(r["transaction_id"], r["amount"], r["event_time"]) for r in rows] == [("t", None, None)] * 3


def test_filters_on_decoded_fields_do_not_parse_again(spark):
    rows = spark.createDataFrame([(b"{}",)], "value binary")
    plan = decode_transactions(rows).filter("account_id IS NOT NULL AND amount > 1")._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())
