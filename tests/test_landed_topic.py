"""Landing of the topic: first copies, dead letters, and nothing lost between them."""

from revwatch.operators.landing import dead_letters, landed_transactions

MESSAGES = "value binary, partition int, offset long, timestamp timestamp"


def test_every_message_is_landed_a_copy_or_a_dead_letter(spark):
    # Made-up payloads: one sent again under an earlier offset of another partition, one that differs by a space.
    payloads = [b'{"transaction_id":"a"}', b'{"transaction_id":"a"}', b'{"transaction_id": "a"}', b"junk", b"junk", None, b'{"amount":"x","currency":"EUR"}']
    rows = spark.createDataFrame([(p, k % 2, 10 - k, None) for k, p in enumerate(payloads)], MESSAGES).selectExpr(
        "value", "partition", "offset", "timestamp_seconds(100 - offset) AS timestamp")
    landed = {(r.partition, r.offset) for r in landed_transactions(rows).collect()}
    assert landed == {(0, 10), (0, 8), (0, 4)}
    assert sorted((r.offset, r.value) for r in dead_letters(rows).collect() if r.value) == [(6, b"junk"), (7, b"junk")]
    assert dead_letters(rows).count() == 3
    again = rows.union(rows.selectExpr("value", "partition", "offset + 100", "timestamp + INTERVAL 1 DAY"))
    assert sorted(landed_transactions(again).collect()) == sorted(landed_transactions(rows).collect())
