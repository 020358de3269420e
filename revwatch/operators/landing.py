"""Land topic messages as typed transactions, each once, with undecodable ones set aside.

Producers send a message again when they miss its acknowledgement, so the topic
holds copies under other offsets. Messages with equal payloads are copies of one
transaction; payloads that differ in any byte are transactions of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.functions.codec import TRANSACTION_FIELDS, decode_transactions

POSITION = ("timestamp", "partition", "offset")


def decoded_nothing() -> Column:
    """Whether no field of a decoded message has a value."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in TRANSACTION_FIELDS])


def dead_letters(messages: DataFrame, value_col: str = "value", keep: Sequence[str] = POSITION) -> DataFrame:
    """Every message that yields no field, with its payload as it came."""
    return decode_transactions(messages, value_col, [*keep, value_col]).where(decoded_nothing()).select(*keep, value_col)


def landed_transactions(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Position and fields of every transaction, without later copies and undecodable messages.

    Payloads are compared by checksum, so only these and decoded fields are
    shuffled. Each task keeps one row per payload before, so a message sent over
    and over is no hot key.
    """
    first = F.min(F.struct(*POSITION)).alias("first")
    firsts = messages.groupBy(F.sha2(value_col, 256)).agg(first).select("first.partition", "first.offset")
    rows = decode_transactions(messages, value_col, ["partition", "offset", "timestamp"]).where(~decoded_nothing())
    return rows.join(firsts, ["partition", "offset"], "left_semi")
