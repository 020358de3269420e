"""Transaction message codec: keyed JSON payloads to typed columns and back.

A message's value is a UTF-8 JSON object with six fields. Decoding is
permissive on purpose - a producer fault must never stop the job - so:

* a payload that is NULL, empty, not JSON, or not a JSON object gives NULL in
  all six fields (an all-NULL row, kept for tracing);
* a missing field or JSON ``null`` gives NULL in that field only;
* text fields keep their text exactly; a number there becomes its text;
* ``amount`` takes JSON numbers and NaN (bare or quoted); other strings give NULL;
* ``event_time`` takes ISO-8601 date-times with ``T`` or a space, an optional
  fraction of up to six digits and an optional ``Z`` or ``+hh:mm`` offset. No
  offset means UTC. Anything else - epoch digits, junk, impossible dates - is NULL.

Encoding writes the same six fields, the time as ``yyyy-MM-ddTHH:mm:ss.ffffff``
in UTC without an offset, so a decode returns every value exactly, microseconds
included. NULL fields are left out of the JSON, which decodes back to NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six fields of a transaction, in their published order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "account_id",
    "source_system",
    "amount",
    "currency",
    "event_time",
)

# Typed transaction schema (the decoded form).
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# Wire schema: as above, but the time stays text until it is validated.
WIRE_SCHEMA = T.StructType(
    [
        f if f.name != "event_time" else T.StructField("event_time", T.StringType())
        for f in TRANSACTION_SCHEMA.fields
    ]
)

# ISO-8601 date-time accepted on the wire: date, 'T' or space, time, optional
# fraction of up to six digits, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# The same text ends with an explicit zone.
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# Follows every payload when it is parsed. It is new in each process, so no payload holds it.
END_MARK = uuid.uuid4().hex

# Output format of event times: microseconds, no offset (always UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; NULL for anything else.

    Text without an offset is read as UTC whatever the session zone: a ``Z`` is
    appended before the cast. ``try_cast`` turns impossible dates into NULL
    instead of failing the task.
    """
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned).try_cast("timestamp")


def format_event_time(ts: Column) -> Column:
    """TIMESTAMP to ``yyyy-MM-ddTHH:mm:ss.ffffff`` text (session zone, UTC in jobs)."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def decode_transactions(
    messages: DataFrame, value_col: str = "value", keep: Iterable[str] = ()
) -> DataFrame:
    """Decode a message column into the six typed transaction columns.

    ``keep`` names message columns carried through unchanged, such as the
    topic ``partition``, ``offset`` and broker ``timestamp``. Works on batch and
    streaming DataFrames alike; rows are never dropped.
    """
    keep = list(keep)
    # A payload is read as the first of two array elements. Only one JSON value to the end leaves the second, a mark,
    # in its place: text behind a value, brackets included, would move it.
    text = F.concat(F.lit("["), F.col(value_col).cast("string"), F.lit(f',{{"transaction_id":"{END_MARK}"}}]'))
    wire = F.from_json(text, T.ArrayType(WIRE_SCHEMA), {"allowSingleQuotes": "false"})
    whole = (F.size("_wire") == 2) & (F.get("_wire", F.lit(1))["transaction_id"] == END_MARK)
    fields = [f"_wire_{f.name}" for f in WIRE_SCHEMA.fields]
    amount = F.col("_wire_amount")
    # The generator keeps the parsed column apart, so each payload is parsed once, whatever is done with its fields.
    parsed = messages.select(*keep, wire.alias("_wire"))
    return parsed.select(*keep, F.inline_outer(F.when(whole, F.slice("_wire", 1, 1))).alias(*fields)).select(
        *keep,
        F.col("_wire_transaction_id").alias("transaction_id"),
        F.col("_wire_account_id").alias("account_id"),
        F.col("_wire_source_system").alias("source_system"),
        F.when(F.abs(amount) != float("inf"), amount).alias("amount"),
        F.col("_wire_currency").alias("currency"),
        parse_event_time(F.col("_wire_event_time")).alias("event_time"),
    )


def encode_transactions(
    transactions: DataFrame, keep: Iterable[str] = ()
) -> DataFrame:
    """Encode transactions as keyed messages: ``key`` and ``value`` binaries.

    ``key`` is the account id's UTF-8 bytes (NULL for a NULL account), so a
    keyed topic keeps each account on one partition; ``value`` is the JSON
    object of the six fields. ``keep`` carries extra columns through.
    """
    keep = list(keep)
    payload = F.struct(
        F.col("transaction_id"),
        F.col("account_id"),
        F.col("source_system"),
        F.col("amount"),
        F.col("currency"),
        format_event_time(F.col("event_time")).alias("event_time"),
    )
    return transactions.select(
        *keep,
        F.col("account_id").cast("binary").alias("key"),
        F.to_json(payload).cast("binary").alias("value"),
    )
