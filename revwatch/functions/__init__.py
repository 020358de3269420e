"""Column expressions shared by batch and streaming jobs."""

from revwatch.functions.codec import (
    TRANSACTION_FIELDS,
    TRANSACTION_SCHEMA,
    decode_transactions,
    encode_transactions,
    format_event_time,
    parse_event_time,
)
from revwatch.functions.rules import (
    aggregation_id,
    flag_text,
    is_spike,
    prior_mean,
    usable_amount,
)

__all__ = [
    "TRANSACTION_FIELDS",
    "TRANSACTION_SCHEMA",
    "decode_transactions",
    "encode_transactions",
    "format_event_time",
    "parse_event_time",
    "aggregation_id",
    "flag_text",
    "is_spike",
    "prior_mean",
    "usable_amount",
]
