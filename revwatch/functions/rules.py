"""The spike rule and the rollup id, as Column expressions.

The spike rule: a transaction is flagged when its account already has at least
``min_history`` earlier usable amounts and its magnitude exceeds ``factor``
times the magnitude of their mean. Usable means neither NULL nor NaN; unusable
amounts are never flagged and never enter a history. With no history the
baseline is the transaction's own amount. The comparison is strict and on
magnitudes: a zero mean flags any non-zero amount, and a NaN mean (possible
only from saved state) flags nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the spike rule: warm-up length and magnitude factor.
MIN_HISTORY = 5
FACTOR = 4.0

# Label of a window start inside a rollup id.
WINDOW_LABEL_FORMAT = "yyyyMMddHHmmss"


def usable_amount(amount: Column) -> Column:
    """True when an amount is neither NULL nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount)


def prior_mean(count: Column, total: Column, amount: Column) -> Column:
    """Mean of the history (``total / count``), or the own amount with no history."""
    return F.when(count > 0, F.try_divide(total, count.cast("double"))).otherwise(amount)


def is_spike(
    amount: Column,
    count: Column,
    mean: Column,
    min_history: int = MIN_HISTORY,
    factor: float = FACTOR,
) -> Column:
    """Boolean spike predicate; never NULL."""
    rule = (
        usable_amount(amount)
        & (count >= F.lit(min_history))
        & mean.isNotNull()
        & ~F.isnan(mean)
        & (F.abs(amount) > F.lit(float(factor)) * F.abs(mean))
    )
    return F.coalesce(rule, F.lit(False))


def flag_text(predicate: Column) -> Column:
    """A boolean as the stored text flag, ``'true'`` or ``'false'``."""
    return F.when(predicate, F.lit("true")).otherwise(F.lit("false"))


def aggregation_id(account: Column, source: Column, window_start: Column) -> Column:
    """``account_source_yyyyMMddHHmmss``; NULL when any part is NULL."""
    return F.concat(
        account,
        F.lit("_"),
        source,
        F.lit("_"),
        F.date_format(window_start, WINDOW_LABEL_FORMAT),
    )
