"""Spike scoring of batch tables.

Every row gets ``running_mean_before`` - the mean of its account's earlier
usable amounts, or its own amount with no history - and the text flag
``is_anomaly``. Scoring never filters: unflagged rows still feed later
histories, and flagged amounts stay in them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.functions.rules import FACTOR, MIN_HISTORY, flag_text, is_spike, prior_mean
from revwatch.operators.history import idle_history, running_history

SCORE_COLUMNS = ("account_id", "transaction_id", "amount", "running_mean_before", "is_anomaly")


def score(
    transactions: DataFrame,
    order_by: Sequence[str],
    blocks: Sequence[Column],
    key: str = "account_id",
    amount_col: str = "amount",
    base: DataFrame | None = None,
    min_history: int = MIN_HISTORY,
    factor: float = FACTOR,
) -> DataFrame:
    """All input columns plus ``running_mean_before`` and ``is_anomaly``.

    ``order_by`` fixes which rows are earlier; ``blocks`` are coarse, never
    decreasing expressions of that order used to split hot accounts (see
    :mod:`revwatch.operators.history`). ``base`` seeds accounts with saved
    state (``base_count``, ``base_sum``).
    """
    return _judged(running_history(transactions, [key], order_by, blocks, amount_col, base), amount_col, min_history, factor)


def _judged(h: DataFrame, amount_col: str, min_history: int, factor: float) -> DataFrame:
    m = prior_mean(F.col("prior_count"), F.col("prior_sum"), F.col(amount_col))
    flagged = is_spike(F.col(amount_col), F.col("prior_count"), F.col("running_mean_before"),
                       min_history, factor)
    return (
        h.withColumn("running_mean_before", m)
        .withColumn("is_anomaly", flag_text(flagged))
        .drop("prior_count", "prior_sum")
    )


def score_with_idle_reset(
    transactions: DataFrame,
    order_by: Sequence[str],
    blocks: Sequence[Column],
    time_col: str,
    idle_seconds: int = 30 * 60,
    key: str = "account_id",
    amount_col: str = "amount",
    min_history: int = MIN_HISTORY,
    factor: float = FACTOR,
) -> DataFrame:
    """As :func:`score`, but an account idle for more than ``idle_seconds`` of
    ``time_col`` forgets its history before its next row (warm-up restarts)."""
    h = idle_history(transactions, [key], order_by, blocks, time_col, idle_seconds, amount_col)
    return _judged(h, amount_col, min_history, factor)


def alerts(scored: DataFrame) -> DataFrame:
    """Only the flagged rows."""
    return scored.where(F.col("is_anomaly") == F.lit("true"))


def saved_state_base(state: DataFrame, key: str = "account_id") -> DataFrame:
    """Saved scorer state (count, mean) as a history seed (count, sum)."""
    return state.select(
        F.col(key),
        F.col("running_count").alias("base_count"),
        (F.col("running_count") * F.col("running_mean")).alias("base_sum"),
    )
