"""Stateful spike scoring of a transaction stream.

Each account's state is its lifetime usable count and sum, kept in Spark's
checkpointed state store across micro-batches (``applyInPandasWithState``).
Calling a Python function costs far more than scoring the few rows of one account,
so accounts are dealt to a fixed number of buckets. A bucket is scored in one call,
and its accounts are one row of the store.
Within a micro-batch an account's rows are sorted by the arrival order and
given the count and sum of its earlier usable amounts with vectorized prefix
sums; the state is then advanced by the batch totals. The baseline and flag are
derived from those two numbers by the same Column expressions the batch scorer
uses, so the spike rule is written once. Scores do not depend on how the
input is cut into micro-batches, and equal the batch scorer's.

Without a timeout, state never expires. With ``idle_timeout_ms`` an account
that receives nothing for that long (processing time) is evicted, and its
warm-up starts again. An account whose new rows arrive in the very batch that
would evict it, as after a long stop, starts again too. Expiring state needs batches to run even without new
data, so a query with a timeout never ends by itself: run it on a
processing-time trigger (not ``availableNow``) and stop it when done.

A micro-batch holds all rows of one bucket of that batch in one Python
worker; bound micro-batches (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``)
to bound that.

Checkpoints with a row for each account, as earlier releases wrote them, can't be resumed. Start a
new version from their accounts (:func:`accounts_in_checkpoint`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revwatch.functions.rules import FACTOR, MIN_HISTORY, flag_text, is_spike, prior_mean

#: Groups that accounts are dealt to. A checkpoint only fits the number that it was begun with.
BUCKETS = 4096


def _make_scorer(order_by: Sequence[str], key: str, amount_col: str, out_cols: Sequence[str],
                 idle_timeout_ms: int | None):
    """The state function of a bucket: prior usable count and sum of every row, account by account."""
    order_by = list(order_by)
    out_cols = list(out_cols)

    def score_bucket(_, frames, state):
        import numpy as np
        import pandas as pd

        now = state.getCurrentProcessingTimeMs()
        # By account: usable count, usable sum and the time of its latest rows.
        held = {account: past for account, *past in zip(*state.get)} if state.exists else {}
        if idle_timeout_ms:
            held = {account: past for account, past in held.items() if now - past[2] <= idle_timeout_ms}
        parts = [] if state.hasTimedOut else [p for p in frames if len(p)]
        if parts:
            pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
            cols = {c: pdf[c].to_numpy() for c in dict.fromkeys([*out_cols, *order_by, key, amount_col])}
            if all(cols[c].dtype.kind in "iufMb" for c in order_by):
                idx = np.lexsort([cols[c] for c in reversed(order_by)])
            else:
                idx = pdf.sort_values(order_by, kind="mergesort").index.to_numpy()
            codes, accounts = pd.factorize(cols[key], use_na_sentinel=False)
            idx = idx[np.argsort(codes[idx], kind="stable")]
            cols = {c: v[idx] for c, v in cols.items()}
            amount = cols[amount_col].astype("float64")
            ok = ~np.isnan(amount)
            vals = np.where(ok, amount, 0.0)
            counts, sums = np.cumsum(ok) - ok, np.zeros(len(vals))
            ends = np.cumsum(np.bincount(codes)).tolist()
            for account, start, end in zip(accounts.tolist(), [0, *ends], ends):
                account = None if pd.isna(account) else account
                n0, s0, _ = held.get(account, (0, 0.0, now))
                counts[start:end] += n0 - counts[start]
                sums[start:end] = s0
                sums[start + 1:end] += np.cumsum(vals[start:end - 1])
                held[account] = (int(n0 + ok[start:end].sum()), float(s0 + vals[start:end].sum()), now)
            yield pd.DataFrame({c: cols[c] for c in out_cols} | {"prior_count": counts, "prior_sum": sums})
        if not held:
            if state.exists:
                state.remove()
            return
        state.update((list(held), *[list(column) for column in zip(*held.values())]))
        if idle_timeout_ms:  # woken when the account that was silent for longest has to go
            state.setTimeoutDuration(max(1, min(seen for _, _, seen in held.values()) + idle_timeout_ms - now))

    return score_bucket


def stateful_scores(
    transactions: DataFrame,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    key: str = "account_id",
    amount_col: str = "amount",
    min_history: int = MIN_HISTORY,
    factor: float = FACTOR,
    idle_timeout_ms: int | None = None,
) -> DataFrame:
    """Score every row of a stream; adds ``running_mean_before``, ``is_anomaly``
    and ``detected_at`` (the micro-batch time) to ``carry`` + key, id and amount.

    The state function yields each row's prior count and sum only; baseline and
    flag come from the same Column expressions the batch scorer uses.
    """
    out_cols = [*carry, key, "transaction_id", amount_col]
    needed = list(dict.fromkeys([*out_cols, *order_by]))
    fields = {f.name: f for f in transactions.schema.fields}
    out_schema = T.StructType(
        [T.StructField(c, fields[c].dataType) for c in out_cols]
        + [T.StructField("prior_count", T.LongType()),
           T.StructField("prior_sum", T.DoubleType())]
    )
    fn = _make_scorer(order_by, key, amount_col, out_cols, idle_timeout_ms)
    state = (f"accounts ARRAY<{fields[key].dataType.simpleString()}>, prior_counts ARRAY<LONG>, prior_sums ARRAY<DOUBLE>, "
             "last_seen_ms ARRAY<LONG>")
    # Rows without an account have a bucket of their own, so that pandas keeps the type of the others' keys.
    bucket = F.when(F.col(key).isNull(), -1).otherwise(F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    timeout = "ProcessingTimeTimeout" if idle_timeout_ms else "NoTimeout"
    priors = transactions.select(*needed, bucket.alias("_bucket")).groupBy("_bucket").applyInPandasWithState(
        fn, out_schema, state, "append", timeout)
    amount = F.col(amount_col)
    mean = prior_mean(F.col("prior_count"), F.col("prior_sum"), amount)
    return (
        priors.withColumn("running_mean_before", mean)
        .withColumn("is_anomaly", flag_text(is_spike(amount, F.col("prior_count"),
                                                     F.col("running_mean_before"),
                                                     min_history, factor)))
        .drop("prior_count", "prior_sum")
        .withColumn("detected_at", F.current_timestamp())
    )


def stream_alerts(scored: DataFrame) -> DataFrame:
    """Only flagged rows: what the alert sink appends."""
    return scored.where(F.col("is_anomaly") == F.lit("true"))


def accounts_in_checkpoint(spark: SparkSession, checkpoint: str, key: str = "account_id") -> DataFrame:
    """The history of every account that a stopped scorer holds: the key, ``base_count`` and ``base_sum``.

    Start another scorer from it when its state has to change, as when hot accounts
    call for :mod:`revwatch.streaming.batch_scorer`. The checkpoint stays as it is.
    """
    held, state = spark.read.format("statestore").load(checkpoint), F.col("value.groupState")
    if key in held.schema["key"].dataType.names:  # an earlier release, with a row for each account
        return held.select(f"key.{key}", state["prior_count"].alias("base_count"), state["prior_sum"].alias("base_sum"))
    return held.select(F.inline(F.arrays_zip(state["accounts"], state["prior_counts"], state["prior_sums"])).alias(
        key, "base_count", "base_sum"))
