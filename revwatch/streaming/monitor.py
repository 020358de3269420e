"""The transaction monitor: one decoded stream feeding the rollup and alert queries.

Each query has its own checkpoint, so each recovers its own offsets and state,
and the two commit independently. Output and checkpoint folders are named by a
version together: ``<root>/<version>/rollup``, ``<root>/<version>/alerts`` and
``<root>/<version>/checkpoints/<query>``. Starting a new version (after an
incompatible change to a query or its state) never touches earlier versions;
a new version on a live topic starts at the latest offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revwatch.sources.sinks import start_parquet_sink, start_update_feed
from revwatch.streaming.batch_scorer import start_batch_scorer
from revwatch.streaming.health import dated_ahead
from revwatch.streaming.rollup import watermarked_rollup
from revwatch.streaming.scorer import stateful_scores, stream_alerts


@dataclass(frozen=True)
class MonitorPaths:
    root: str
    version: str = "v3"

    def _base(self) -> str:
        return f"{self.root.rstrip('/')}/{self.version}"

    @property
    def rollup(self) -> str:
        return f"{self._base()}/rollup"

    @property
    def alerts(self) -> str:
        return f"{self._base()}/alerts"

    def checkpoint(self, query: str) -> str:
        return f"{self._base()}/checkpoints/{query}"


def start_monitor(
    transactions: DataFrame,
    paths: MonitorPaths,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    trigger: dict | None = None,
    rollup: bool = True,
    alerts: bool = True,
    idle_timeout_ms: int | None = None,
    updates_sink: str | Callable | None = None,
    split_blocks: Callable | None = None,
    ahead_seconds: int | None = None,
    saved_accounts: DataFrame | None = None,
) -> dict[str, StreamingQuery]:
    """Start the rollup and/or alert queries on a decoded transaction stream.

    ``updates_sink`` (off by default) also starts the provisional update feed:
    an update-mode rollup with its own state and checkpoint, written to a sink
    format such as ``console`` or ``memory`` or to a ``foreachBatch`` function.

    ``split_blocks`` (a function giving block expressions of the order for a micro-batch)
    switches the alert query to the skew-safe micro-batch scorer of
    :mod:`revwatch.streaming.batch_scorer`, for streams where one account
    carries a large share of every micro-batch. Its alerts are read with
    :func:`revwatch.streaming.batch_scorer.read_batch_alerts` on ``paths.alerts``.

    ``saved_accounts`` (key, ``base_count``, ``base_sum``) lets that scorer start with
    the histories of an earlier version instead of warming up every account again
    (see :func:`revwatch.streaming.scorer.accounts_in_checkpoint`).

    ``ahead_seconds`` keeps transactions out of the rollups whose event time lies
    further ahead of their broker ``timestamp``, as one of them would close every
    window (see :mod:`revwatch.streaming.health`). Alerts still see them.

    ``idle_timeout_ms`` needs the state-store scorer, so it can't be combined
    with ``split_blocks``.
    """
    if split_blocks is not None and idle_timeout_ms is not None:
        raise ValueError("idle_timeout_ms has no effect with split_blocks")
    if split_blocks is None and saved_accounts is not None:
        raise ValueError("saved_accounts needs split_blocks")
    queries: dict[str, StreamingQuery] = {}
    timely = transactions if ahead_seconds is None else transactions.where(~dated_ahead(seconds=ahead_seconds))
    if rollup:
        queries["rollup"] = start_parquet_sink(
            watermarked_rollup(timely), paths.rollup, paths.checkpoint("rollup"),
            trigger=trigger)
    if alerts and split_blocks is not None:
        output = [*carry, "account_id", "transaction_id", "amount", "running_mean_before",
                  "is_anomaly", "detected_at"]
        queries["alerts"] = start_batch_scorer(transactions, paths.alerts, paths.checkpoint("alerts"),
                                               order_by, split_blocks, output, trigger, saved_accounts)
    elif alerts:
        flagged = stream_alerts(stateful_scores(transactions, order_by, carry,
                                                idle_timeout_ms=idle_timeout_ms))
        queries["alerts"] = start_parquet_sink(flagged, paths.alerts, paths.checkpoint("alerts"),
                                               trigger=trigger)
    if updates_sink is not None:
        queries["updates"] = start_update_feed(
            watermarked_rollup(timely), paths.checkpoint("updates"), sink=updates_sink,
            trigger=trigger)
    return queries


def await_all(queries: dict[str, StreamingQuery] | Sequence[StreamingQuery],
              timeout_s: float = 3600) -> None:
    """Wait for queries started with ``availableNow`` to finish, then stop them.

    Raises if a query failed or did not finish in time.
    """
    qs = list(queries.values()) if isinstance(queries, dict) else list(queries)
    try:
        for q in qs:
            done = q.awaitTermination(timeout_s)
            if not done:
                raise TimeoutError(f"streaming query {q.name or q.id} did not finish")
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
    finally:
        for q in qs:
            if q.isActive:
                q.stop()
