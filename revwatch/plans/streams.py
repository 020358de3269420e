"""Streaming jobs run over replays of the standard tables.

The landing folder is streamed one hourly load per micro-batch; the topic is
replayed six broker hours per micro-batch (alert results do not depend on how
the topic is cut into micro-batches). Each run stages its source files, starts
the real streaming queries with ``availableNow`` triggers and checkpoints in a
fresh folder under the session's checkpoint root, waits for them, and returns
the result table read back through Spark.

Alerts come from the scorer that splits hot accounts into blocks, so no task
holds all of an account's rows of a micro-batch.

State partitions are fixed when a query first starts; the replays use the
cluster's default parallelism.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwatch.functions.codec import TRANSACTION_FIELDS, decode_transactions, encode_transactions
from revwatch.operators.compaction import latest_per_key
from revwatch.operators.lateness import tag_late
from revwatch.operators.reconcile import differing_groups
from revwatch.plans.landing import arrival_blocks as landing_blocks
from revwatch.plans.landing import revenue_rollup
from revwatch.plans.topic import TRIGGER_SECONDS, topic_lateness
from revwatch.plans.topic import arrival_blocks as topic_blocks
from revwatch.session import use_utc, work_dir
from revwatch.sources.replay import files_needed, replay_stream, stage_batches
from revwatch.sources.sinks import append_table, start_parquet_sink, start_update_feed
from revwatch.sources.tables import interval_index, interval_start, read_landing, read_messages
from revwatch.streaming.batch_scorer import read_batch_alerts, start_batch_scorer
from revwatch.streaming.health import dated_ahead, read_health, start_health
from revwatch.streaming.monitor import MonitorPaths, await_all, start_monitor
from revwatch.streaming.landing import read_landed, start_landing
from revwatch.streaming.rollup import watermarked_rollup, windows_in_checkpoint
from revwatch.streaming.scorer import accounts_in_checkpoint
from revwatch.streaming.silence import read_silences, start_silence_watch
from revwatch.streaming.snapshots import Snapshots, read_progress, start_snapshots

AVAILABLE_NOW = {"availableNow": True}
LANDING_ORDER = ["load_id", "ingest_seq"]
TOPIC_ORDER = ["timestamp", "partition", "offset"]
TOPIC_REPLAY_SECONDS = 6 * 3600
# Instant at which the monitor is stopped and restarted, and at which a fresh
# version joins the topic.
RESTART_AT = "2026-03-03 00:00:00"
ROLLUP_INPUT = ["ingest_seq", "load_id", "transaction_id", "account_id", "source_system",
                "amount", "event_time"]
SCORE_INPUT = ["ingest_seq", "load_id", "transaction_id", "account_id", "amount"]
ALERT_OUTPUT = ["ingest_seq", "account_id", "transaction_id", "amount", "running_mean_before",
                "is_anomaly", "detected_at"]
TOPIC_ALERT_OUTPUT = ["partition", "offset", "account_id", "transaction_id", "amount",
                      "running_mean_before", "is_anomaly", "detected_at"]


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start queries with ``n`` shuffle (state) partitions, then restore the setting."""
    n = n or spark.sparkContext.defaultParallelism
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


class Replay:
    """A source folder fed with staged batches of one table."""

    def __init__(self, spark: SparkSession, run: str, table: DataFrame, batch_col: str):
        self.spark = spark
        self.run = run
        self.table = table
        self.batch_col = batch_col
        self.source = f"{run}/source"
        self.schema = table.schema
        self.files = files_needed(table, batch_col)

    def stage(self, where=None) -> list[int]:
        rows = self.table if where is None else self.table.where(where)
        return stage_batches(rows, self.batch_col, self.source, f"{self.run}/staging", self.files)

    def stream(self) -> DataFrame:
        return replay_stream(self.spark, self.source, self.schema, self.files)


def _landing_replay(spark: SparkSession, folder: str, name: str, columns: list[str]) -> Replay:
    use_utc(spark)
    run = work_dir(spark, name)
    return Replay(spark, run, read_landing(spark, folder, columns), "load_id")


def _finalized(stream: DataFrame, run: str) -> DataFrame:
    """Run the append-mode rollup into a checkpointed table and return the table."""
    with state_partitions(stream.sparkSession):
        q = start_parquet_sink(watermarked_rollup(stream), f"{run}/rollup",
                               f"{run}/checkpoints/rollup", trigger=AVAILABLE_NOW)
    await_all([q])
    return stream.sparkSession.read.parquet(f"{run}/rollup")


def landing_stream_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Finalized two-minute windows appended by the watermarked landing stream."""
    r = _landing_replay(spark, folder, "landing_stream_rollup", ROLLUP_INPUT)
    r.stage()
    return _finalized(r.stream(), r.run)


def append_with_batch_id(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def _latest_updates(stream: DataFrame, run: str) -> DataFrame:
    """Run the update-mode feed of a rollup into a table; return the last emission per group."""
    feed = f"{run}/updates"
    with state_partitions(stream.sparkSession):
        q = start_update_feed(watermarked_rollup(stream), f"{run}/checkpoints/updates",
                              sink=append_with_batch_id(feed), trigger=AVAILABLE_NOW)
    await_all([q])
    return latest_per_key(stream.sparkSession.read.parquet(feed), stamp_col="_batch_id").drop("_batch_id")


def landing_stream_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The update-mode feed of the landing stream: the last emission per group."""
    r = _landing_replay(spark, folder, "landing_stream_updates", ROLLUP_INPUT)
    r.stage()
    return _latest_updates(r.stream(), r.run)


def _landing_alert_query(r: Replay):
    return start_batch_scorer(r.stream(), f"{r.run}/scored", f"{r.run}/checkpoints/alerts", LANDING_ORDER,
                              lambda _: landing_blocks(), ALERT_OUTPUT, AVAILABLE_NOW)


def landing_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Spike alerts of the landing stream, with account state across loads."""
    r = _landing_replay(spark, folder, "landing_stream_alerts", SCORE_INPUT)
    r.stage()
    with state_partitions(spark):
        q = _landing_alert_query(r)
    await_all([q])
    return read_batch_alerts(spark, f"{r.run}/scored")


def landing_resume_alerts(spark: SparkSession, folder: str, first_loads: int = 24) -> DataFrame:
    """Alerts of a landing stream stopped after ``first_loads`` loads and resumed
    from its checkpoint once all loads are present."""
    r = _landing_replay(spark, folder, "landing_resume_alerts", SCORE_INPUT)
    r.stage(F.col("load_id") < first_loads)
    with state_partitions(spark):
        await_all([_landing_alert_query(r)])
    r.stage(F.col("load_id") >= first_loads)
    with state_partitions(spark):
        await_all([_landing_alert_query(r)])
    return read_batch_alerts(spark, f"{r.run}/scored")


def stream_publish_transactions(spark: SparkSession, folder: str,
                                bootstrap_servers: str | None = None,
                                first_loads: int = 24) -> DataFrame:
    """Publish landing loads as keyed JSON messages from a checkpointed stream.

    The stream is stopped after ``first_loads`` loads and restarted from its
    checkpoint with the rest, as a deployment restart would. With
    ``bootstrap_servers`` the messages go to Kafka (at least once); otherwise
    they are appended to a Parquet copy of the topic, exactly once by the file
    sink's commit log, which is returned.
    """
    from revwatch.sources.kafka import write_topic_stream

    r = _landing_replay(spark, folder, "stream_publish_transactions",
                        ["ingest_seq", "load_id", *TRANSACTION_FIELDS])
    ckpt = f"{r.run}/checkpoints/publish"

    def run() -> None:
        messages = encode_transactions(r.stream())
        if bootstrap_servers:
            q = write_topic_stream(messages, bootstrap_servers, ckpt, trigger=AVAILABLE_NOW)
        else:
            q = start_parquet_sink(messages, f"{r.run}/topic", ckpt, trigger=AVAILABLE_NOW)
        await_all([q])

    r.stage(F.col("load_id") < first_loads)
    run()
    r.stage(F.col("load_id") >= first_loads)
    run()
    if bootstrap_servers:
        return encode_transactions(r.table)
    return spark.read.parquet(f"{r.run}/topic")


def _topic_replay(spark: SparkSession, folder: str, name: str) -> Replay:
    use_utc(spark)
    run = work_dir(spark, name)
    msgs = read_messages(spark, folder, ["key", "value", "partition", "offset", "timestamp"])
    msgs = msgs.withColumn("_hour", interval_index("timestamp", TOPIC_REPLAY_SECONDS))
    return Replay(spark, run, msgs, "_hour")


def _decoded(r: Replay) -> DataFrame:
    return decode_transactions(r.stream(), keep=["partition", "offset", "timestamp"])


def _punctual(spark: SparkSession, folder: str, r: Replay) -> DataFrame:
    """The replayed topic without the messages that a stream on 30-second triggers drops.

    A replay in large slices moves its watermark less often than the live
    stream, so it would let late messages in. They are taken out beforehand, by
    the live stream's late cutoff of each 30-second interval; the replay's own
    watermark trails that cutoff and drops nothing more.
    """
    cutoffs = topic_lateness(spark, folder).batches
    txns = _decoded(r).withColumn("interval", interval_index("timestamp", TRIGGER_SECONDS))
    return tag_late(txns, cutoffs, "interval").where(~F.col("dropped_late")).drop("window")


def stream_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Finalized two-minute windows appended by the watermarked topic stream."""
    r = _topic_replay(spark, folder, "stream_revenue_rollup")
    r.stage()
    return _finalized(_punctual(spark, folder, r), r.run)


def stream_rollup_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The update-mode feed of the topic stream: the last emission per group."""
    r = _topic_replay(spark, folder, "stream_rollup_updates")
    r.stage()
    return _latest_updates(_punctual(spark, folder, r), r.run)


def _read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_batch_alerts(spark, path).select(*TOPIC_ALERT_OUTPUT)


def stream_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the topic stream: per-account state across micro-batches."""
    r = _topic_replay(spark, folder, "stream_spike_alerts")
    r.stage()
    paths = MonitorPaths(r.run)
    with state_partitions(spark):
        qs = start_monitor(_decoded(r), paths, TOPIC_ORDER, carry=["partition", "offset"],
                           trigger=AVAILABLE_NOW, rollup=False, split_blocks=topic_blocks)
    await_all(qs)
    return _read_alerts(spark, paths.alerts)


def monitor_restart_resume(spark: SparkSession, folder: str, stop_at: str = RESTART_AT) -> DataFrame:
    """Run rollup and alert streams on the topic up to ``stop_at``, stop, then
    restart both from their checkpoints with the whole topic; return the alerts."""
    r = _topic_replay(spark, folder, "monitor_restart_resume")
    paths = MonitorPaths(r.run)
    cut = F.col("timestamp") < F.to_timestamp(F.lit(stop_at))
    r.stage(cut)
    with state_partitions(spark):
        qs = start_monitor(_decoded(r), paths, TOPIC_ORDER, carry=["partition", "offset"],
                           trigger=AVAILABLE_NOW, split_blocks=topic_blocks)
    await_all(qs)
    r.stage(~cut)
    with state_partitions(spark):
        qs = start_monitor(_decoded(r), paths, TOPIC_ORDER, carry=["partition", "offset"],
                           trigger=AVAILABLE_NOW, split_blocks=topic_blocks)
    await_all(qs)
    return _read_alerts(spark, paths.alerts)


def versioned_fresh_start(spark: SparkSession, folder: str, version: str = "v3",
                          start_at: str = RESTART_AT) -> DataFrame:
    """The alert stream under a new version that joins the topic at ``start_at``.

    Like a new consumer at the latest offsets, it sees only messages arriving
    from then on, starts every account empty and writes to folders named by
    its version.
    """
    r = _topic_replay(spark, folder, "versioned_fresh_start")
    r.stage(F.col("timestamp") >= F.to_timestamp(F.lit(start_at)))
    paths = MonitorPaths(r.run, version)
    with state_partitions(spark):
        qs = start_monitor(_decoded(r), paths, TOPIC_ORDER, carry=["partition", "offset"],
                           trigger=AVAILABLE_NOW, rollup=False, split_blocks=topic_blocks)
    await_all(qs)
    return _read_alerts(spark, paths.alerts)


def rollup_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Window groups whose finalized streaming totals differ from complete batch totals.

    Lists what late rows and windows that never closed keep out of the finalized table.
    """
    return differing_groups(landing_stream_rollup(spark, folder), revenue_rollup(spark, folder))


def stream_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second interval of the topic: messages by kind, watermark and late messages.

    Messages dated over a minute ahead of their arrival are written to a table
    of their own, and the finalized revenue windows of all others to another.
    """
    r = _topic_replay(spark, folder, "stream_health")
    r.stage()
    await_all([start_health(_decoded(r), f"{r.run}/health", f"{r.run}/checkpoints/health", TRIGGER_SECONDS, trigger=AVAILABLE_NOW)])
    report = append_table(read_health(spark, f"{r.run}/health"), f"{r.run}/report")
    timely = _decoded(r).where(~dated_ahead()).withColumn("interval", interval_index("timestamp", TRIGGER_SECONDS))
    _finalized(tag_late(timely, report, "interval").where(~F.col("dropped_late")).drop("window"), r.run)
    return report.select(
        interval_start("interval", TRIGGER_SECONDS).alias("interval_start"), "messages",
        *[F.col(kind).alias(f"{kind}_messages") for kind in ("undecodable", "untimed", "held_back")], "watermark",
        F.col("late").alias("late_messages"))


def monitor_common_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second interval of the topic: the alerts and final revenue windows that readers see once it is published."""
    r = _topic_replay(spark, folder, "monitor_common_snapshot")
    r.stage()
    txns = _decoded(r).withColumn("interval", interval_index("timestamp", TRIGGER_SECONDS))
    await_all([start_snapshots(txns, f"{r.run}/tables", f"{r.run}/checkpoints/snapshots", TOPIC_ORDER, topic_blocks,
                               TOPIC_ALERT_OUTPUT, "interval", AVAILABLE_NOW)])
    return read_progress(Snapshots(spark, f"{r.run}/tables")).select(
        interval_start("interval", TRIGGER_SECONDS).alias("interval_start"), "alerts", F.col("windows").alias("final_windows"))


def checkpoint_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue windows that the stopped topic stream has begun and not written, read from its checkpoint."""
    r = _topic_replay(spark, folder, "checkpoint_open_windows")
    r.stage()
    _finalized(_punctual(spark, folder, r), r.run)
    return windows_in_checkpoint(spark, f"{r.run}/checkpoints/rollup")


def versioned_warm_start(spark: SparkSession, folder: str, start_at: str = RESTART_AT) -> DataFrame:
    """Alerts of a new version that takes over every account's history at ``start_at``.

    Version v2 keeps its state in Spark's state store. Version v3 splits hot
    accounts and keeps tables instead, so it can't resume v2's checkpoint; it starts
    from the counts and sums found there.
    """
    r = _topic_replay(spark, folder, "versioned_warm_start")
    old, new = MonitorPaths(r.run, "v2"), MonitorPaths(r.run, "v3")
    cut = F.col("timestamp") < F.to_timestamp(F.lit(start_at))
    r.stage(cut)
    with state_partitions(spark):
        await_all(start_monitor(_decoded(r), old, TOPIC_ORDER, carry=["partition", "offset"], trigger=AVAILABLE_NOW, rollup=False))
    later = Replay(spark, f"{r.run}/later", r.table, r.batch_col)
    later.stage(~cut)
    with state_partitions(spark):
        await_all(start_monitor(_decoded(later), new, TOPIC_ORDER, carry=["partition", "offset"], trigger=AVAILABLE_NOW, rollup=False,
                                split_blocks=topic_blocks, saved_accounts=accounts_in_checkpoint(spark, old.checkpoint("alerts"))))
    return _read_alerts(spark, new.alerts)


def silent_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's silences of over 30 minutes on the topic, reported while they last."""
    r = _topic_replay(spark, folder, "silent_accounts")
    r.stage()
    await_all([start_silence_watch(_decoded(r), f"{r.run}/silences", f"{r.run}/checkpoints/silences", trigger=AVAILABLE_NOW)])
    return read_silences(spark, f"{r.run}/silences")


def stream_land_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The topic landed continuously as typed transactions, without messages sent again within 10 minutes."""
    r = _topic_replay(spark, folder, "stream_land_transactions")
    r.stage()
    await_all([start_landing(r.stream(), f"{r.run}/landed", f"{r.run}/checkpoints/landed", trigger=AVAILABLE_NOW)])
    return read_landed(spark, f"{r.run}/landed")
