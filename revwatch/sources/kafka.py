"""Kafka topic reader and writer.

These use Spark's Kafka connector (``spark-sql-kafka-0-10``), which must be on
the cluster's classpath. A new query starts at the latest offsets and skips
expired offsets instead of failing, as a monitor that joins a live topic
should; both are options. ``max_offsets_per_trigger`` bounds a micro-batch,
which also bounds how many rows of one hot account the stateful scorer holds
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "fin.txn.events"


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of ``key, value, topic, partition, offset, timestamp``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Publish a batch of ``key``/``value`` messages to the topic."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_topic_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                       topic: str = TOPIC, trigger: dict | None = None):
    """Publish a stream of messages; the checkpoint records what was sent.

    Kafka's sink is at-least-once: a batch re-run after a crash may resend its
    messages, which consumers see as repeats (the decoders keep them).
    """
    w = (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return w.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
