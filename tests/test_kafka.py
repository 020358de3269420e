"""The options that the topic reader and writers hand to Spark, recorded by a stand-in."""

from unittest.mock import MagicMock

from revwatch.sources.kafka import read_topic_stream, write_topic, write_topic_stream


def _options(call) -> dict:
    """Run ``call`` with an object whose every method returns the object itself; give the options it got."""
    chain = MagicMock()
    for name in ("format", "option", "select", "trigger"):
        getattr(chain, name).return_value = chain
    chain.readStream = chain.write = chain.writeStream = chain
    call(chain)
    chain.format.assert_called_once_with("kafka")
    return dict(c.args for c in chain.option.call_args_list)


def test_reader_joins_at_the_latest_offsets():
    assert _options(lambda s: read_topic_stream(s, "b:9092", "t", max_offsets_per_trigger=7)) == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "t", "startingOffsets": "latest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": "7"}


def test_writers_name_topic_and_checkpoint():
    sent = {"kafka.bootstrap.servers": "b:9092", "topic": "t"}
    assert _options(lambda m: write_topic(m, "b:9092", "t")) == sent
    assert _options(lambda m: write_topic_stream(m, "b:9092", "/ck", "t")) == {**sent, "checkpointLocation": "/ck"}
