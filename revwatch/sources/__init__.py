"""Readers and writers: the topic, landed files, replays and result sinks."""
