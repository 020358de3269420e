"""revwatch: revenue rollups and spike alerts over transaction tables and streams.

The package is a set of DataFrame-to-DataFrame functions. Each works on a
batch table and, where it makes sense, on a Structured Streaming source, so a
backfill and a live job share one definition of every rule.

Sub-packages:

* ``functions`` - column expressions: message codec, spike rule, rollup ids.
* ``operators`` - batch operators: windowed rollups, skew-safe prior-mean
  scoring, account state, lateness analysis, table compaction.
* ``sources``   - readers and writers: topic (Kafka or landed copy), landing
  files, per-batch replays, Parquet and Kafka sinks.
* ``streaming`` - Structured Streaming jobs: watermarked rollup, stateful
  scorer, versioned start and resume of both.
* ``plans``     - ready-made jobs over the standard tables, each taking
  ``(spark, folder)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
