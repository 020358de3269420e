"""Structured Streaming jobs: watermarked rollup, stateful scorer, monitor."""
