"""Incremental versions of the daily jobs on Structured Streaming.

Each job reads landed files with the file source, checkpoints its progress, and writes every
micro-batch's output under ``batch_id=<n>`` so that a replayed batch replaces exactly its own output:
restarts neither lose nor repeat rows. Each returns its final result read back from what it wrote.
"""
