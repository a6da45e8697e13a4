"""Choices that depend on a measured size: broadcasts, and work in parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast; beyond it the join shuffles as usual.
BROADCAST_MAX_ROWS = 100_000
# Work in parts takes about so many rows at a time, in at most so many parts.
PART_ROWS, MAX_PARTS = 250_000, 8


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows (one counting job on ``df``),
    otherwise ``df`` unchanged so the planner picks a shuffled join."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def parts_by(df: DataFrame, key: str) -> list[Column]:
    """Conditions that cut ``df`` into parts, each row in exactly one and all rows of one whole number ``key`` in the same (one
    counting job on ``df``). Other tables with that key are cut alike."""
    parts = min(MAX_PARTS, max(1, -(-df.count() // PART_ROWS)))
    return [F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(parts)) == i for i in range(parts)] if parts > 1 else [F.lit(True)]
