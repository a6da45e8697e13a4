"""Exact repeated rows: collapse them to one row with a count, and expand them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def collapse_copies(df: DataFrame, keys: Sequence[str], all_columns: bool = True) -> DataFrame:
    """One row per ``keys`` with a ``copies`` count, for tables whose rows equal in ``keys`` are
    exact copies. Column order is kept.

    Because the copies are exact, grouping by every column (``all_columns``) gives the same rows as
    grouping by ``keys`` and keeps the aggregate a hash aggregate, with no sort; use it when the
    columns are needed downstream anyway. Otherwise the other columns are taken with ``first``,
    which the optimizer drops for columns nobody reads. A partitioning on the keys, or on a subset
    such as a preceding join key, is reused either way."""
    rest = [c for c in df.columns if c not in keys]
    if all_columns:
        collapsed = df.groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias(COPIES))
    else:
        collapsed = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest], F.count(F.lit(1)).alias(COPIES))
    return collapsed.select(*df.columns, COPIES)


# A row standing for more copies than this is expanded in chunks spread over many tasks.
EXPAND_CHUNK = 100_000


def expand_copies(df: DataFrame, columns: Sequence[str], chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times and keep ``columns``.

    Ordinary rows expand where they are (a narrow step). A row with more than ``chunk`` copies is
    first cut into chunk-sized pieces, only those few piece rows are spread over the cluster, and
    each piece expands in its own task, so one heavily repeated row never lands in a single task.
    """
    copies = F.col(COPIES).cast("bigint")
    light = (df.filter(copies <= chunk)
             .select(*columns, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("_c"))
             .select(*columns))
    pieces = F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / chunk).cast("bigint")),
                         lambda i: F.least(F.lit(chunk).cast("bigint"), copies - i * chunk))
    # the pieces are spread by a hash of the row and the piece number: deterministic, so a retried
    # task gets exactly the same pieces
    heavy = (df.filter(copies > chunk)
             .select(*columns, F.posexplode(pieces).alias("_i", "_n"))
             .repartition(F.xxhash64(*columns, "_i"))
             .select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_c"))
             .select(*columns))
    return light.unionByName(heavy)
