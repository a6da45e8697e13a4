"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(col: Column | str) -> Column:
    """A text key as the source database compares it: trailing spaces ignored, case kept.

    Spark's ``rtrim`` removes spaces only, so tabs and other white space still count.
    """
    return F.rtrim(F.col(col) if isinstance(col, str) else col)
