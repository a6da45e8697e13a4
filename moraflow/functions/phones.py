"""Phone normalization of contact descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moraflow.config import PHONE_PREFIXES, PHONE_WIDTH


def normalize_phone(col: Column | str, prefixes: tuple[str, ...] = PHONE_PREFIXES,
                    width: int = PHONE_WIDTH) -> Column:
    """The phone text compared with service phones.

    Leading and trailing spaces are removed (spaces only). When the first character is one of
    ``prefixes`` it is dropped, the next ``width`` characters are kept and trailing spaces removed
    again; otherwise the trimmed text is used. Exactly one character is dropped, there is no second
    left trim, and null stays null. Lengths count code points.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(F.substring(text, 1, 1).isin(*prefixes), F.rtrim(F.substring(text, 2, width)))
            .otherwise(text))
