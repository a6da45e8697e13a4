"""Keyed updates and key checks of the service and debtor tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.config import SERVICE_KEY, SERVICE_TEXT_KEY
from moraflow.functions import key_text


def _key_exprs(keys: Sequence[str], text_keys: Sequence[str]) -> list[Column]:
    return [(key_text(k) if k in text_keys else F.col(k)).alias(k) for k in keys]


def primary_key_check(df: DataFrame, keys: Sequence[str] = SERVICE_KEY,
                      text_keys: Sequence[str] = SERVICE_TEXT_KEY) -> DataFrame:
    """Key values that are null in any column or occur on two or more rows.

    Text key columns are compared (and returned) without trailing spaces. ``rows`` counts the rows
    with the key, nulls grouped as equal; ``violation`` is ``null_key`` or ``duplicate``.
    An empty result means the key holds.
    """
    counted = df.groupBy(*_key_exprs(keys, text_keys)).agg(F.count(F.lit(1)).alias("rows"))
    has_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    return (counted.filter(has_null | (F.col("rows") > 1))
            .withColumn("violation", F.when(has_null, F.lit("null_key")).otherwise(F.lit("duplicate"))))


def debtor_key_check(debtors: DataFrame) -> DataFrame:
    """Debtor ids that are null or repeated, with their row count."""
    counted = debtors.groupBy("moroso").agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(F.col("moroso").isNull() | (F.col("rows") > 1))


def require_unique_debtors(debtors: DataFrame) -> None:
    """Stop when a debtor id is null or repeated: the contact update would multiply contact rows."""
    broken = [str(r["moroso"]) for r in debtor_key_check(debtors).limit(5).collect()]
    if broken:
        raise ValueError(f"contact update stopped: debtor ids null or repeated, among them {', '.join(broken)}")


def _source_keys(source: DataFrame, keys: Sequence[str], text_keys: Sequence[str],
                 set_cols: Sequence[str]) -> DataFrame:
    return source.select(*[(key_text(k) if k in text_keys else F.col(k)).alias(f"_k_{k}") for k in keys],
                         *[F.col(c).alias(f"_new_{c}") for c in set_cols])


def service_state_merge(target: DataFrame, source: DataFrame, keys: Sequence[str] = SERVICE_KEY,
                        set_cols: Sequence[str] = ("cod_estado",),
                        text_keys: Sequence[str] = SERVICE_TEXT_KEY) -> DataFrame:
    """Matched-only keyed update: target rows whose key equals a source key take the source's
    ``set_cols`` (null included); nothing is inserted or deleted. Adds ``matched``.

    The source is expected to have unique keys (validated upstream); it is de-duplicated on the key
    anyway so that the target's row count can never change. Null keys never match.
    """
    src = (_source_keys(source, keys, text_keys, set_cols)
           .dropDuplicates([f"_k_{k}" for k in keys])
           .withColumn("_matched", F.lit(True)))
    tgt = target.select("*", *[(key_text(k) if k in text_keys else F.col(k)).alias(f"_k_{k}")
                               for k in keys])
    joined = tgt.join(src, [f"_k_{k}" for k in keys], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = [F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
           if c in set_cols else F.col(c) for c in target.columns]
    return joined.select(*out, matched.alias("matched"))


def service_state_change_log(target: DataFrame, source: DataFrame,
                             keys: Sequence[str] = SERVICE_KEY,
                             text_keys: Sequence[str] = SERVICE_TEXT_KEY) -> DataFrame:
    """Service lines a source key touches: one row per distinct trimmed key and state before, with
    the state after and whether it changed (null-safe comparison)."""
    src = _source_keys(source, keys, text_keys, ["cod_estado"]).dropDuplicates([f"_k_{k}" for k in keys])
    tgt = target.select(*[(key_text(k) if k in text_keys else F.col(k)).alias(f"_k_{k}") for k in keys],
                        F.col("cod_estado").alias("state_before"))
    joined = tgt.join(src, [f"_k_{k}" for k in keys], "inner")
    return (joined.select(*[F.col(f"_k_{k}").alias(k) for k in keys], "state_before",
                          F.col("_new_cod_estado").alias("state_after"))
            .distinct()
            .withColumn("changed", ~F.col("state_before").eqNullSafe(F.col("state_after"))))


def unmatched_keys(source: DataFrame, target: DataFrame, keys: Sequence[str] = SERVICE_KEY,
                   text_keys: Sequence[str] = SERVICE_TEXT_KEY) -> DataFrame:
    """Source rows whose key names no target row (null keys never match, so they are kept)."""
    tgt = target.select(*[(key_text(k) if k in text_keys else F.col(k)).alias(f"_k_{k}") for k in keys])
    src = source.select("*", *[(key_text(k) if k in text_keys else F.col(k)).alias(f"_k_{k}") for k in keys])
    return (src.join(tgt, [f"_k_{k}" for k in keys], "left_anti")
            .select(*source.columns))
