"""Validation of the parsed delta: rejects, key violations and the per-date verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moraflow.config import MAX_REJECTED_LINES, SERVICE_KEY, SERVICE_TEXT_KEY
from moraflow.functions import key_text


def _trimmed_key():
    return [(key_text(k) if k in SERVICE_TEXT_KEY else F.col(k)).alias(k) for k in SERVICE_KEY]


def _any_null_key():
    return F.greatest(*[F.col(k).isNull() for k in SERVICE_KEY])


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull())


def delta_reject_summary(parsed: DataFrame, max_rejects: int = MAX_REJECTED_LINES) -> DataFrame:
    """Rejected lines per run date and reason; ``fails`` when the date's total exceeds the limit."""
    counts = rejected(parsed).groupBy("run_date", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    # one row per date and reason: the window runs over a result bounded by dates x reasons
    total = F.sum("lines").over(Window.partitionBy("run_date"))
    return counts.withColumn("fails", total > max_rejects)


def delta_key_violations(parsed: DataFrame) -> DataFrame:
    """Keys of accepted lines, per run date, that have a null field or occur on two or more lines.

    Text key fields are compared and returned without trailing spaces; nulls group as equal.
    """
    counted = (accepted(parsed).groupBy("run_date", *_trimmed_key())
               .agg(F.count(F.lit(1)).alias("lines")))
    has_null = _any_null_key()
    return (counted.filter(has_null | (F.col("lines") > 1))
            .select("run_date", *SERVICE_KEY,
                    F.when(has_null, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("violation"),
                    "lines"))


def delta_date_verdicts(parsed: DataFrame, max_rejects: int = MAX_REJECTED_LINES) -> DataFrame:
    """Per run date: accepted and rejected lines, key violations (distinct repeated keys plus
    accepted lines with a null key field) and ``verdict`` ('ok' or 'failed')."""
    per_key = (parsed.groupBy("run_date", F.col("reject_reason").isNull().alias("ok"), *_trimmed_key())
               .agg(F.count(F.lit(1)).alias("n")))
    violation = (F.when(~F.col("ok"), F.lit(0))
                 .when(_any_null_key(), F.col("n"))
                 .when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0)))
    per_date = per_key.groupBy("run_date").agg(
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(~F.col("ok"), F.col("n")).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum(violation).cast("bigint").alias("key_violations"))
    failed = (F.col("rejected") > max_rejects) | (F.col("key_violations") > 0)
    return per_date.withColumn("verdict", F.when(failed, F.lit("failed")).otherwise(F.lit("ok")))


def with_blank_dates(verdicts: DataFrame, lines: DataFrame) -> DataFrame:
    """One verdict for every run date of the raw ``lines``: a date with only blank lines is an empty, valid delta."""
    return (lines.select("run_date").distinct().join(verdicts, "run_date", "left")
            .fillna(0, ["accepted", "rejected", "key_violations"]).fillna("ok", ["verdict"]))
