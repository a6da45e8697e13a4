"""The day's service-state delta: headerless, unquoted, pipe-delimited lines.

A line reads ``cod_sistema|cod_cliente|cod_cuenta|cod_servicio|cod_estado``. Parsing is all built-in
Spark expressions, so it stays inside whole-stage codegen and splits across executors by file range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.config import ACCOUNT_MAX_CHARS, SERVICE_MAX_CHARS
from moraflow.operators.sizing import broadcast_if_small
from moraflow.session import run_dir

DELTA_FIELD_COUNT = 5
# Reject reasons, in the order the checks run.
REJECT_REASONS = ("field_count", "not_a_number", "out_of_range", "too_long")

_INTEGER = r"^[+-]?[0-9]+$"


def _number_checks(value: Column, number: Column, low: int, high: int) -> tuple[Column, Column]:
    """(not a base-10 integer, outside [low, high]) for a non-null field; digits only, no trimming."""
    is_integer = value.rlike(_INTEGER)
    not_number = value.isNotNull() & ~is_integer
    out_of_range = value.isNotNull() & is_integer & (number.isNull() | (number < low) | (number > high))
    return not_number, out_of_range


def parse_delta_lines(lines: DataFrame) -> DataFrame:
    """Type the delta lines and give every rejected line a reason.

    Input columns: ``path, run_date, line_no, line``. Empty lines are skipped. Fields split at every
    '|' and quotes are ordinary characters. A line is rejected with ``field_count`` unless it has
    exactly five fields; otherwise the first failing check, left to right, names the reason:
    ``not_a_number`` / ``out_of_range`` (system and state 0..255, customer a 32-bit integer) and
    ``too_long`` (account over 10, service over 12 characters after removing trailing spaces).
    An empty field is null and passes. Accepted rows carry typed values and a null reason; rejected
    rows carry null typed values and keep their ``line``.

    The split and the numeric conversions are projected once, so every check reads columns.
    """
    split = lines.filter(F.col("line") != "").withColumn("_f", F.split(F.col("line"), r"\|", -1))
    names = ("_sistema", "_cliente", "_cuenta", "_servicio", "_estado")
    fields = split.select(
        "path", "run_date", "line_no", "line", F.size("_f").alias("_n"),
        *[F.when(F.get("_f", i) != "", F.get("_f", i)).alias(n) for i, n in enumerate(names)])
    numbers = fields.select(
        "*", *[F.col(n).try_cast("decimal(38,0)").alias(f"{n}_num") for n in ("_sistema", "_cliente", "_estado")])
    sis_nan, sis_oor = _number_checks(F.col("_sistema"), F.col("_sistema_num"), 0, 255)
    cli_nan, cli_oor = _number_checks(F.col("_cliente"), F.col("_cliente_num"), -(2**31), 2**31 - 1)
    est_nan, est_oor = _number_checks(F.col("_estado"), F.col("_estado_num"), 0, 255)
    reason = (F.when(F.col("_n") != DELTA_FIELD_COUNT, F.lit("field_count"))
              .when(sis_nan, F.lit("not_a_number")).when(sis_oor, F.lit("out_of_range"))
              .when(cli_nan, F.lit("not_a_number")).when(cli_oor, F.lit("out_of_range"))
              .when(F.char_length(F.rtrim("_cuenta")) > ACCOUNT_MAX_CHARS, F.lit("too_long"))
              .when(F.char_length(F.rtrim("_servicio")) > SERVICE_MAX_CHARS, F.lit("too_long"))
              .when(est_nan, F.lit("not_a_number")).when(est_oor, F.lit("out_of_range")))
    checked = numbers.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    row = F.struct(
        "path", "run_date", "line_no",
        F.when(ok, F.col("_sistema_num").try_cast("smallint")).alias("cod_sistema"),
        F.when(ok, F.col("_cliente_num").try_cast("bigint")).alias("cod_cliente"),
        F.when(ok, F.col("_cuenta")).alias("cod_cuenta"),
        F.when(ok, F.col("_servicio")).alias("cod_servicio"),
        F.when(ok, F.col("_estado_num").try_cast("smallint")).alias("cod_estado"),
        "reject_reason", "line",
    )
    # Emitting the row through a generator keeps later filters on the reason (accepted or rejected
    # lines) above the checks; pushed below, the optimizer would inline and repeat every check.
    return checked.select(F.inline(F.array(row)))


def read_text_lines(spark: SparkSession, path: str | list[str], glob: str | None = None,
                    encoding: str = "UTF-8", store: str | None = None) -> DataFrame:
    """Read text files (a folder or paths) as ``(path, run_date, line_no, line)`` rows, one per line, in parallel within large files.

    Lines end at CRLF or LF; ``line_no`` counts all of a file's lines from 1, blank ones too. ``encoding`` is any charset that
    Spark's ``decode`` knows. ``run_date`` is taken from a ``yyyy-MM-dd`` folder in the path when there is one.

    A file is read block by block, so a line's number is its place in its block plus the lines of all blocks before. The
    lines are written to the folder ``store`` (by default a new one) first: read twice, a file might be cut into other blocks.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    store = store or run_dir(spark, "text_lines")
    (reader.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("at"), "value").write.parquet(store))
    read = spark.read.schema("path string, block long, at long, value string").parquet(store)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (read.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("path", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")))
    text = F.make_valid_utf8("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    day = F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1)
    return read.join(broadcast_if_small(blocks), ["path", "block"]).select(
        "path", F.when(day != "", F.to_date(day)).alias("run_date"),
        (F.col("at") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no"),
        F.regexp_replace(text, r"\r\z", "").alias("line"))


def delimited_delta_scan(spark: SparkSession, path: str, glob: str = "MASTER_SERVICIO_DELTA_*.txt",
                         encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Scan landed delta files into ``(accepted, rejected)``.

    Accepted rows carry the five typed columns with their file, run date and line number; rejected
    rows keep their line text and the reason. Whether a date may be applied (at most 10 rejected
    lines, no null or repeated key) is decided by the daily jobs from these two sets.
    """
    parsed = parse_delta_lines(read_text_lines(spark, path, glob, encoding))
    accepted = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line")
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "path", "run_date", "line_no", "line", "reject_reason")
    return accepted, rejected
