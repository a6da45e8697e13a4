"""Hand-written cases for the rules, the parsers, the calendar and the rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moraflow.config import STATUS_RULES
from moraflow.functions import normalize_phone, previous_working_day, report_file_name
from moraflow.operators.cascade import cascade_status
from moraflow.sources.delta import parse_delta_lines

# Final status by the rules that match (rows) and the starting status (columns).
STARTS = (1, 2, 3, 6, 7, 8, 10, None)
CASCADE_TABLE = {
    (): (1, 2, 3, 6, 7, 8, 10, None),
    (7,): (7, 7, 7, 7, 7, 7, 7, None),
    (8,): (8, 2, 8, 8, 8, 8, 10, None),
    (6,): (6, 2, 3, 6, 6, 6, 6, None),
    (7, 8): (8, 8, 8, 8, 8, 8, 8, None),
    (7, 6): (6, 6, 6, 6, 6, 6, 6, None),
    (8, 6): (6, 2, 6, 6, 6, 6, 6, None),
    (7, 8, 6): (6, 6, 6, 6, 6, 6, 6, None),
}


def test_cascade_all_cells(spark):
    rows = [(s, 7 in m, 8 in m, 6 in m, CASCADE_TABLE[m][i]) for m in CASCADE_TABLE for i, s in enumerate(STARTS)]
    df = spark.createDataFrame(rows, "s int, m7 boolean, m8 boolean, m6 boolean, expected int")
    once = cascade_status(F.col("s"), [F.col("m7"), F.col("m8"), F.col("m6")], STATUS_RULES)
    out = df.select("expected", once.alias("got"), "m7", "m8", "m6")
    twice = out.select("expected", "got",
                       cascade_status(F.col("got"), [F.col("m7"), F.col("m8"), F.col("m6")], STATUS_RULES).alias("again"))
    for r in twice.collect():
        assert r["got"] == r["expected"]
        assert r["again"] == r["got"]  # rerunning on its output changes nothing


PHONES = [
    ("  987654321 ", "987654321"), ("0987654321", "987654321"), ("#987654321", "987654321"),
    ("00987", "0987"), ("#0987", "0987"), ("0 987", " 987"), ("0", ""),
    ("01234567890123456789", "123456789012345"), ("1234567890123456789", "1234567890123456789"),
    ("+51987", "+51987"), ("\t0987 ", "\t0987"), (None, None), ("0ñá987", "ñá987"),
]


def test_phone_normalize_cases(spark):
    df = spark.createDataFrame(PHONES, "raw string, expected string")
    for r in df.select("expected", normalize_phone("raw").alias("got")).collect():
        assert r["got"] == r["expected"]


# Delta lines: accepted ones parse to typed values; rejected ones name the first failing check.
DELTA_LINES = [
    ("1|10|A|S1|200", None, (1, 10, "A", "S1", 200)),
    ("1|10|A|S2|", None, (1, 10, "A", "S2", None)),
    ('1|10|"A|S3|20', None, (1, 10, '"A', "S3", 20)),
    ("1|x|A|S4|20", "not_a_number", None),
    ("1|10|A|S5|256", "out_of_range", None),
    ("1|10|ABCDEFGHIJK|S6|20", "too_long", None),
    ("1|10|ABCDEFGHIJ |S7|20", None, (1, 10, "ABCDEFGHIJ ", "S7", 20)),
    ("1|10|A|S8", "field_count", None),
    ("1|10|A|S9|20|x", "field_count", None),
    ("1| 10|A|S10|20", "not_a_number", None),
    ("300|x|A|S11|20", "out_of_range", None),
    ("1|99999999999|A|S12|20", "out_of_range", None),
    ("1|10|A|S1234567890123|x", "too_long", None),
    ("|10||S13|20", None, (None, 10, None, "S13", 20)),
    ("1|10|A|S14|2x", "not_a_number", None),
]


def test_delta_line_cases(spark):
    rows = [("f", dt.date(2025, 6, 2), i + 1, line) for i, (line, _, _) in enumerate(DELTA_LINES)]
    rows.append(("f", dt.date(2025, 6, 2), len(rows) + 1, ""))  # blank lines are skipped
    lines = spark.createDataFrame(rows, "path string, run_date date, line_no int, line string")
    parsed = {r["line_no"]: r for r in parse_delta_lines(lines).collect()}
    assert len(parsed) == len(DELTA_LINES)
    for i, (_, reason, values) in enumerate(DELTA_LINES):
        r = parsed[i + 1]
        assert r["reject_reason"] == reason, DELTA_LINES[i]
        typed = (r["cod_sistema"], r["cod_cliente"], r["cod_cuenta"], r["cod_servicio"], r["cod_estado"])
        assert typed == (values or (None,) * 5)


REPORT_DATES = [
    (dt.date(2024, 1, 13), "10_20240112.txt"), (dt.date(2024, 1, 14), "10_20240113.txt"),
    (dt.date(2024, 1, 15), "10_20240112.txt"), (dt.date(2024, 1, 16), "10_20240115.txt"),
    (dt.date(2024, 1, 1), "10_20231229.txt"), (dt.date(2025, 6, 2), "10_20250530.txt"),
    (dt.date(2025, 6, 8), "10_20250607.txt"),
]


def test_previous_working_day_cases(spark):
    df = spark.createDataFrame(REPORT_DATES, "d date, expected string")
    for r in df.select("expected", report_file_name(previous_working_day("d")).alias("got")).collect():
        assert r["got"] == r["expected"]


def normalize_rule(text):
    """The phone rule in plain Python: trim spaces, drop one leading '0' or '#' and keep 15 more."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if trimmed[:1] in ("0", "#"):
        return trimmed[1:16].rstrip(" ")
    return trimmed


def test_phone_normalize_matches_the_rule_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = [" ", " ", "0", "#", "\t", "9", "1", "+", "-", "ñ", "x"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(2000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = {r["i"]: r["telef"] for r in df.select("i", normalize_phone("raw").alias("telef")).collect()}
    assert all(got[i] == normalize_rule(t) for i, t in enumerate(texts))
