"""Column expressions shared by the operators. All are built-in Spark expressions (JVM-side, codegen)."""

from moraflow.functions.dates import day_month, previous_working_day, report_file_name
from moraflow.functions.phones import normalize_phone
from moraflow.functions.text import key_text

__all__ = [
    "day_month", "key_text", "normalize_phone", "previous_working_day",
    "report_file_name",
]
