"""Stored tables: parquet snapshots and database extracts.

Text keys are compared with their case. A session whose setting ``spark.moraflow.keyCollation`` names a collation, such as
``UTF8_LCASE``, compares them by it: accounts, services, phones and delta lines then carry the collation from the scan on, and
every join, grouping and key check follows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.schemas import TABLE_SCHEMAS


KEY_COLLATION = "spark.moraflow.keyCollation"
#: the text columns that keys and phones are made of
KEY_TEXTS = {"master_cuenta": ["cod_cuenta"], "master_servicio": ["cod_cuenta", "cod_servicio", "telefono"],
             "detalle_moroso": ["descripcion"], "servicio_delta_lines": ["line"]}


def key_type(spark: SparkSession) -> str:
    """The type of text keys in this session, as SQL writes it."""
    collation = spark.conf.get(KEY_COLLATION, None)
    return f"string collate {collation}" if collation else "string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema.

    Selecting ``columns`` here (or later) lets the parquet scan read only those columns.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    collation = spark.conf.get(KEY_COLLATION, None)
    if collation:
        df = df.withColumns({c: F.collate(c, collation) for c in KEY_TEXTS.get(name, [])})
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).moroso``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return table_scan(self.spark, self.root, name)
        raise AttributeError(name)


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table, split into ranges of ``partition_column`` when given so that
    many executors read in parallel instead of one connection reading everything."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
