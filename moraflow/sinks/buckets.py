"""Service lines stored in buckets by their key, so that a delta's merge moves the delta and never the lines.

The buckets belong to a catalog table: the catalog remembers how the rows were dealt out, which plain files do not. Use a
catalog that outlives the session to merge from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.functions import key_text

#: the service key, with its text columns stored as they are compared
BUCKET_KEY = ("cod_sistema", "cod_cliente", "k_cuenta", "k_servicio")


def _write(keyed: DataFrame, table: str, buckets: int, path: str | None) -> None:
    writer = keyed.write.format("parquet").mode("errorifexists").bucketBy(buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
    (writer.option("path", path) if path else writer).saveAsTable(table)


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumns({"k_cuenta": key_text("cod_cuenta"), "k_servicio": key_text("cod_servicio")})


def store_service_buckets(services: DataFrame, table: str, buckets: int, path: str | None = None) -> None:
    """Store ``services`` as a new catalog table in ``buckets`` files; the one time that they are shuffled.

    Take at least as many buckets as the session has shuffle partitions, or Spark prefers to shuffle again."""
    _write(_keyed(services).repartition(buckets, *BUCKET_KEY), table, buckets, path)


def merged_buckets(spark: SparkSession, table: str, accepted: DataFrame) -> DataFrame:
    """The stored lines with the states that the ``accepted`` delta rows set (a null state included). Lines without a delta row
    keep theirs, and nothing is added."""
    delta = (_keyed(accepted).dropDuplicates(BUCKET_KEY)
             .select(*BUCKET_KEY, F.struct(F.col("cod_estado").alias("state")).alias("new")))
    lines = spark.table(table)
    state = F.when(F.col("new").isNull(), F.col("cod_estado")).otherwise(F.col("new.state"))
    return lines.join(delta, list(BUCKET_KEY), "left").withColumn("cod_estado", state).select(lines.columns)


def merge_service_buckets(spark: SparkSession, table: str, accepted: DataFrame, target: str, buckets: int, path: str | None = None) -> None:
    """Store the merged lines as the new table ``target``: each task reads one bucket and writes it back. ``table`` stays as it is."""
    _write(merged_buckets(spark, table, accepted), target, buckets, path)
