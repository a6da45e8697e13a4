"""Exact de-duplication by sorting content.

Texts are equal when they agree after white space is removed. Sampled splitters spread the rows over
range partitions by the start of their content, each partition is sorted, and every text is compared in
full with its neighbour. A group with very many copies is cut into slices that are sorted apart and
joined again by the digest of their text, so it never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.operators.sizing import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: groups with more copies than this are sorted in slices of about this many rows
SLICE_ROWS = 500


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def duplicate_groups(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Mark every row of ``docs`` (``doc_id``, ``text``, any other columns) with its group of equal texts.

    Returns ``row`` (the columns named in ``carry``, all by default), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. The row with the most code points in its original text stays, then the smallest ``doc_id``
    (null last). Of rows that repeat both, exactly one has ``kept``. Null, empty and blank texts are equal.
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), docs.doc_id.alias("doc_id"),
                       F.coalesce(docs.text, F.lit("")).alias("text"), normalised(docs.text).alias("content"))
    marked = (rows.withColumn("mark", F.xxhash64("content")).withColumn("head", F.substring("content", 1, 16))
              .drop("content"))
    large = (marked.groupBy("mark").count().where(F.col("count") > SLICE_ROWS)
             .select(F.col("mark").alias("large_mark"), F.ceil(F.col("count") / SLICE_ROWS).alias("slices")))
    placed = (marked.join(broadcast_if_small(tables.stored(large, "large-groups")), F.col("mark") == F.col("large_mark"), "left")
              .withColumn("slices", F.coalesce("slices", F.lit(1)))
              .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
              .drop("large_mark"))
    place = ["head", "mark", "slice"]
    content = placed.repartitionByRange(*place).withColumn("content", normalised(F.col("text")))
    best = [F.length("text").desc(), F.col("doc_id").asc_nulls_last()]
    sorted_rows = W.partitionBy(*place).orderBy("content", *best)
    differs = F.lag("content").over(sorted_rows).eqNullSafe(F.col("content"))
    compared = (content.withColumn("new", F.when(differs, 0).otherwise(1))
                .withColumn("run", F.sum("new").over(sorted_rows.rowsBetween(W.unboundedPreceding, W.currentRow)))
                .select("row", "doc_id", *place, "run", "slices", F.length("text").alias("chars"),
                        F.sha2("content", 256).alias("text_sha256")))
    group = W.partitionBy(*place, "run")
    in_order = group.orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last())
    runs = tables.stored(compared.select(
        "row", "doc_id", "slices", "text_sha256", "chars",
        F.first("doc_id").over(in_order).alias("keep_id"), F.row_number().over(in_order).alias("place"),
        F.count("*").over(group).alias("group_size")), "sorted-content")
    heads = runs.where((F.col("slices") > 1) & (F.col("place") == 1))
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("doc_id"))
    joined = (heads.groupBy(F.col("text_sha256").alias("digest"))
              .agg(F.min(order).alias("first"), F.sum("group_size").alias("size")))
    final = runs.join(broadcast_if_small(tables.stored(joined, "joined-slices")), F.col("text_sha256") == F.col("digest"), "left")
    keep = F.when(F.col("digest").isNull(), F.col("keep_id")).otherwise(F.col("first.doc_id"))
    return final.select(
        "row", keep.alias("keep_id"), F.coalesce("size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay."""
    return duplicate_groups(docs).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return duplicate_groups(docs, carry=["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
