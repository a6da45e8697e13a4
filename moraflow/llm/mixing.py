"""Mix sources to target weights by systematic sampling.

Sources share the corpus's total size by weight, but none gets more than ``cap`` times its own size; what
a capped source cannot take is shared again among the others. Every document of a source then has the
same expected number of copies. Running through the source's documents in a fixed order, their expected
copies are summed up, one offset per source is added, and a document is emitted once for every integer
that the sum crosses. Documents are ordered by size, so that each size is sampled at the same rate and
the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.operators.sizing import broadcast_if_small

WEIGHTS = (5, 2, 1)
CAP = 3
#: documents of one source are ranked in slices of about this many rows, so no source meets in one task
SLICE_ROWS = 4000


def text_size(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(tables.SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = CAP) -> DataFrame:
    """Per ``source``: ``source_size``, ``n_docs`` and ``target``, from one ``source, size`` row per document.

    Sources take the weights in turn by code point, null last. Sorted by the level at which they reach
    their cap, the common level is the highest that a source sees once all before it are capped.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(cap))
    by_level = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    onward = by_level.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = by_level.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (per_source.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "n_docs", F.least(limit, F.col("weight") * F.col("level")).alias("target")))


def sample_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = CAP, seed: int = 0,
                  keep: Sequence[str] = ("*",)) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text``, ``source`` and any other columns. Returns ``row`` (the document's
    columns ``keep``; leave the text out to keep it out of the shuffles), ``size``, ``source_size``, ``target`` and
    ``copies``. Documents without words count nothing towards the targets but are emitted at their source's rate like any other. Repeated rows are separate
    documents; a null identifier sorts first. The result depends on the rows and ``seed`` only.
    """
    sized = docs.select(F.struct(*keep).alias("row"), docs.source.alias("source"), docs.doc_id.alias("doc_id"),
                        text_size(docs.text).alias("size"), F.xxhash64(docs.text).alias("mark"))
    targets = broadcast_if_small(tables.stored(source_targets(sized.select("source", "size"), weights, cap), "targets")
                                 .withColumnRenamed("source", "of"))
    planned = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
               .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / SLICE_ROWS))))
    starts = (planned.groupBy("source", "slice").count()
              .select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                      (F.sum("count").over(W.partitionBy("source").orderBy("slice")) - F.col("count")).alias("start")))
    ranked = planned.withColumn("rank", F.row_number().over(
        W.partitionBy("source", "slice").orderBy("size", "doc_id", "mark")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    position = F.col("start") + F.col("rank")
    crossed = F.floor(position * F.col("rate") + offset) - F.floor((position - 1) * F.col("rate") + offset)
    return (ranked.join(broadcast_if_small(tables.stored(starts, "slices")),
                        F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
            .withColumn("rate", rate)
            .select("row", "size", "source_size", "target",
                    F.least(crossed, F.ceil("rate")).cast("long").alias("copies")))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, cap: float = CAP, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    taken = sample_copies(docs, weights, cap, seed).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text", "source")
    return (sample_copies(docs, keep=["doc_id"])
            .select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
