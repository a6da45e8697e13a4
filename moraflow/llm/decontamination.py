"""Find benchmark passages in training documents by winnowing.

A passage of ``span`` words holds ``span - k + 1`` runs of k words. Both sides keep the smallest hash of
these runs for every stretch of ``span`` words, so two equal stretches always keep the same hash, and
documents need to be compared with the benchmark only where a kept hash is shared. There the whole stretch
is compared word for word.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small

SPAN = 10
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_CASED_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case A-Z and split into runs of letters, digits and non-ASCII characters; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def count_words(text: Column) -> Column:
    """How many ``words`` a text has."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_CASED_WORDS), "")).cast("long")


def fingerprints(df: DataFrame, span: int, *columns: str) -> DataFrame:
    """One row for every stretch of ``span`` consecutive ``words``: ``columns``, its position ``at`` and
    ``print``, the smallest hash of its runs of about half that many words.

    Plain columns over exploded positions stay inside generated code, unlike functions over arrays. The outer
    explode keeps the optimizer from splitting every text a second time to filter out those without words.
    """
    k = (span + 1) // 2
    placed = (df.select(*columns, "words", F.posexplode_outer("words").alias("at", "word"))
              .where(F.col("at") <= F.size("words") - span))
    hashed = placed.select(*columns, "words", "at", *[F.xxhash64(F.get("words", F.col("at") + j)).alias(f"h{j}") for j in range(span)])
    runs = [F.xxhash64(*[f"h{j}" for j in range(i, i + k)]) for i in range(span - k + 1)]
    return hashed.select(*columns, "words", "at", (F.least(*runs) if len(runs) > 1 else runs[0]).alias("print"))


def _stretch(span: int) -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("at") + 1, span))


def _hits(docs: DataFrame, items: DataFrame, span: int, max_broadcast_rows: int) -> DataFrame:
    """Document stretches that equal an item's stretch: ``doc_id, mark, at, until, items``."""
    test = tables.stored(fingerprints(items, span, "item_id").groupBy("print", _stretch(span).alias("passage"))
                         .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items")), "test-passages")
    prints = test.select(F.col("print").alias("test_print")).distinct()
    if prints.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        # too many to broadcast: match bare hashes by shuffling them, then look again at the documents hit
        shared = (fingerprints(docs, span, "doc_id", "mark").select("doc_id", "mark", "print").distinct()
                  .join(prints, F.col("print") == F.col("test_print"), "left_semi")
                  .groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"))
                  .agg(F.collect_set("print").alias("shared")))
        hit = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("mark").eqNullSafe(F.col("hit_mark")))
        near = fingerprints(hit, span, "doc_id", "mark", "shared").where(F.array_contains("shared", F.col("print")))
    else:
        near = (fingerprints(docs, span, "doc_id", "mark")
                .join(F.broadcast(prints), F.col("print") == F.col("test_print"), "left_semi"))
    return (near.select("doc_id", "mark", "at", (F.col("at") + span).alias("until"), _stretch(span).alias("found"))
            .join(broadcast_if_small(test.select("passage", "items")), F.col("found") == F.col("passage"))
            .select("doc_id", "mark", "at", "until", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS, keep: Sequence[str] = ("*",)) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, any other columns): ``row`` (its columns ``keep``), ``n_words``,
    ``n_hit`` (words inside any stretch of ``span`` words that an item holds too) and ``items`` (their ids,
    sorted as strings).

    An item of fewer than ``span`` words is searched for as a whole; an item without words is not searched
    for. Items without an id count as one item named ``''``. A document without words is never hit.
    """
    keyed = docs.select(F.struct(*keep).alias("row"), docs.doc_id.alias("doc_id"), F.xxhash64(docs.text).alias("mark"),
                        docs.text.alias("text"))
    items = (benchmark.select("item_id", words(F.col("text")).alias("words"))
             .withColumn("span", F.least(F.size("words"), F.lit(span))).where(F.col("span") > 0))
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # at most ``span`` numbers
    parted = keyed.select("doc_id", "mark", words(F.col("text")).alias("words"))
    hits = None
    for length in spans:
        found = _hits(parted, items.where(F.col("span") == length), length, max_broadcast_rows)
        hits = found if hits is None else hits.unionByName(found)
    counted = keyed.withColumn("n_words", count_words(F.col("text"))).drop("text")
    if hits is None:
        return counted.select("row", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    # a stretch adds the words that no stretch before it has covered
    before = W.partitionBy("doc_id", "mark").orderBy("at", "until").rowsBetween(W.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("until") - F.greatest("at", F.coalesce(F.max("until").over(before), F.lit(0))))
    per_doc = (hits.withColumn("added", covered).groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"))
               .agg(F.sum("added").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("mark").eqNullSafe(F.col("hit_mark")), "left")
            .select("row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return contamination(docs, benchmark).where(F.col("n_hit") == 0).select("row.*")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and which items they come from."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, tables.read(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
