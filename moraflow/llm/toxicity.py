"""Toxicity scores from a linear classifier over character n-grams.

How much more often an n-gram occurs in toxic than in clean texts is counted over all labelled rows; its
logarithm scales the n-gram's feature. The weights on top are fitted on a bounded sample of those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import ngrams, tables
from moraflow.operators.sizing import broadcast_if_small

#: rows of each class that the weights are fitted on, at most
SAMPLE_ROWS = 2000
#: labels (two numbers a row) are broadcast up to this many rows
LABEL_ROWS = 1_000_000


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((t.as_py() or b"") for t in batch.column("text").cast(pa.large_binary()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each n-gram; the row after the last n-gram counts the texts."""
    counts = np.zeros((2, ngrams.DIMENSIONS + 1), np.int64)
    for batch in batches:
        for text, label in zip(_texts(batch), batch.column("toxic").to_pylist()):
            counts[label][ngrams.present(text)] += 1
            counts[label][-1] += 1
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1][used]), pa.array(counts[0][used])],
                                     ["feature", "toxic", "clean"])


def classifier(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers; the returned function
    maps a text column to a score from 0 to 1.

    Null labels teach nothing; a document labelled both ways counts as toxic. A null text is empty. With
    no labelled row of one class, every text gets the share of the toxic class.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
    known = tables.stored(known, "toxic-labels")
    taught = docs.select("doc_id", "text").join(broadcast_if_small(known, LABEL_ROWS), "doc_id")
    counts = (taught.select("text", "toxic").mapInArrow(_count, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    toxic, clean = np.zeros(ngrams.DIMENSIONS + 1), np.zeros(ngrams.DIMENSIONS + 1)
    toxic[counts.feature], clean[counts.feature] = counts.toxic, counts.clean
    n_toxic, n_clean = toxic[-1], clean[-1]
    if not n_toxic or not n_clean:
        share = float(n_toxic / max(n_toxic + n_clean, 1))
        return lambda text: F.lit(share)
    scale = ngrams.log_count_ratios(toxic[:-1], clean[:-1], n_toxic, n_clean)

    def informative(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f[scale[f] != 0].astype(np.int32).tobytes() for f in map(ngrams.present, _texts(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())],
                                             ["doc_id", "toxic", "features"])

    in_turn = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = known.where("toxic = 1").orderBy(*in_turn).limit(SAMPLE_ROWS).unionByName(
        known.where("toxic = 0").orderBy(*in_turn).limit(SAMPLE_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text")
            .mapInArrow(informative, "doc_id long, toxic int, features binary").toPandas())
    rows["raw"] = rows.features.map(bytes)
    rows = rows.sort_values(["doc_id", "raw"])
    weights, bias = ngrams.fit_logistic([np.frombuffer(f, np.int32) for f in rows.raw], rows.toxic.to_numpy(), scale)
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [bias + float(weights[ngrams.present(t.as_py() or b"")].sum()) for t in texts.cast(pa.large_binary())]
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return score


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    return docs.where(classifier(docs, labels)(docs.text) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the labels of every fifth document are held out from learning."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    held_out = tables.in_fold(F.col("doc_id"), 0)
    score = classifier(docs, tables.read(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(docs.text).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
