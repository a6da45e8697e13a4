"""Score texts with a byte model learned from the corpus, beside a plain word-frequency score.

Tasks count the words and byte grams of their training texts and Spark adds the counts up. The grams make a
context tree (see ``context_tree``), which lies spread over the executors in parts. Texts look up common words and grams inside their
own tasks and are joined with the results of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.llm.context_tree import DEPTH, SPLIT, Roots, branch_sums, grams_of, log10_of
from moraflow.llm.words import hashed_texts, text_blocks

#: a word or gram is looked up inside the scoring tasks if it makes up at least one in so many of the training corpus, which
#: bounds their number
FREQUENT_WORDS, FREQUENT_GRAMS = 4_000_000, 16_000_000
#: distinct grams of one part of the tree, about
PART_GRAMS = 250_000
END = 0
_PIECE = 1 << 21
_FLUSH = 3_000_000


def coded_grams(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In pieces: the grams that code each text and its end (a zero byte), and the text each belongs to."""
    ends = np.cumsum([len(t) + depth for t in texts])
    padded = np.frombuffer(b"\0" * depth + (b"\0" * depth).join(texts) + b"\0" * depth, np.uint8)
    for a in range(0, len(padded) - depth, _PIECE):
        grams = grams_of(padded[a:a + _PIECE + depth], depth)
        at = np.arange(a, a + len(grams))
        text = np.searchsorted(ends, at, side="right")
        coded = at <= ends[text] - depth
        yield grams[coded], text[coded]


class _Counts:
    """Counts of 64-bit keys that are handed on whenever they grow large."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.size = kind, [], [], 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        self.size += len(found)

    def take(self) -> pa.RecordBatch:
        keys, where = np.unique(np.concatenate([np.zeros(0, np.int64), *self.keys]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([np.zeros(0), *self.counts]), len(keys)).astype(np.int64)
        self.keys, self.counts, self.size = [], [], 0
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), self.kind, np.int32)), pa.array(keys), pa.array(counts)],
                                          ["kind", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, grams = _Counts(0), _Counts(1)
    for batch in batches:
        texts = batch.column("text")
        for _, hashes, at in hashed_texts(texts, lower=True):
            words.add(np.append(hashes.view(np.int64), np.full(len(at) - 1, END)))
        for _, block in text_blocks(texts):
            for found, _ in coded_grams(block, DEPTH):
                grams.add(found)
        for counts in (words, grams):
            if counts.size > _FLUSH:
                yield counts.take()
    yield words.take()
    yield grams.take()


def _in_parts(grams: DataFrame, distinct: int) -> GroupedData:
    """Grams dealt out by their nearest context bytes."""
    near = F.shiftright("key", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    return grams.groupBy(F.pmod(F.xxhash64(near), F.lit(distinct // PART_GRAMS + 1)).alias("part"))


def _roots(grams: DataFrame, distinct: int) -> Roots:
    def add_up(part: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("node", "zeros", "ones", "below"), branch_sums(part["key"].to_numpy(), part["n"].to_numpy()), strict=True)))

    sums = (_in_parts(grams, distinct).applyInArrow(add_up, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow())  # at most 256 * 255 nodes
    return Roots(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "below")))


def _gram_scores(grams: DataFrame, distinct: int, roots: Broadcast) -> DataFrame:
    """``gram, bits``: the log10 probability of the ``wanted`` rows of ``grams`` (``key, n, wanted``)."""
    def score(part: pa.Table) -> pa.Table:
        keys, counts, wanted = (part[c].to_numpy() for c in ("key", "n", "wanted"))
        return pa.table({"gram": keys[wanted], "bits": log10_of(keys[wanted], keys[counts > 0], counts[counts > 0], roots.value)})

    return _in_parts(grams, distinct).applyInArrow(score, "gram long, bits double")


def _lookup(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in ``known``, which is sorted and ends with the largest number, and whether it is there."""
    place = np.searchsorted(known, keys)
    return place, known[place] == keys


def _per_text(keys: np.ndarray, owner: np.ndarray, texts: int) -> list[np.ndarray]:
    return np.split(keys[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=texts))[:-1])


def score_texts(docs: DataFrame, learn: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``, learned from ``learn``
    (both ``doc_id``, ``text`` and any other columns).

    ``score`` is the log10 probability of the text's bytes and end; ``base_score`` that of its tokens (words with A-Z
    folded, and an end) by smoothed frequency. A null text is empty. Repeated rows get a result each. Without
    training texts every bit counts as even.
    """
    spark = docs.sparkSession
    counts = tables.stored(learn.select("text").mapInArrow(_count, "kind int, key long, n long")
                           .groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words, grams = (counts.where(F.col("kind") == kind).select("key", "n") for kind in (0, 1))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_grams, distinct_grams = grams.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + 0.5 * (distinct + 1)
    roots = spark.sparkContext.broadcast(_roots(grams, distinct_grams))
    often = words.where(F.col("n") * FREQUENT_WORDS >= total).orderBy("key").toArrow()
    common = _gram_scores(grams.withColumn("wanted", F.col("n") * FREQUENT_GRAMS >= n_grams), distinct_grams, roots).orderBy("gram").toArrow()
    last = np.iinfo(np.int64).max
    model = spark.sparkContext.broadcast((np.append(often["key"].to_numpy(), last), np.append(often["n"].to_numpy(), 0),
                                          np.append(common["gram"].to_numpy(), last), np.append(common["bits"].to_numpy(), 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, times, common, common_bits = model.value
        for batch in batches:
            texts, n = batch.column("text"), batch.num_rows
            tokens, known, base, bits = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
            rare: list[np.ndarray] = []
            rare_grams: list[np.ndarray] = []
            for first, hashes, at in hashed_texts(texts, lower=True):
                k, sizes = len(at) - 1, np.diff(at) + 1
                keys = np.append(hashes.view(np.int64), np.full(k, END))
                owner = np.append(np.repeat(np.arange(k), sizes - 1), np.arange(k))
                place, hit = _lookup(keys, often)
                here = slice(first, first + k)
                tokens[here], known[here] = sizes, np.bincount(owner[hit], minlength=k)
                base[here] = np.bincount(owner[hit], np.log10((times[place[hit]] + 0.5) / size), k)
                rare += _per_text(keys[~hit], owner[~hit], k)
            for first, block in text_blocks(texts):
                missed = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
                for found, text in coded_grams(block, DEPTH):
                    unique, where = np.unique(found, return_inverse=True)
                    place, hit = _lookup(unique, common)
                    bits[first:first + len(block)] += np.bincount(text, np.where(hit, common_bits[place], 0)[where], len(block))
                    left = ~hit[where]
                    missed.append((found[left], text[left]))
                rare_grams += _per_text(*(np.concatenate(m) for m in zip(*missed, strict=True)), len(block))
            lists = [pa.array(r, pa.list_(pa.int64())) for r in (rare, rare_grams)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(tokens), pa.array(known), pa.array(base), pa.array(bits), *lists],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "rare_grams"])

    scored = tables.stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_grams array<long>"), "scored-texts")
    seen = F.coalesce("n", F.lit(0))
    rest = (scored.select(F.col("row").alias("of_row"), F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy("of_row").agg(F.sum(F.log10((seen + 0.5) / F.lit(size))).alias("rest"), F.count("n").alias("rest_known")))
    # rare grams are scored by the tree's parts, those that only these texts hold too
    met = scored.select(F.col("row").alias("of_row"), F.explode("rare_grams").alias("gram")).groupBy("of_row", "gram").agg(F.count("*").alias("times"))
    asked = grams.withColumn("wanted", F.lit(False)).unionByName(met.select(F.col("gram").alias("key"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted")))
    answers = _gram_scores(asked.groupBy("key").agg(F.sum("n").alias("n"), F.bool_or("wanted").alias("wanted")), distinct_grams, roots)
    more = met.join(answers, "gram").groupBy(F.col("of_row").alias("in_row")).agg(F.sum(F.col("bits") * F.col("times")).alias("more"))
    return scored.join(rest, F.col("row") == F.col("of_row"), "left").join(more, F.col("row") == F.col("in_row"), "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; every fifth is held out from learning."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    held_out = tables.in_fold(F.col("doc_id"), 1)
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
