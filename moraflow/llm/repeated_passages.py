"""Remove passages that a document with a smaller identifier holds too.

Recompression finds them: rounds join neighbouring symbols, at first single words, into pairs. Whether two
symbols join and what the pair is called follow from their names alone, so equal passages are cut into the
same symbols except near their ends, in whichever documents they stand. Words behind a cut that several
documents share lead to the windows that are compared in full.

Names are 64-bit hashes of what they stand for. That makes them the same in every task, without a shared
dictionary to join in every round. Runs of one symbol need no rule of their own: equal symbols never pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.llm.words import hash_words, hashed_texts, mix
from moraflow.operators.sizing import broadcast_if_small

WINDOW = 50
#: In each round, symbols of at most so many words may pair. A cut then depends on at most 22 words to either side
#: and cuts are at most 16 words apart, so every 50 words hold a cut that they alone decide with 12 words behind it.
ROUNDS = (1, 1, 2, 2, 4, 4, 8)
KEY_WORDS = 12
_BASE = np.uint64(0x9E3779B97F4A7C15)
_DOWN = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = np.full(len(words), _BASE), np.full(len(words), _DOWN)
    up[0] = down[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(up), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * np.cumprod(down)[:len(words) - size + 1])


def cuts(words: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the symbols begin after all rounds; no symbol reaches over a text's start."""
    start, name, size = np.arange(len(words)), words.copy(), np.ones(len(words), np.int64)
    opens = np.zeros(len(words) + 1, bool)
    opens[text_starts] = True
    for turn, longest in enumerate(ROUNDS):
        right = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        short = size <= longest
        first = np.flatnonzero(short[:-1] & short[1:] & ~right[:-1] & right[1:] & ~opens[start[1:]])
        name[first] = mix(name[first] * _BASE + name[first + 1])
        size[first] += size[first + 1]
        stays = np.ones(len(start), bool)
        stays[first + 1] = False
        start, name, size = start[stays], name[stays], size[stays]
    return start


def _keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its row, word hashes, cuts with enough words behind them, and the keys of those words."""
    for first, hashes, at in hashed_texts(texts):
        places, keys = cuts(hashes, at[:-1]), run_hashes(hashes, KEY_WORDS)
        edges = np.searchsorted(places, at)
        for i in range(len(at) - 1):
            own = places[edges[i]:edges[i + 1]]
            own = own[own + KEY_WORDS <= at[i + 1]]
            yield first + i, hashes[at[i]:at[i + 1]], own - at[i], keys[own]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(w), int(run_hashes(w, len(w)).view(np.int64)[0]), np.unique(k).view(np.int64)) if len(w) >= WINDOW else (len(w), None, None)
                for _, w, _, k in _keys(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int64(), pa.int64(), pa.list_(pa.int64()))))], ["doc_id", "n_words", "whole", "keys"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows around the cuts whose keys several documents share."""
    for batch in batches:
        shared, windows, owners = batch.column("shared"), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, words, places, keys in _keys(batch.column("text")):
            hit = places[np.isin(keys.view(np.int64), shared[row].values.to_numpy())]
            change = np.zeros(len(words) + 2, np.int64)
            np.add.at(change, np.maximum(hit + KEY_WORDS - WINDOW, 0), 1)
            np.add.at(change, hit + 1, -1)
            found = np.unique(run_hashes(words, WINDOW)[np.cumsum(change)[:max(len(words) - WINDOW + 1, 0)] > 0])
            windows.append(found)
            owners.append(np.full(len(found), batch.column("doc_id")[row].as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(windows).view(np.int64)), pa.array(np.concatenate(owners))],
                                         ["window", "doc_id"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copy, repeated in zip(batch.column("text").cast(pa.large_binary()), batch.column("copy").to_pylist(), batch.column("repeated")):
            words = (text.as_py() or b"").split()
            gone = np.full(len(words), bool(copy))
            if not copy and repeated.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                start = np.flatnonzero(np.isin(run_hashes(hash_words(text.as_py())[1], WINDOW).view(np.int64), repeated.values.to_numpy()))
                change[start] += 1
                change[start + WINDOW] -= 1
                gone = np.cumsum(change)[:-1] > 0
            kept = b" ".join(words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)])
            rows.append((len(words), int(gone.sum()), kept.decode()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int64(), pa.int64(), pa.string())))], ["doc_id", "n_words", "n_removed", "kept_text"])


def _of_several(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one document holds, and the smallest of those."""
    return (df.groupBy(key).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id``, ``text``, any other columns).

    Every word inside a run of 50 words that also stands in a document with a smaller ``doc_id`` goes; the rest is
    joined by single spaces. Texts are judged as given, not by what other removals leave. Null texts have no
    words. Rows without ``doc_id`` are kept whole and remove nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = tables.stored(docs.where(F.col("doc_id").isNotNull()).mapInArrow(_sketch, "doc_id long, n_words long, whole long, keys array<long>"), "passages")
    long_texts = sketches.where(F.col("whole").isNotNull())
    # whole copies go at once, so that a large group of them is not compared passage by passage
    copies = tables.stored(long_texts.select("doc_id", "whole").join(_of_several(long_texts, "whole"), "whole").where("doc_id > least")
                           .select(F.col("doc_id").alias("copy_id")).distinct(), "whole-copies")
    keyed = (long_texts.join(broadcast_if_small(copies), F.col("doc_id") == F.col("copy_id"), "left_anti")
             .select("doc_id", F.explode("keys").alias("key")))
    shared = tables.stored(keyed.join(_of_several(keyed, "key").select("key"), "key", "left_semi")
                           .groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("key").alias("shared")), "shared-passages")
    windows = tables.stored(docs.join(shared, F.col("doc_id") == F.col("hit_id")).select("doc_id", "text", "shared")
                            .mapInArrow(_windows, "window long, doc_id long"), "windows")
    repeated = (windows.join(_of_several(windows, "window"), "window").where("doc_id > least")
                .groupBy(F.col("doc_id").alias("later_id")).agg(F.collect_set("window").alias("repeated")))
    marks = repeated.withColumn("copy", F.lit(False)).unionByName(
        copies.select(F.col("copy_id").alias("later_id"), F.lit(None).cast("array<long>").alias("repeated"), F.lit(True).alias("copy")))
    return (docs.join(marks, F.col("doc_id") == F.col("later_id"), "left").select("doc_id", "text", "copy", "repeated")
            .mapInArrow(_cleaned, "doc_id long, n_words long, n_removed long, kept_text string"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    cleaned = without_repeated_passages(tables.read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
