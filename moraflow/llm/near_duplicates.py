"""Near-duplicate groups by MinHash.

Every document's set of word shingles is hashed once into bins (one permutation), empty bins borrow from
filled ones, and bins form bands. Documents that agree in a band meet in a bucket; each is compared with a
few centres of its bucket, on the full sets, which joins most near copies. An exact search by rare shingles
then settles every pair of these documents that is still in different groups. Equal sets are one vertex
throughout, so large groups of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.llm.graphs import components
from moraflow.llm.signatures import band_keys, shingle_set
from moraflow.llm.words import hashed_texts
from moraflow.operators.sizing import broadcast_if_small

SHINGLE_WORDS = 2
PERCENT = 80
#: members of a bucket that all others are compared with before the exact search; more save it work, but decide nothing
CENTRES = 4


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, int | None]]:
    """Row, shingle set and the set's 64-bit name (none for an empty set) of each text."""
    for first, hashes, at in hashed_texts(texts, lower=True):
        for i in range(len(at) - 1):
            found = shingle_set(hashes[at[i]:at[i + 1]], size)
            name = int.from_bytes(blake2b(found, digest_size=8).digest(), "little", signed=True) if len(found) else None
            yield first + i, found, name


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, vertex, bands`` of every row; ``vertex`` names the set and is null when it is empty."""
    def sketch(batches):
        for batch in batches:
            rows = [(len(s), v, band_keys(s).view(np.int64) if len(s) else []) for _, s, v in _sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "vertex", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, vertex long, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches):
        for batch in batches:
            rows = [(v, s.view(np.int64)) for _, s, v in _sets(batch.column("text"), size) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["vertex", "shingles"])

    return docs.select("text").mapInArrow(collect, "vertex long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets share at least ``percent`` of their union."""
    first = sets.select(F.col("vertex").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("vertex").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(first, "a").join(second, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared")))
            .select(*pairs.columns))


def _with_centres(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of every member of a bucket with its centres. Sizes that alone rule out enough overlap are left out.

    ``members`` has ``bucket, vertex, n_shingles``.
    """
    order = F.xxhash64("vertex")
    drawn = (members.groupBy("bucket", F.pmod(order, F.lit(CENTRES)).alias("slot"))
             .agg(F.min_by("vertex", order).alias("centre"), F.min_by("n_shingles", order).alias("size"))
             .select(F.col("bucket").alias("of_bucket"), "centre", "size"))
    comparable = ((F.col("bucket") == F.col("of_bucket")) & (F.col("vertex") != F.col("centre"))
                  & (100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles")))
    return members.join(drawn, comparable).select(F.least("centre", "vertex").alias("a"), F.greatest("centre", "vertex").alias("b")).distinct()


def _still_apart(labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of sets in different groups that can share enough, and their groups.

    Every set is ordered from its rarest shingle on. The first shingle that two sets share has their whole overlap
    behind it in both, so they can only be near copies if it stands early enough in each.
    """
    shingles = sets.select("vertex", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = (shingles.join(shared, "shingle").groupBy("vertex", "n")
               .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("ordered")))
    early = (ordered.select("vertex", "n", F.size("ordered").alias("n_shared"), F.posexplode("ordered").alias("at", "entry"))
             .select("vertex", "n", F.col("entry.shingle").alias("shingle"), (F.col("n_shared") - F.col("at")).alias("behind"))
             .where(100 * F.col("behind") >= percent * F.col("n")))
    early = tables.stored(early.join(labels, "vertex"), "rare-shingles")
    # the members of a shingle's largest group are only compared with the others, never with each other
    largest = (early.groupBy("shingle", "label").agg(F.count("*").alias("times")).groupBy("shingle")
               .agg(F.max_by("label", F.struct("times", "label")).alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    others = early.join(largest, "shingle").where("label != largest").select(
        F.col("shingle").alias("of_shingle"), F.col("vertex").alias("other"), F.col("n").alias("other_n"),
        F.col("behind").alias("other_behind"), F.col("label").alias("other_label"))
    comparable = ((F.col("shingle") == F.col("of_shingle")) & (F.col("label") != F.col("other_label"))
                  & ((100 + percent) * F.least("behind", "other_behind") >= percent * (F.col("n") + F.col("other_n"))))
    return early.join(others, comparable).select(
        F.least("other", "vertex").alias("a"), F.greatest("other", "vertex").alias("b"),
        F.least("other_label", "label").alias("group_a"), F.greatest("other_label", "label").alias("group_b")).distinct()


def _links(docs: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame:
    """Group label (``vertex, label``), the smallest set linked with it, of every set that shares a bucket."""
    in_buckets = sketched.select(F.explode("bands").alias("bucket"), "vertex", "n_shingles")
    crowded = (in_buckets.groupBy("bucket").agg(F.min("vertex").alias("low"), F.max("vertex").alias("high"))
               .where("low < high").select("bucket"))
    members = tables.stored(in_buckets.join(crowded, "bucket", "left_semi").distinct(), "buckets")
    wanted = (sketched.join(members.select("vertex").distinct(), "vertex", "left_semi")
              .groupBy("vertex").agg(F.min("doc_id").alias("wanted_id")).select("wanted_id"))
    sets = tables.stored(full_sets(docs.join(broadcast_if_small(tables.stored(wanted, "set-owners")),
                                             F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi"), size)
                         .groupBy("vertex").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    labels = members.select("vertex", F.col("vertex").alias("label")).distinct()
    labels = _merged(labels, _confirmed(_with_centres(members, percent), sets, percent))
    apart = _confirmed(_still_apart(labels, sets, percent), sets, percent)
    return _merged(labels, apart.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the groups that ``links`` (``a, b``) name; all others keep their label."""
    joined = components(tables.stored(links, "links")).select(F.col("vertex").alias("group"), F.col("label").alias("joined"))
    return tables.stored(labels.join(broadcast_if_small(joined), F.col("label") == F.col("group"), "left")
                         .select("vertex", F.coalesce("joined", "label").alias("label")), "labels")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``, other columns).

    Documents are linked when their sets of ``size``-word shingles (A-Z folded; a shorter text is one shingle)
    share at least ``percent`` of their union; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words are linked with nothing. Rows that repeat a ``doc_id`` get a result each.
    """
    sketched = tables.stored(sketches(docs, size), "sketches")
    labels = _links(docs, sketched.where(F.col("vertex").isNotNull()), size, percent)
    labelled = (sketched.drop("bands").join(labels, "vertex", "left")
                .withColumn("label", F.coalesce("label", "vertex")))
    first = (labelled.where(F.col("label").isNotNull()).groupBy("label")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    component = F.coalesce("first_id", "doc_id")
    return labelled.join(first, "label", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int) -> DataFrame:
    """The rows of ``docs`` without those that a near copy with a smaller ``doc_id``, by ``size``-word shingles, stands for."""
    gone = tables.stored(near_duplicate_groups(docs, size).where("not kept").select(F.col("doc_id").alias("gone_id")), "near-copies")
    return docs.join(broadcast_if_small(gone), F.col("doc_id") == F.col("gone_id"), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    return near_duplicate_groups(tables.read(spark, folder, "documents").select("doc_id", "text"))
