"""The trie of conversation beginnings: which conversations start with the same turns, and what sharing them saves.

Every prefix has a digest that is built up turn by turn. Conversations are grouped by the digests of whole blocks of turns first.
Where all that reach a block go on alike, one of them stands for the rest; only blocks where they part are compared turn by turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.llm.mixing import text_size

BLOCK_TURNS = 4
#: turns of one conversation are numbered in slices of so many turn values, so a very long one never meets in one task
SLICE_TURNS = 4096
#: identifiers are joined in ranges of this many bits before a node's list is hashed
RANGE_BITS = 16
_HALVES = ("a", "b")


def _both(make) -> Column:
    """A 128-bit value of two halves, each given by ``make``."""
    return F.struct(*[make(h).alias(h) for h in _HALVES])


def _running(df: DataFrame, value: dict[str, Column], combine, order: list[str]) -> DataFrame:
    """Add running totals of ``value`` within each conversation, in the order of slices and then of ``order``."""
    inside = W.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy("conv_id").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    before = df.groupBy("conv_id", "slice").agg(*[combine(v).alias(f"_{n}") for n, v in value.items()]).select(
        "conv_id", "slice", *[F.coalesce(combine(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in value])
    added = df.withColumns({n: combine(v).over(inside) for n, v in value.items()}).join(before, ["conv_id", "slice"])
    total = (lambda n: F.col(n) + F.col(f"_{n}")) if combine is F.sum else (lambda n: F.col(n).bitwiseXOR(F.col(f"_{n}")))
    return added.withColumns({n: total(n) for n in value}).drop(*[f"_{n}" for n in value])


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id, depth, words, prefix`` and ``parent`` (digests of the turns up to this one and before it), ``block``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marked = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("mark_a"), F.xxhash64(text, F.lit(1), role).alias("mark_b"),
        text_size(text).alias("words"), F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-1 << 62)).alias("slice"))
    placed = _running(marked, {"depth": F.lit(1).cast("long")}, F.sum, ["turn", "mark_a", "mark_b"])
    placed = placed.select("conv_id", "slice", "depth", "words", *[F.xxhash64("depth", f"mark_{h}", F.lit(h)).alias(f"own_{h}") for h in _HALVES])
    summed = _running(placed, {f"upto_{h}": F.col(f"own_{h}") for h in _HALVES}, F.bit_xor, ["depth"])
    return summed.select("conv_id", "depth", "words", _both(lambda h: F.col(f"upto_{h}")).alias("prefix"),
                         _both(lambda h: F.col(f"upto_{h}").bitwiseXOR(F.col(f"own_{h}"))).alias("parent"),
                         F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))


def _nodes(steps: DataFrame) -> DataFrame:
    """``depth, prefix, parent, conv_id, n_convs, words`` of every node below the root."""
    blocks = steps.groupBy("conv_id", "block").agg(F.min_by("parent", "depth").alias("entered"), F.max_by("prefix", "depth").alias("left"))
    # stored, so that the join may split a beginning that very many conversations share
    families = tables.stored(blocks.groupBy("entered").agg(
        (F.min("left") != F.max("left")).alias("part"), F.min("conv_id").alias("first"), F.count("*").alias("members")), "prefix-blocks")
    compared = (blocks.join(families, "entered").where(F.col("part") | (F.col("conv_id") == F.col("first")))
                .select("conv_id", "block", "part", "members"))
    looked_at = steps.join(compared, ["conv_id", "block"])
    alike = looked_at.where(~F.col("part")).select("depth", "prefix", "parent", "conv_id", F.col("members").alias("n_convs"), "words")
    parting = looked_at.where("part").groupBy("depth", "prefix", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"))
    return alike.unionByName(parting)


def _below(shared: DataFrame) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over all subtrees of ``shared`` (``prefix``, ``parent``, null for the root).

    Each round doubles how far down a sum reaches, so deep tries take few rounds."""
    state = tables.stored(shared.withColumnRenamed("parent", "above"), "subtrees")
    while state.where("above IS NOT NULL").limit(1).count():
        gains = state.where("above IS NOT NULL").groupBy(F.col("above").alias("prefix")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = state.select(F.col("prefix").alias("above"), F.col("above").alias("next"))
        state = tables.stored(
            state.join(gains, "prefix", "left").join(further, "above", "left").select(
                "prefix", F.col("next").alias("above"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")), "subtrees")
    return state.drop("above")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lists of each node, which arrive in order, whatever their length together."""
    node, digest = None, sha256()
    for batch in batches:
        done: list[tuple[dict, str]] = []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids"), strict=True):
            if prefix != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = prefix, sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        yield _hashed(done)
    yield _hashed([] if node is None else [(node, digest.hexdigest())])


def _hashed(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    kind = pa.struct([(h, pa.int64()) for h in _HALVES])
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["prefix", "ends_sha256"])


def _ends(steps: DataFrame, conversations: DataFrame, root: Column) -> DataFrame:
    """Per node where conversations end: the hash of their identifiers, ascending."""
    last = steps.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("prefix", root).alias("prefix"))
    lists = (ends.groupBy("prefix", F.shiftright("conv_id", RANGE_BITS).alias("range"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return lists.repartition("prefix").sortWithinPartitions("prefix", "range").mapInArrow(_hash_lists, "prefix struct<a:long,b:long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text`` and any other columns).

    A node of depth d stands for the first d turns of its members. Returns ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (words that its subtree holds once instead of once per member) and ``ends_sha256`` (of the members that end
    here, comma-joined). ``conversations`` may name conversations without any turn, which belong to the root alone.

    Turns are sorted by ``turn``, null first; repeated rows are repeated turns. A null role or text is empty, and turns without
    ``conv_id`` belong to no conversation. Without conversations there is no node, not even a root.
    """
    steps = tables.stored(prefixes(turns), "conversation-prefixes")
    named = steps.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    everyone = named.distinct()
    root = _both(lambda h: F.lit(0).cast("long"))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), root.alias("prefix"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("words"))
    nodes = tables.stored(top.unionByName(_nodes(steps)), "prefix-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(
        F.count("*").alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("tails"))
    known = nodes.join(children, "prefix", "left").fillna(0, ["n_children", "tails"])
    # below a node with one member lies a single line of turns; only shared nodes need sums
    shared = known.where("n_convs > 1").select(
        "prefix", "parent", F.when(F.col("n_children") == 0, 1).otherwise(F.col("tails")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.where("n_convs > 1 OR depth = 0").select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_of_shared"))
    lone = (F.col("n_convs") == 1) & (F.col("depth") > 0)
    return (known.join(_below(shared), "prefix", "left").join(_ends(steps, everyone, root), "prefix", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_of_shared", F.when(lone, F.col("conv_id"))).alias("parent_conv_id"), "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0).cast("long")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
