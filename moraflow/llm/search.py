"""Rank documents for search items by the weights and frequencies of the terms they share.

Every document is reduced to the items' terms, most frequent first. Each task sorts its documents' term vectors, so that common
beginnings lie together and form a tree; every node knows the highest frequency of each term and the lowest length measure below
it. For each item the tree is searched depth first, best child first, and a branch is left out when even these extremes could not
beat the documents found so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables

BEST = 50
#: text of the items that are searched together; more items take further passes over the documents
BLOCK_CHARS = 200_000
#: a first look at one document in so many gives every item a score to beat
FIRST_LOOK = 32
#: documents under a node that are compared one by one, and terms of one tree
LEAF, TREE_TERMS = 128, 3_000_000
#: letters and digits stay, with A-Z folded, like all bytes beyond ASCII; anything else separates terms
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n, terms, tfs``: all terms of each document counted, and the frequencies of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value
        for batch in batches:
            sizes, terms, tfs, ends = [], [], [], [0]
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                times = Counter(found)
                here = times.keys() & place.keys()
                terms += map(place.__getitem__, here)
                tfs += map(times.__getitem__, here)
                sizes.append(len(found))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, k)) for v, k in ((terms, pa.int32()), (tfs, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<long>")


def _share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


@dataclass
class Node:
    """Documents ``a`` to ``b`` of the sorted vectors, which begin alike."""

    a: int
    b: int
    children: list[int]


class Tree:
    """The sorted term vectors of some documents. ``tops`` has each node's highest frequency of every term."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, tfs: np.ndarray, width: int):
        order = np.lexsort((terms, np.repeat(np.arange(len(ids)), np.diff(starts))))
        terms, tfs = terms[order], tfs[order]
        packed = terms.astype(">u4").tobytes()
        paths = [packed[4 * a:4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        by_path = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        sizes = np.diff(starts)[by_path]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(starts[by_path] - self.starts[:-1], sizes) + np.arange(len(terms))
        self.ids, self.m, self.terms, self.tfs = ids[by_path], m[by_path], terms[source], tfs[source]
        self.owner = np.repeat(np.arange(len(ids)), sizes)
        self.nodes: list[Node] = []
        self._grow(0, len(ids), 0)
        self.tops = np.zeros((len(self.nodes), width), np.int64)
        self.lowest = np.zeros(len(self.nodes), np.int64)
        for i in range(len(self.nodes) - 1, -1, -1):  # children come after their parent
            node = self.nodes[i]
            if node.children:
                self.tops[i], self.lowest[i] = self.tops[node.children].max(0), self.lowest[node.children].min()
            else:
                part = slice(self.starts[node.a], self.starts[node.b])
                np.maximum.at(self.tops[i], self.terms[part], self.tfs[part])
                self.lowest[i] = self.m[node.a:node.b].min()

    def _grow(self, a: int, b: int, depth: int) -> None:
        """Add the node of documents ``a`` to ``b``, which share their first ``depth`` terms, and all nodes below it."""
        waiting = [(a, b, depth, None)]
        while waiting:
            a, b, depth, parent = waiting.pop()
            at = len(self.nodes)
            self.nodes.append(Node(a, b, []))
            if parent is not None:
                self.nodes[parent].children.append(at)
            if b - a <= LEAF:
                continue
            first, last = (self.terms[self.starts[i]:self.starts[i + 1]] for i in (a, b - 1))
            n = min(len(first), len(last))
            apart = np.flatnonzero(first[depth:n] != last[depth:n])
            depth = depth + int(apart[0]) if len(apart) else n  # what the outermost vectors share, all between them share
            places = self.starts[a:b] + depth
            longer = places < self.starts[a + 1:b + 1]
            branch = np.where(longer, self.terms[np.minimum(places, len(self.terms) - 1)], -1)
            cuts = [a, *(np.flatnonzero(branch[1:] != branch[:-1]) + a + 1).tolist(), b]
            if len(cuts) == 2:  # equal vectors
                cuts = [*range(a, b, LEAF), b]
            # branches of few documents are kept together
            groups, begin = [], a
            for c, d in zip(cuts[:-1], cuts[1:], strict=True):
                if d - begin > LEAF:
                    if c > begin:
                        groups.append((begin, c))
                    begin = c
            groups.append((begin, b))
            waiting += [(c, d, depth, at) for c, d in groups]

    def search(self, terms: np.ndarray, weights: np.ndarray, found: list[tuple[int, int]], least: int, best: int) -> None:
        """Put the best documents into the heap ``found`` as (score, -document id), from a score of ``least`` on."""
        dense = np.zeros(self.tops.shape[1], np.int64)
        dense[terms] = weights
        bounds = (_share(self.tops[:, terms], self.lowest[:, None]) * weights).sum(1)
        waiting = [0]
        while waiting:
            at = waiting.pop()
            if bounds[at] < (max(found[0][0], least) if len(found) == best else least):
                continue
            node = self.nodes[at]
            if node.children:
                waiting += sorted(node.children, key=bounds.__getitem__)
                continue
            part = slice(self.starts[node.a], self.starts[node.b])
            weight = dense[self.terms[part]]
            hit = np.flatnonzero(weight)
            doc = self.owner[part][hit]
            scores = np.zeros(node.b - node.a, np.int64)
            np.add.at(scores, doc - node.a, weight[hit] * _share(self.tfs[part][hit], self.m[doc]))
            for i in np.flatnonzero(scores >= max(least, found[0][0] if len(found) == best else 0)):
                entry = (int(scores[i]), -int(self.ids[node.a + i]))
                if len(found) < best:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)


def _search(vectors: DataFrame, model, best: int) -> DataFrame:
    """Each task's best documents for every item: ``item, doc_id, score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, ranks, weights, docs, words, least = model.value
        found: list[list[tuple[int, int]]] = [[] for _ in items]

        def look(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
            terms, tfs = (table.column(c).chunk(0) for c in ("terms", "tfs"))
            starts = terms.offsets.to_numpy().astype(np.int64)
            tree = Tree(ids, 50 + 50 * n * docs // words, starts - starts[0], ranks[terms.flatten().to_numpy()], tfs.flatten().to_numpy(), len(ranks))
            for i, item in enumerate(items):
                tree.search(ranks[item], weights[item], found[i], least[i], best)

        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > TREE_TERMS:
                look(held)
                held, size = [], 0
        if held:
            look(held)
        rows = [(i, -doc, score) for i, entries in enumerate(found) for score, doc in entries]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[1:]]], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    return (found.withColumn("rank", F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
            .where(F.col("rank") <= best))


def _search_block(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """``item`` (place in ``texts``), ``rank, doc_id, score``."""
    spark = docs.sparkSession
    wanted = [set(terms_of(text)) for text in texts]
    vocabulary = sorted(set().union(*wanted))
    place = {t: i for i, t in enumerate(vocabulary)}
    vectors = tables.stored(_vectors(docs, vocabulary).where("n > 0"), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.lexsort((np.arange(len(ranks)), -frequency))] = np.arange(len(ranks))
    items = [np.array(sorted(place[t] for t in terms), np.int64) for terms in wanted]
    shared = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())

    def model(least: list[int]):
        return spark.sparkContext.broadcast((items, ranks, weights, n_docs, n_terms, least))

    first = _search(shared.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0), model([1] * len(items)), best)
    least = [1] * len(items)
    for row in _ranked(first, best).where(F.col("rank") == best).collect():
        least[row["item"]] = row["score"]
    return _ranked(_search(shared, model(least), best), best)


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of every item, equal scores by ascending ``doc_id``.

    ``docs`` has ``doc_id``, ``text`` and any other columns, ``items`` has ``item_id`` and ``text``. Documents without a shared term
    are no result, so items without terms (or a null text) have none, as with no documents at all. Repeated documents are ranked
    each on its own; repeated items are searched once. Documents without ``doc_id`` are left out of the ranking but count.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
            found = _search_block(docs, [r["text"] for r in rows], best)
            results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
