"""Pack tokenized documents into training sequences of a fixed size, with as little space left over as possible.

Only how often each length occurs matters for the packing, and there are at most ``capacity`` lengths. So the executors count
the lengths, and the plan is made from these counts: take the longest piece left, find the lengths that fill the rest of its
sequence best (sums that can be reached are the set bits of one number), and repeat that filling as often as the counts allow.
Then every piece looks up its own place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moraflow.llm import tables
from moraflow.llm.tokens import word_tokens

CAPACITY = 4096
#: token that ends every document
END = 1
#: pieces are numbered in slices of so many rows, so that a very common length never meets in one task
SLICE_BITS = 16
_FLUSH_BYTES = 1 << 25


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every row of ``docs`` (``doc_id``, ``text`` and any other columns).

    ``tokenizer`` is the path of a tokenizer definition that drops white space; ``ids`` are little-endian unsigned 32-bit
    numbers. The ``end`` token closes every document, so a null or empty text is one piece of one token. Documents longer than
    ``capacity`` are cut into full pieces and a last one. Repeated rows give repeated pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    closing, step = end.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition.value)
        names = ["doc_id", "piece", "start", "length", "ids"]
        rows: list[tuple] = []
        size = 0

        def take() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + closing
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > _FLUSH_BYTES:
                    yield take()
                    rows, size = [], 0
        yield take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``left`` is how many there are, longest length first."""
    reached, steps = 1, []
    for length, count in left.items():
        if length > room or not count:
            continue
        steps.append((length, reached))
        count, copies = min(count, room // length), 1
        while count:  # 1, 2, 4, ... copies and the remainder reach every number up to count
            copies = min(copies, count)
            reached |= reached << length * copies
            count, copies = count - copies, copies * 2
        reached &= (1 << room + 1) - 1
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all pieces, as rows ``length, first, copies, sequence, offset``.

    The pieces numbered from ``first`` on among those of their ``length`` go into the sequences from ``sequence`` on, ``copies``
    into each, from ``offset`` on. A filling is used until one of its lengths runs short, so the plan's size depends on
    ``capacity`` and not on the number of pieces.
    """
    left = dict(sorted(counts.items(), reverse=True))
    used, plan, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[length] // copies for length, copies in chosen.items()), 0
        for length, copies in chosen.items():
            plan.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            left[length] -= times * copies
            offset += length * copies
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` between 1 and ``capacity`` and any other columns
    but these two."""
    columns = pieces.columns
    row = F.monotonically_increasing_id()
    # stored, so that a recomputed task never numbers its rows anew
    numbered = tables.stored(pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long").alias("of_length"), row.alias("row")), "pieces")
    numbered = numbered.withColumn("slice", F.shiftright("row", SLICE_BITS))
    in_slices = tables.stored(numbered.groupBy("of_length", "slice").count(), "lengths")
    plan = plan_sequences({r.of_length: r.n for r in in_slices.groupBy("of_length").agg(F.sum("count").alias("n")).collect()}, capacity)
    starts = in_slices.select("of_length", "slice", (F.sum("count").over(W.partitionBy("of_length").orderBy("slice")) - F.col("count")).alias("start"))
    ranked = (numbered.withColumn("rank", F.row_number().over(W.partitionBy("of_length", "slice").orderBy("row")) - 1)
              .join(starts, ["of_length", "slice"]).select("piece", "of_length", (F.col("start") + F.col("rank")).alias("number")))
    places = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, copies, sequence, offset = places.value.T
        keys = (lengths << 48) + first
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("of_length", "number"))
            at = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            turn = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array(sequence[at] + turn // copies[at]), pa.array(offset[at] + turn % copies[at] * length)],
                ["piece", "sequence_id", "offset"])

    kind = ranked.schema["piece"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"piece {kind}, sequence_id long, offset long")
    return placed.select(*[F.col("piece")[c].alias(c) for c in columns], "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``ids`` (as in ``token_pieces``) and ``doc_ids`` in their order."""
    placed = pack(token_pieces(docs, tokenizer, capacity), capacity)
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(tables.read(spark, folder, "documents"), tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
