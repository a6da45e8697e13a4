"""Vectorised word hashing for the operators that work on word sequences inside Arrow batches.

Words are the runs between the ASCII white-space characters. A word's hash is a polynomial over its
bytes, read off running sums, so a whole block of texts is hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (all results stay unsigned)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of ``data``."""
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all words of ``text``, block by block to bound memory."""
    data, at, found = np.frombuffer(text, np.uint8), 0, []
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # cut at white space, after the block when one word fills it
            spaces = np.flatnonzero(_IS_SPACE[data[at:end]])
            while not len(spaces) and end < len(data):
                step = np.flatnonzero(_IS_SPACE[data[end:end + BLOCK_BYTES]])
                spaces, end = (step[:1] + end - at, end) if len(step) else (spaces, min(end + BLOCK_BYTES, len(data)))
            end = at + int(spaces[-1]) + 1 if len(spaces) else end
        starts, hashes = _hash_block(data[at:end])
        found.append((starts + at, hashes))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([s for s, _ in found]), np.concatenate([h for _, h in found])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts (null as empty) of about ``block_bytes`` together, with the first one's row."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= block_bytes:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block


def hashed_texts(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text's row, all word hashes, and the word offset of each text.

    ``lower`` folds A-Z before hashing.
    """
    for first, block in text_blocks(texts):
        joined = b"\n".join(block)
        starts, hashes = hash_words(joined.translate(_LOWER_ASCII) if lower else joined)
        ends = np.cumsum([len(t) + 1 for t in block])
        yield first, hashes, np.concatenate([[0], np.searchsorted(starts, ends)])
