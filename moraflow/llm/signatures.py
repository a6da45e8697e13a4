"""One-permutation MinHash signatures with optimal densification."""

from __future__ import annotations

import numpy as np

from moraflow.llm.words import mix

BANDS, ROWS = 32, 4
_BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - _BINS.bit_length() + 1)
_EDGES = np.arange(_BINS, dtype=np.uint64) << _BIN_SHIFT
#: for every bin, the bins it borrows from in turn while they are empty
_DONORS = np.random.default_rng(7).integers(0, _BINS, (4096, _BINS))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, sorted; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    run = np.full(n, size, np.uint64)
    for j in range(size):
        run = mix(run * np.uint64(0x9E3779B97F4A7C15) + words[j:n + j])
    return np.unique(run)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band for a non-empty sorted set: a single pass hashes every shingle into its bin,
    each bin keeps its minimum, and empty bins borrow along a fixed random sequence of bins."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.append(at[1:], len(shingles)) > at
    donor, turn = np.arange(_BINS), 0
    while True:
        empty = np.flatnonzero(~filled[donor])
        if not len(empty):
            break
        donor[empty] = _DONORS[turn % len(_DONORS), empty] if turn < len(_DONORS) else np.flatnonzero(filled)[0]
        turn += 1
    values = mix(shingles[at[donor]]).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, j])
    return keys
