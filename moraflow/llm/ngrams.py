"""Hashed character n-grams and the linear classifier over their naive Bayes log-count ratios."""

from __future__ import annotations

import numpy as np

DIMENSIONS = 1 << 18
SIZES = (4, 5, 6)
_LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SHIFT = np.uint32(32 - 18)


def present(text: bytes) -> np.ndarray:
    """The hashed n-grams that occur anywhere in ``text`` (A-Z folded), each once."""
    data = np.frombuffer(b" " + text.translate(_LOWER_ASCII) + b" ", np.uint8).astype(np.uint32)
    seen = np.zeros(DIMENSIONS, bool)
    run = np.zeros(len(data), np.uint32)
    for n in range(1, SIZES[-1] + 1):
        if n > len(data):
            break
        run = run[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:]
        if n in SIZES:
            seen[((run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> _SHIFT] = True
    return np.flatnonzero(seen)


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int,
                     smoothing: float = 1.0, least: int = 3, lean: float = 1.0) -> np.ndarray:
    """log of how much more often each n-gram occurs in a toxic text than in a clean one; n-grams of
    fewer than ``least`` texts, or with a ratio within ``lean`` of even, count as uninformative."""
    ratio = np.log((toxic + smoothing) / (n_toxic + 2 * smoothing)) - np.log((clean + smoothing) / (n_clean + 2 * smoothing))
    return np.where((toxic + clean >= least) & (np.abs(ratio) >= lean), ratio, 0.0)


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
                 penalty: float = 1e-3, steps: int = 80) -> tuple[np.ndarray, float]:
    """Weights per n-gram (already multiplied by ``scale``) and the bias of a logistic regression on
    scaled presence features, by accelerated gradient descent over all rows."""
    columns = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    keep = scale[columns] != 0
    columns, row_of = columns[keep], row_of[keep]
    values = scale[columns]
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    # the step follows from the largest curvature of the loss, found by power iteration
    probe = np.ones(len(scale))
    for _ in range(8):
        out = np.bincount(row_of, values * probe[columns], len(rows))
        probe = np.bincount(columns, values * (out * share)[row_of], len(scale))
        norm = np.linalg.norm(probe)
        probe /= max(norm, 1e-12)
    rate = 1 / (norm / 4 + 1 + penalty)
    weights, bias = np.zeros(len(scale)), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(steps):
        margin = np.bincount(row_of, values * ahead[columns], len(rows)) + ahead_bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels)
        new = ahead - rate * (np.bincount(columns, values * error[row_of], len(scale)) + penalty * ahead)
        new_bias = ahead_bias - rate * error.sum()
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights * scale, bias
