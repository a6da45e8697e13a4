"""Context-tree weighting over bytes: each byte is eight binary decisions, and every decision mixes
the Krichevsky-Trofimov estimates of all context depths by how well each depth explained training.

A *gram* is ``DEPTH`` context bytes followed by the byte they predict, packed into an integer. The
training corpus enters only as gram counts, so the counting is an ordinary distributed sum.

The trees hang together only near their roots: below a node of ``SPLIT`` context bytes each subtree stands alone. So grams are dealt
out by their nearest bytes, every part sums up its own subtrees (``branch_sums``), the roots are joined from these sums, whose number
depends on the alphabet alone (``Roots``), and every part then gives the probability of its grams (``log10_of``).
"""

from __future__ import annotations

import numpy as np

DEPTH, SPLIT = 5, 2
_SMALL = 4096
_LOG_HALVES = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_SMALL) + 0.5))])
_LOG_FACTORIALS = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_SMALL) + 1.0))])


def _log_rising(n: np.ndarray, table: np.ndarray, start: float) -> np.ndarray:
    """log(start * (start+1) * ... * (start+n-1)): a table for small n, Stirling's series beyond."""
    small = table[np.minimum(n, _SMALL).astype(np.int64)]
    x = np.maximum(n, _SMALL) + start
    large = (x - 0.5) * np.log(x) - x + 1 / (12 * x)
    x0 = _SMALL + start
    offset = table[_SMALL] - ((x0 - 0.5) * np.log(x0) - x0 + 1 / (12 * x0))
    return np.where(n <= _SMALL, small, large + offset)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the KT probability of any sequence with these counts."""
    return (_log_rising(zeros, _LOG_HALVES, 0.5) + _log_rising(ones, _LOG_HALVES, 0.5)
            - _log_rising(zeros + ones, _LOG_FACTORIALS, 1.0))


def grams_of(padded: np.ndarray, depth: int) -> np.ndarray:
    """The gram ending at each byte of ``padded`` from position ``depth`` on."""
    grams = np.zeros(len(padded) - depth, np.int64)
    for j in range(depth + 1):
        grams <<= 8
        grams |= padded[j:len(padded) - depth + j]
    return grams


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _nodes(grams: np.ndarray, bit: int) -> np.ndarray:
    """The deepest node that decides ``bit``: the context bytes, then a one and the bits before this one."""
    return (grams >> 8 << 8) | (1 << bit) | ((grams & 255) >> (8 - bit))


class _Subtrees:
    """Levels of one bit's tree, deepest first, up to the nodes of ``SPLIT`` context bytes: sorted ``keys``, counts, each node's
    place in the next level (``parents``), the share of its weight that stops there, and the log weight of the last level."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, bit: int):
        level, where = np.unique(_nodes(grams, bit), return_inverse=True)
        one = (grams >> (7 - bit)) & 1
        zeros, ones = (np.bincount(where, counts * chosen, len(level)) for chosen in (1 - one, one))
        self.keys, self.zeros, self.ones, self.parents = [level], [zeros], [ones], []
        self.stop, self.weight = [np.ones(len(level))], log_kt(zeros, ones)
        for depth in range(DEPTH - 1, SPLIT - 1, -1):
            level, where = np.unique(level & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            zeros, ones = (np.bincount(where, n, len(level)) for n in (zeros, ones))
            stop, weight = _weigh(zeros, ones, np.bincount(where, self.weight, len(level)))
            self.parents.append(where)
            for kept, new in ((self.keys, level), (self.zeros, zeros), (self.ones, ones), (self.stop, stop)):
                kept.append(new)
            self.weight = weight


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much of a node's weight lies on stopping there, and its log weight, from the log weight ``below`` it."""
    here = log_kt(zeros, ones)
    both = np.logaddexp(here, below)
    return np.exp(here - both), both - np.log(2)


def branch_sums(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of ``SPLIT`` - 1 context bytes with what these grams add to their zeros, ones and log weight below."""
    parts = []
    for bit in range(8):
        tree = _Subtrees(grams, counts, bit)
        level, where = np.unique(tree.keys[-1] & ((1 << 8 * SPLIT) - 1), return_inverse=True)
        parts.append([level, *(np.bincount(where, v, len(level)) for v in (tree.zeros[-1], tree.ones[-1], tree.weight))])
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


class Roots:
    """The trees' first levels, dense by node: the probability of a one where no deeper node is known, and what the estimates of
    deeper nodes are added to (``mixed``) and weighted with (``rest``)."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        size = 1 << 8 * SPLIT
        zeros, ones, below = (np.bincount(nodes, v, size) for v in (zeros, ones, below))
        near = np.arange(size) & 255
        stop, weight = _weigh(zeros, ones, below)
        zeros0, ones0, below0 = (np.bincount(near, np.where(zeros + ones > 0, v, 0), 256) for v in (zeros, ones, weight))
        stop0, first = _weigh(zeros0, ones0, below0)[0], _estimate(zeros0, ones0)
        mixed, rest = (stop0 * first)[near], (1 - stop0)[near]
        here = _estimate(zeros, ones)
        self.one = np.where(zeros + ones > 0, mixed + rest * here, first[near])
        self.mixed, self.rest = mixed + rest * stop * here, rest * (1 - stop)


def log10_of(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, roots: Roots) -> np.ndarray:
    """log10 probability of the last byte of each gram in ``wanted``, given its context; ``grams`` are all known ones with the same
    nearest bytes, and ``counts`` how often each occurred."""
    total, near = np.zeros(len(wanted)), (1 << 8 * SPLIT) - 1
    for bit in range(8):
        tree, nodes = _Subtrees(grams, counts, bit), _nodes(wanted, bit)
        one = roots.one[nodes & near]
        mixed, rest = roots.mixed[tree.keys[-1] & near], roots.rest[tree.keys[-1] & near]
        for i in range(DEPTH - SPLIT, -1, -1):
            here, keys = _estimate(tree.zeros[i], tree.ones[i]), tree.keys[i]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, asked := nodes & ((1 << 8 * (DEPTH - i + 1)) - 1)), len(keys) - 1)
                one = np.where(keys[at] == asked, (mixed + rest * here)[at], one)
            if i:
                mixed, rest = mixed + rest * tree.stop[i] * here, rest * (1 - tree.stop[i])
                mixed, rest = mixed[tree.parents[i - 1]], rest[tree.parents[i - 1]]
        total += np.log10(np.where((wanted >> (7 - bit)) & 1, one, 1 - one))
    return total
