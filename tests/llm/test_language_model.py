"""The language model against a context tree that is worked out node by node."""

import collections
import functools
import math
import random

import numpy as np
import pytest

from moraflow.llm import context_tree, language_model

DEPTH = context_tree.DEPTH


def kt(zeros: int, ones: int) -> float:
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def brute_force(learn: list[bytes]):
    """log10 probability of a text and its end, by mixing the estimates of all context lengths at every bit."""
    counts = collections.defaultdict(lambda: [0, 0])
    for text in learn:
        data = b"\0" * DEPTH + text + b"\0"
        for i in range(DEPTH, len(data)):
            for bit in range(8):
                for d in range(DEPTH + 1):
                    counts[data[i - d:i], bit, data[i] >> (8 - bit)][data[i] >> (7 - bit) & 1] += 1
    children = collections.defaultdict(list)
    for context, bit, before in counts:
        if context:
            children[context[1:], bit, before].append((context, bit, before))

    @functools.cache
    def weigh(node):
        """Log weight of a node, and the share of it that stops there."""
        here = kt(*counts[node])
        if len(node[0]) == DEPTH:
            return here, 1.0
        both = np.logaddexp(here, sum(weigh(child)[0] for child in children[node]))
        return both - math.log(2), math.exp(here - both)

    def score(text: bytes) -> float:
        total, data = 0.0, b"\0" * DEPTH + text + b"\0"
        for i in range(DEPTH, len(data)):
            for bit in range(8):
                one, mixed, rest = 0.5, 0.0, 1.0
                for d in range(DEPTH + 1):
                    node = (data[i - d:i], bit, data[i] >> (8 - bit))
                    if node not in counts:
                        break
                    zeros, ones = counts[node]
                    estimate, stop = (ones + 0.5) / (zeros + ones + 1), weigh(node)[1]
                    one, mixed, rest = mixed + rest * estimate, mixed + rest * stop * estimate, rest * (1 - stop)
                total += math.log10(one if data[i] >> (7 - bit) & 1 else 1 - one)
        return total

    return score


@pytest.mark.parametrize("frequent, part", [(16_000_000, 250_000), (40, 150)])  # all looked up in the tasks, and most joined
def test_scores_equal_brute_force(spark, monkeypatch, frequent, part):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "PART_GRAMS", part)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["the", "cat", "Sat", "on", "é😀", "mat", "rattan"], k=draw.randrange(12))) for _ in range(40)] + [None, "", "zzz unseen"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    learn = docs.where("doc_id % 3 > 0 AND doc_id < 42")
    known = [t or "" for i, t in enumerate(texts) if i % 3 and i < 42]
    score = brute_force([t.encode() for t in known])
    tokens = collections.Counter(w for t in known for w in [*t.lower().split(), None])
    size = tokens.total() + 0.5 * (len(tokens) + 1)
    found = {r.doc_id: r for r in language_model.score_texts(docs, learn).collect()}
    assert set(found) == set(range(len(texts)))
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), None]
        assert found[i].score == pytest.approx(score((t or "").encode()), rel=1e-9)
        assert found[i].base_score == pytest.approx(sum(math.log10((tokens[w] + 0.5) / size) for w in words), rel=1e-9)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in tokens for w in words))


def test_context_tree_is_a_distribution():
    grams = np.array([int.from_bytes(b"xxxx" + b, "big") for b in (b"ab", b"ba", b"ac")])
    counts = np.array([50, 40, 10])
    roots = context_tree.Roots(*context_tree.branch_sums(grams, counts))
    for context in (b"xxxxa", b"xxxxb", b"yyyya", b"12345"):
        wanted = (int.from_bytes(context, "big") << 8) | np.arange(256)
        assert abs((10 ** context_tree.log10_of(wanted, grams, counts, roots)).sum() - 1) < 1e-9
    likely, less = context_tree.log10_of(grams[[0, 2]], grams, counts, roots)
    assert likely > less
