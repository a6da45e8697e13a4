"""Packing, ranked search and the prefix trie against brute force, on small rows with nulls, ties and repeated rows."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from moraflow.llm import packing, prefixes, search
from moraflow.llm.tokens import WordTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Documents made up for the test, with columns named like the operators' own."""
    draw = random.Random(5)
    words = ["Alpha", "beta,", "gamma.", "délta", "EPSILON", "zeta9", "42", "eta-theta", "ÇA", "don't"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 40, 90]))) for _ in range(60)]
    texts += [None, "", " \n", "the same words twice", "the same words twice", "beta " * 3000, "x" * 20_000, "<|endoftext|> a <|ENDOFTEXT|>."]
    rows = [(i, t, "r", "s", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "alpha beta", "r", "s", 7)], "doc_id long, text string, row string, piece string, length int").repartition(3)


def test_word_tokens_equal_the_whole_texts(docs):
    plain, words = Tokenizer.from_file(TOKENIZER), WordTokens(open(TOKENIZER, encoding="utf-8").read(), most=5)
    texts = [r.text or "" for r in docs.collect()] + ["Él, año. ÉÉ; (a). a.). ?. ¿Qué? × a×b ΣΑΣ İx éa e ́a \x1c x\x85y\xa0z 12,5. ñ.,", "..., 's 'll can't."]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_sequences_hold_every_token_once(docs):
    capacity = 64
    plain = Tokenizer.from_file(TOKENIZER)
    expected = collections.Counter()
    for r in docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, packing.END]
        expected.update((r.doc_id, p, a, tuple(ids[a:a + capacity])) for p, a in enumerate(range(0, len(ids), capacity)))
    placed = packing.pack(packing.token_pieces(docs, TOKENIZER, capacity), capacity).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in placed) == expected
    sequences = collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [a for a, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) <= -(-sum(r.length for r in placed) // capacity) + 1
    whole = packing.packed_sequences(docs, TOKENIZER, capacity).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in placed) and len(whole) == len(sequences)
    assert packing.pack(packing.token_pieces(docs.limit(0), TOKENIZER)).collect() == []


def test_fullest_filling_equals_trying_all():
    draw = random.Random(1)
    for _ in range(200):
        left = dict(sorted(collections.Counter(draw.choices(range(1, 30), k=8)).items(), reverse=True))
        room, sums = draw.randrange(60), {0}
        for length, count in left.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = packing.fullest(left, room)
        assert all(left[length] >= n for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_ranked_search_equals_scoring_everything(spark, docs, monkeypatch):
    items = [(1, "Alpha beta DÉLTA délta"), (2, "the same words"), (3, None), (4, "?!"), (5, "absent"), (6, "gamma 42 zeta9 t"), (6, "gamma 42 zeta9 t")]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    held = [(r.doc_id, collections.Counter(terms(r.text))) for r in docs.collect() if terms(r.text)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    expected = []
    for item, text in dict(items).items():
        scored = []
        for doc, count in held:
            m = 50 + 50 * count.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in set(terms(text)) if t in count)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    for leaf, block in ((search.LEAF, search.BLOCK_CHARS), (2, 30)):  # one node and block, and many of both
        monkeypatch.setattr(search, "LEAF", leaf)
        monkeypatch.setattr(search, "BLOCK_CHARS", block)
        assert sorted(tuple(r) for r in search.ranked_search(docs, asked, best=10).collect()) == expected
    assert search.ranked_search(docs.limit(0), asked).collect() == [] == search.ranked_search(docs, asked.limit(0)).collect()


def test_a_tree_finds_the_few_that_win():
    """Documents of one common term each, and a few with the rare one in leaves of their own."""
    n = 4000
    terms = np.where(np.arange(n) % 1000 == 7, 1, 0)
    tree = search.Tree(np.arange(n), np.full(n, 60), np.arange(n + 1), terms, np.ones(n, np.int64), 2)
    found = []
    tree.search(np.array([0, 1]), np.array([5, 9000]), found, 1, 4)
    assert sorted(-doc for _, doc in found) == [7, 1007, 2007, 3007]
    assert len(tree.nodes) > n // search.LEAF


def trie_of(turns, extra=()):
    """Nodes by brute force over the lists of turns."""
    talks = collections.defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(v)] for c, v in talks.items()}
    members = collections.defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below),
                     sum(not any(k[:-1] == m and k for k in members) for m in below),
                     sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("slice_turns", [prefixes.SLICE_TURNS, 3])
def test_prefix_trie_equals_comparing_all(spark, monkeypatch, slice_turns):
    monkeypatch.setattr(prefixes, "SLICE_TURNS", slice_turns)
    monkeypatch.setattr(prefixes, "RANGE_BITS", 2)
    draw = random.Random(2)
    # turns made up for the test
    turns = [(c, t, ("user", "assistant")[t % 2], f"say {0 if t < c % 13 else draw.randrange(2)} now") for c in range(40) for t in range(c % 13)]
    turns += [(50, None, None, None), (50, 1, "user", ""), (51, 1, "", ""), (51, 1, "", ""), (None, 1, "user", "lost"), (52, 0, "user", "say 0 now")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(60,), (61,), (3,)], "conv_id long")
    found = prefixes.prefix_trie(frame, silent).collect()
    assert sorted((tuple(r) for r in found), key=str) == trie_of(turns, (60, 61, 3))
    assert prefixes.prefix_trie(frame.limit(0)).collect() == []
    assert [tuple(r)[:4] for r in prefixes.prefix_trie(frame.limit(0), silent.limit(1)).collect()] == [(60, 0, None, 1)]
