from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    """``(item_id, rank, doc_id, score)`` of ``(id, text)`` rows, scored one by one."""
    counts = [(d, Counter(terms_of(t))) for d, t in docs]
    known, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for d, c in counts:
            m = 25 + 75 * c.total() * known // max(1, length)
            score = 0
            for t in terms_of(text):
                weight = math.floor(1000 * math.log((2 * known + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m)) if c[t] else 0
            if score > 0:
                scored.append((-score, d))
        rows += [(item_id, n, d, -s) for n, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("sizes", [(search.BLOCK_ITEMS, search.TILE_DOCS, search.LARGEST_WEIGHT), (7, 16, 900)])
def test_ranks_equal_brute_force(spark, monkeypatch, sizes):
    for name, value in zip(("BLOCK_ITEMS", "TILE_DOCS", "LARGEST_WEIGHT"), sizes, strict=True):
        monkeypatch.setattr(search, name, value)
    monkeypatch.setattr(search, "TILE_TERMS", 8)
    rng = random.Random(3)
    words = [*(f"w{k}" for k in range(40)), "ÉTÉ", "Ünder_score", "日本", "x-y", "7", "it's", "\x7f", "{a}"]
    draw = lambda n: " ".join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(k, draw(rng.choice([1, 5, 40, 300]))) for k in range(200)]
    # Copies tie, and words that only one item holds occur nowhere.
    docs += [(k, docs[k % 3][1]) for k in range(200, 260)] + [(300, None), (301, ""), (302, "..."), (303, "zz " * 50)]
    items = [(k, draw(rng.choice([1, 6, 30]))) for k in range(20)] + [(20, None), (21, ""), (22, "nowhere"), (23, "zz zz w1"), (23, "zz zz w1")]
    tables = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    got = search.ranked_documents(*tables)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string, score int")
    one = spark.createDataFrame([(1, 1, "word", 0)], none.schema)
    assert [search.ranked_documents(a, b).count() for a, b in ((none, one), (one, none), (none, none), (one, one))] == [0, 0, 0, 1]


def test_best_documents_of_each_item():
    item, doc, score = np.array([0, 0, 1, 0, 1]), np.array([5, 3, 9, 1, 2]), np.array([7, 7, 1, 6, 1])
    assert [x.tolist() for x in search.best_of(item, doc, score, 2)] == [[0, 0, 1, 1], [3, 5, 2, 9], [7, 7, 1, 1]]
