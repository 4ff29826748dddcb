"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fieldforce.llm import lexsearch

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string, score string, norm string", "item_id string, text string, rank string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def expected(docs, items, top):
    bags = [(key, Counter(terms(text))) for key, text in docs]
    bags = [(key, bag) for key, bag in bags if bag]
    n_docs, n_words = len(bags), sum(bag.total() for _, bag in bags)
    holders = Counter(word for _, bag in bags for word in bag)
    out = []
    for item, text in items:
        found = []
        for key, bag in bags:
            norm = 25 + 75 * bag.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1))) * (10**9 * bag[word] // (1000 * bag[word] + 8 * norm))
                for word in terms(text)
            )
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=repr)


def sample():
    r = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Ünï", "É9", "x-y", "don't"]
    docs = [" ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(300)]
    docs += [None, "", "?! -", *docs[:3] * 12, " ".join(r.choices(words, k=20_000))]
    docs = [(i * 7 % 1009, text) for i, text in enumerate(docs)]
    items = [(f"i{i}", " ".join(r.choices(words, k=r.randint(1, 25)))) for i in range(20)]
    return [*docs, docs[0], docs[0], (None, docs[1][1])], [*items, items[0], ("none", None), ("unknown", "zzz"), (None, "W1 w1 w2"), ("copy", docs[2][1])]


@pytest.mark.parametrize("part_bytes", [400, 1 << 20])
def test_ranks_equal_those_of_scoring_all_pairs(spark, part_bytes):
    docs, items = sample()
    table = spark.createDataFrame([(*doc, "clash", "clash") for doc in docs], DOCS).repartition(4)
    found = lexsearch.best_documents(table, spark.createDataFrame([(*item, "clash") for item in items], ITEMS), part_bytes=part_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items, 10)


def test_empty_tables(spark):
    docs, items = sample()
    some, none = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries, no_queries = spark.createDataFrame(items, "item_id string, text string"), spark.createDataFrame([], "item_id string, text string")
    assert lexsearch.best_documents(none, queries).collect() == []
    assert lexsearch.best_documents(some, no_queries).collect() == []


def test_blocks_do_not_change_scores(monkeypatch):
    r = np.random.default_rng(1)
    queries = lexsearch.Queries(["a", "b"], np.arange(3), np.array([0, 2, 3, 4]), np.array([0, 1, 0, 1]), np.array([1, 2, 1, 1]))
    words = [np.flatnonzero(r.random(3) < 0.7) for _ in range(50)]
    counts = [r.integers(1, 5, len(w)) for w in words]
    rows = queries, np.array([5, 7, 11]), r.integers(25, 200, 50), words, counts
    ((_, whole),) = lexsearch.scores(*rows)
    monkeypatch.setattr(lexsearch, "_BLOCK", 10)
    blocks = list(lexsearch.scores(*rows))
    assert len(blocks) > 10 and [first for first, _ in blocks] == np.cumsum([0, *(len(b) for _, b in blocks)])[:-1].tolist()
    assert (np.concatenate([block for _, block in blocks]) == whole).all()
