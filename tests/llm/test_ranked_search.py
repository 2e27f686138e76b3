import math
import random
import re
from collections import Counter

import numpy as np

from orderflow.llm import ranked_search
from orderflow.llm.ranked_search import K2Treap, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, top):
    """Every document scored for every item."""
    texts = [(doc_id, terms(text)) for doc_id, text in docs]
    texts = [(doc_id, Counter(words), len(words)) for doc_id, words in texts if words]
    n, total = len(texts), sum(size for *_, size in texts)
    holders = Counter(word for _, words, _ in texts for word in words)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, words, size in texts:
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * words[t] // (1000 * words[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 700):
        grid = np.where(rng.random((23, size)) < 0.2, rng.integers(1, 9, (23, size)), 0)
        rows, columns = np.nonzero(grid)
        treap = K2Treap(rows, columns, grid[rows, columns])
        wanted, weights = np.array([0, 4, 5, 22]), np.array([3, 1, 0, 2])
        sums = (grid[wanted] * weights[:, None]).sum(axis=0)
        best = sorted(((-int(s), k) for k, s in enumerate(sums) if s > 0))[:7]
        assert treap.best_columns(wanted, weights, 7) == [(k, -s) for s, k in best]


def test_ranking_equals_a_full_scan(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["Äb", "É", "x_y", "7"]
    docs = [(k, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 60)))) for k in range(400)]
    docs += [(k, docs[3][1]) for k in range(1000, 1040)]  # more equal scores than places
    docs += [(None, docs[3][1]), (None, None), (7, "w1 w2"), (2000, ""), (2001, "..."), (2002, "w59 " * 5000)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(8)] + [(50, docs[3][1]), (50, "w1"), (None, "É-W2"), (51, None), (52, "unknown"), (53, "w59 w59 w58")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id int")
    for at_once in (10_000, 4):
        found = rank_documents(table, asked, items_at_once=at_once).collect()
        assert sorted(map(tuple, found), key=str) == expected(docs, items, 20)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(empty, items).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.where("item_id > 1")).collect() == []
    assert ranked_search.terms_of(None) == []
