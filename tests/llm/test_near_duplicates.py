"""Near-duplicate groups against all pairs compared one by one."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from orderflow.llm.components import connected_components
from orderflow.llm.minhash import ROWS_PER_BAND, _band_keys, keep_first_of_near_duplicates, near_duplicates, shingle_set, signature

SCHEMA = "doc_id long, text string, digest string, node long, component long, joined long"


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], SCHEMA)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components_one_by_one(links, nodes):
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def expected(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        sets.setdefault(doc_id, []).append(shingles(text, size))
    links = [(a, b) for a in sets for b in sets if a < b and any(
        s and t and 100 * len(s & t) >= percent * len(s | t) for s in sets[a] for t in sets[b])]
    return components_one_by_one(links, sets)


def variants(seed, groups, copies):
    """Made-up texts: each is followed by versions with more and more words replaced."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(copies):
            rows.append((len(rows) * 3 + 1, " ".join(words)))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = variants(size, 25, 8) + [
        (9000, None), (9001, ""), (9002, " \t\n"), (9003, "one"), (9004, "ONE"), (9005, "É"), (9006, "é"),
        (9007, "same text twice"), (9007, "same text twice"), (9008, "Same  text\ttwice"), (9009, "word " * 30_000), (9010, "word " * 20_000)]
    got = near_duplicates(frame(spark, rows), size, 80).collect()
    want = expected(rows, size, 80)
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    sizes = {(doc_id, len(shingles(text, size))) for doc_id, text in rows}
    assert {(r["doc_id"], r["n_shingles"]) for r in got} == sizes


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    """A chain of more versions than fit into a few blocks keeps all of its links."""
    monkeypatch.setattr("orderflow.llm.minhash.BLOCK", 8)
    words = [f"w{n}" for n in range(60)]
    rows = []
    for n in range(70):
        rows.append((n, " ".join(words)))
        words[(7 * n) % 60] = f"new{n}"
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows), 2, 80).collect()}
    assert got == expected(rows, 2, 80)


def test_versions_are_linked_where_every_shared_band_has_an_unlike_smaller_document(spark):
    """Made-up short texts of six word pairs each share one band with both versions and are like neither."""
    words = [f"w{n}" for n in range(120)]
    one, other = " ".join(words), " ".join(words[:50] + ["new"] + words[51:80] + ["newer"] + words[81:110] + ["newest"] + words[111:])
    keys = lambda text: _band_keys(signature(shingle_set(text, 2)))
    pairs = sorted(" ".join(pair) for pair in shingles(one, 2) & shingles(other, 2))
    values = np.array([signature(shingle_set(pair, 2)) for pair in pairs])
    short = []
    for band in np.flatnonzero(keys(one) == keys(other)):
        least = {pairs[k] for k in values[:, band * ROWS_PER_BAND:(band + 1) * ROWS_PER_BAND].argmin(axis=0)}
        short.append(next(text for text in map(" ".join, permutations(sorted(least))) if keys(text)[band] == keys(one)[band]))
    rows = [*enumerate(short), (1000, one), (1001, other)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows), 2, 80).collect()}
    assert short and got == expected(rows, 2, 80) and got[1001] == 1000


def test_large_templated_family_keeps_its_links(spark, monkeypatch):
    """Made-up forms that are about a third alike, with a close version of some; bands are compared in several blocks."""
    monkeypatch.setattr("orderflow.llm.minhash.BLOCK", 4)
    rng = random.Random(3)
    form = [f"w{n}" for n in range(120)]
    rows = []
    for n in range(300):
        start = rng.randrange(60)
        words = [word if start <= k < start + 62 else f"n{rng.randrange(10**6)}" for k, word in enumerate(form)]
        rows.append((n, " ".join(words)))
        if n % 10 == 0:
            for k in rng.sample(range(120), 4):
                words[k] = f"v{rng.randrange(10**6)}"
            rows.append((10_000 + n, " ".join(words)))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows), 2, 80).collect()}
    assert all(got[10_000 + n] == got[n] for n in range(0, 300, 10))


def test_row_without_id_is_its_own_group(spark):
    got = near_duplicates(frame(spark, [(None, "a b c"), (4, "a b c"), (7, "a b c")]), 2).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (4, 4, True), (7, 4, False)]


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "z"), (5, "other words here")])
    kept = keep_first_of_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 5]


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []


def test_components_of_chain_star_and_loose_ends(spark):
    chain = [(n, n + 1) for n in range(0, 40)]
    star = [(100, n) for n in range(101, 160)]
    edges = chain + star + [(7, 7), (None, 3), (500, 499), (500, 499)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in range(41)}, **{n: 100 for n in range(100, 160)}, 499: 499, 500: 499}
