"""Exact duplicates against a dictionary of whole texts."""

import hashlib
import random

from orderflow.llm.exact_dedup import OwnerTrie, exact_duplicates


def bare(text):
    return (text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))


def test_owners_equal_those_of_a_dictionary(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choice("ab \n\té") for _ in range(rng.randrange(7)))) for n in range(600)]
    rows += [(1000, None), (1001, "x" * 300_000), (1002, "x" * 299_999 + " x"), (1003, "x" * 299_999), (1004, " "), (1004, " ")]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, text_sha256 string, keep_id int")
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id))
    want = []
    for doc_id, text in rows:
        group = groups[bare(text)]
        keep = min(group)[1]
        want.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(bare(text).encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == sorted(want)


def test_row_without_id_stays_only_if_no_other_copy_does(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "alone")], "doc_id long, text string")
    got = sorted((r["text_sha256"], r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in exact_duplicates(docs).collect())
    assert sorted(r[1:] for r in got) == [(0, 0, True), (0, 5, False), (5, 5, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_trie_keeps_all_texts_when_subtrees_leave_memory():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(12))) for _ in range(3000)]
    trie, want = OwnerTrie(memory=20_000), {}
    for number, text in enumerate(texts):
        rank = (-rng.randrange(3), False, number)
        trie.insert(text, rank)
        best, count = want.get(text, (rank, 0))
        want[text] = (min(best, rank), count + 1)
    found = list(trie.items())
    assert len(found) == len(want) and {text: (rank, count) for text, rank, count in found} == want
