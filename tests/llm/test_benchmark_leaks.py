"""Benchmark passages against every pair of places compared word by word."""

import random
import re
from itertools import combinations

from orderflow.llm.decontamination import PASSAGE, SHORTEST, drop_contaminated, find_contamination


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def matches(text, item):
    """Whether a passage of the text has enough words in common with one of the item."""
    one, other = words(text), words(item)
    length = min(PASSAGE, len(other))
    if length < SHORTEST:
        return False
    one, other = [f"<{n}" for n in range(length)] + one + [f">{n}" for n in range(length)], [None] * length + other + [None] * length
    best = max(sum(a == b for a, b in zip(one[i:i + length], other[j:j + length]))
               for i in range(len(one) - length + 1) for j in range(len(other) - length + 1))
    return length - best <= {10: 0, 11: 1, 12: 1, 13: 2}[length]


def test_found_passages_equal_those_of_all_places(spark):
    rng = random.Random(6)
    say = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    items = [(n, " ".join(say(size))) for n, size in enumerate([5, 9, 10, 11, 12, 13, 14, 25, 60] * 3)] + [(100, None), (101, "")]
    docs = []
    for doc_id in range(120):
        text = say(rng.randrange(60))
        item = (rng.choice(items)[1] or "").split()
        passage = item[rng.randrange(3):][:rng.choice([12, 13, 20, 60])]
        for _ in range(rng.randrange(4)):
            if passage:
                passage[rng.randrange(len(passage))] = "changed"
        docs.append((doc_id, " ".join(text[:20] + [word.upper() + rng.choice(["", ",", "!"]) for word in passage] + text[20:])))
    docs += [(500, None), (501, ""), (502, "w1 " * 30_000)]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, item_id int, found int")
    benchmark = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id int")
    got = {(r["doc_id"], r["item_id"]) for r in find_contamination(frame, benchmark).collect()}
    want = {(d, i) for d, text in docs[:-1] for i, item in items if matches(text, item)}
    assert want and got == want

    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_passages_are_found_wherever_words_are_replaced(spark):
    """All ways to replace two of 13 words, one of 11 or 12, and none of ten, inside other text."""
    items = {length: [f"b{length}x{n}" for n in range(length)] for length in (10, 11, 12, 13)}
    docs = []
    for length, replaced in ((10, 0), (11, 1), (12, 1), (13, 2)):
        for places in combinations(range(length), replaced):
            passage = ["new" if n in places else word for n, word in enumerate(items[length])]
            docs.append((len(docs), " ".join(["before"] * 15 + passage + ["after"] * 15), length))
    frame = spark.createDataFrame(docs, "doc_id long, text string, length int")
    benchmark = spark.createDataFrame([(length, " ".join(item)) for length, item in items.items()], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(frame, benchmark).collect()} == {(d, length) for d, _, length in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
