"""Repeated passages against a dictionary of all windows."""

import random
import re

from orderflow.llm.substring_dedup import WINDOW, remove_repeated_passages


def expected(rows):
    first, words_of = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = words_of[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for at in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[at:at + WINDOW]), (doc_id, at))
    out = []
    for doc_id, words in words_of.items():
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at:at + WINDOW])] != (doc_id, at):
                gone.update(range(at, at + WINDOW))
        out.append((doc_id, len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)))
    return sorted(out)


def test_removed_words_equal_those_of_all_windows(spark):
    rng = random.Random(8)
    passages = [" ".join(f"p{rng.randrange(500)}" for _ in range(size)) for size in (19, 20, 21, 29, 30, 55, 140)]
    rows = []
    for doc_id in rng.sample(range(10_000), 150):
        parts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(rng.randrange(40))) for _ in range(4)]
        for _ in range(rng.randrange(4)):
            words = rng.choice(passages).split()
            parts.insert(rng.randrange(5), rng.choice([" ", "\n", "\t "]).join(words[rng.randrange(5):]))
        rows.append((doc_id, "  ".join(parts)))
    rows += [(20_000, None), (20_001, ""), (20_002, "again " * 5000), (20_003, "again " * 21), (20_004, "x y " * 25), (20_005, "A b " * 15), (20_006, "a b " * 15)]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "doc_id long, text string, doc int, places string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == expected(rows)


def test_rows_without_id_come_last_and_empty_tables_stay_empty(spark):
    text = " ".join(f"w{n}" for n in range(25))
    docs = spark.createDataFrame([(None, text), (9, text)], "doc_id long, text string")
    assert {(r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()} == {(9, 0), (None, 25)}
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_lose_repeated_words_only(spark):
    """Made-up rows without id, or with one id for several texts; each text holds words of its own and some a common passage."""
    common = " ".join(f"c{n}" for n in range(25))
    rows = [(doc_id, f"{common if n % 2 else ''} " + " ".join(f"own{doc_id}-{n}-{k}" for k in range(30))) for doc_id in (None, 5, 6) for n in range(4)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    own = lambda text: [word for word in text.split() if word.startswith("own")]
    assert sorted(own(r["kept_text"]) for r in got) == sorted(own(text) for _, text in rows)
    holders = [r["doc_id"] for r in got if "c0" in r["kept_text"].split()]
    assert holders == [5] and sorted(r["n_removed"] for r in got) == [0] * 7 + [25] * 5


def test_a_common_passage_in_many_batches(spark):
    rng = random.Random(3)
    passage = [f"p{n}" for n in range(60)]
    rows = []
    for doc_id in range(5000):
        at = rng.randrange(40)
        rows.append((doc_id, " ".join([f"w{doc_id}-{k}" for k in range(rng.randrange(15))] + passage[at:at + rng.randrange(15, 40)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == expected(rows)
