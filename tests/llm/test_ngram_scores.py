import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderflow.llm import ngram_scores
from orderflow.llm.ngram_scores import BASE, SHARE, score_texts


def expected(rows):
    """The model written out, over plain dictionaries of counts."""
    tokens = {k: ["<s>", "<s>", *"".join(c.lower() if c.isascii() else c for c in text or "").split(), "</s>"] for k, (_, text, _) in enumerate(rows)}
    one, two, three = Counter(), Counter(), Counter()
    for k, (_, _, learn) in enumerate(rows):
        if learn:
            words = tokens[k]
            one.update(words[2:])
            two.update(zip(words[1:], words[2:]))
            three.update(zip(words, words[1:], words[2:]))
    total = sum(one.values()) + len(one) + 1
    learnt = sum(one.values())
    one["<s>"] = two["<s>", "<s>"] = sum(bool(row[2]) for row in rows)
    found = []
    for k, (doc_id, _, learn) in enumerate(rows):
        base = score = 0
        for a, b, c in zip(tokens[k], tokens[k][1:], tokens[k][2:]):
            p = (one[c] + 1) / total
            base += math.log10(p)
            score += math.log10((three[a, b, c] + SHARE * two[b, c] + BASE * p) / (two[a, b] + SHARE * one[b] + BASE))
        found.append((doc_id, bool(learn), len(tokens[k]) - 2, sum(one[w] > 0 for w in tokens[k][2:]), learnt, base, score))
    return found


@pytest.mark.parametrize("small", [False, True])
def test_scores_equal_the_written_out_model(spark, monkeypatch, small):
    rng = random.Random(3)
    words = ["The", "the", "É", "é", "a,b", *(f"w{k}" for k in range(40))]
    rows = [(k, " ".join(rng.choices(words, weights=range(45, 0, -1), k=rng.randint(0, 40))), k % 3 > 0) for k in range(300)]
    rows += [(None, None, True), (None, "w1 \t\n w2", None), (5, "new words only", False), (5, "", True), (900, "w1 w2 " * 3000, True), (901, rows[4][1], True)] + [(902, "w3 w4", True)] * 2
    if small:  # several chunks and tasks, and words spread over tasks
        monkeypatch.setattr(ngram_scores, "CHUNK_BYTES", 2000)
        monkeypatch.setattr(ngram_scores, "TASK_TOKENS", 700)
        monkeypatch.setattr(ngram_scores, "SPREAD_TOKENS", 100)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, learn boolean, data string").repartition(3)
    found = sorted(map(tuple, score_texts(docs, F.col("learn")).collect()), key=str)
    want = sorted(expected(rows), key=str)
    assert [row[:5] for row in found] == [row[:5] for row in want]
    for one, other in zip(sorted(found, key=lambda row: (str(row[0]), *row[1:])), sorted(want, key=lambda row: (str(row[0]), *row[1:]))):
        assert one[5] == pytest.approx(other[5], abs=1e-6)
        assert one[6] == pytest.approx(other[6], abs=0.004 * other[2])


def test_learning_nothing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(False)).orderBy("doc_id").collect()
    assert [(row["n_tokens"], row["n_known"], row["train_tokens"]) for row in rows] == [(3, 0, 0), (1, 0, 0)]
    assert [row["base_score"] for row in rows] == [0, 0]
    assert score_texts(docs.where("doc_id > 9"), F.lit(True)).collect() == []


def test_what_is_sent_between_tasks_is_compact():
    """A chunk's texts are compressed together, and a task's question takes little more than the bits that tell words apart."""
    rng = random.Random(5)
    words = [f"{rng.getrandbits(30):x}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(2000)]  # made up
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "learn": [True] * 2000, "text": texts})
    (chunk,) = ngram_scores._pack(iter([batch]))
    (asked,) = ngram_scores._ask(1, np.array([], np.uint64))(iter([chunk.add_column(0, "chunk", pa.array([7]))]))
    assert len(chunk["data"][0].as_py()) < 250_000
    assert len(asked["data"][0].as_py()) < 495_000
