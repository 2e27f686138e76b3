"""Toxic passages: segments against brute force, scores against held-out labels."""

import random

from pyspark.sql import functions as F

from orderflow.llm.common import read_corpus
from orderflow.llm.jobs import held_out, toxicity_model
from orderflow.llm.toxicity import COST, ToxicityModel, drop_toxic, maximal_segments, score_toxicity, train_toxicity


def segments_one_by_one(scores, start=0):
    """Take the best segment, then do the same on both sides of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    total, _, i, j = best
    if total <= 1e-12:
        return []
    return [*segments_one_by_one(scores[:i], start), (start + i, start + j, round(total, 6)), *segments_one_by_one(scores[j:], start + j)]


def test_segments_equal_those_found_one_by_one():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-COST, -COST, rng.uniform(-2, 2)]) for _ in range(rng.randrange(14))]
        scored = [(at, score) for at, score in enumerate(scores) if score != -COST]
        assert [(a, b, round(s, 6)) for a, b, s in maximal_segments(scored)] == segments_one_by_one(scores)


def test_held_out_labels_are_told_apart(spark, data_root):
    root = f"{data_root}/sf0.1"
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    scored = score_toxicity(docs.where(held_out()), toxicity_model(spark, root)).join(labels.select("doc_id", "toxic"), "doc_id").collect()
    toxic = [r["score"] for r in scored if r["toxic"]]
    clean = [r["score"] for r in scored if r["toxic"] == 0]
    ranked = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert ranked > 0.9
    assert sum(r["predicted"] != r["toxic"] for r in scored if r["toxic"] is not None) < 0.05 * len(scored)


def test_odd_rows_get_the_score_of_no_evidence(spark):
    # Made-up labelled texts: "vile" marks the toxic ones.
    rows = [(f"plain words number {n} about the harbour", 0) for n in range(200)] + [(f"vile vile words {n} about the harbour", 1) for n in range(60)]
    model = train_toxicity(spark.createDataFrame([*rows, (None, 1), ("unlabelled", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 ... !", 0.5), (None, "vile vile " * 4, 0.5), (5, "harbour " * 50_000, 0.5), (5, "harbour", 0.5)],
                                 "doc_id long, text string, score double")
    got = score_toxicity(docs, model).collect()
    assert sorted((r["doc_id"] or 0, r["predicted"]) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 0), (5, 0), (5, 0)]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where(F.col("doc_id").isNull()).isEmpty() and kept.count() == 5
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    model = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert model.stems == {} and ToxicityModel().score("anything") == model.score(None) == 0.0
