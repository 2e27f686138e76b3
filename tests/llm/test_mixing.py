"""Mixtures: the expected tokens per domain meet their targets."""

import random

import pytest

from orderflow.llm.mixing import mix, mixing_rates

DOMAINS = {"sea": [f"wave{n}" for n in range(40)], "law": [f"clause{n}" for n in range(40)]}


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents, nine tenths of them about the sea, with labelled ones of both domains."""
    rng = random.Random(9)
    say = lambda domain: " ".join(rng.choices(DOMAINS[domain], k=rng.randrange(5, 60)))
    docs = [(n, say("law" if n % 10 == 0 else "sea"), 1.0, "clash") for n in range(1000)]
    docs += [(2000, None, 1.0, None), (2001, "", 1.0, None), (None, say("sea"), 1.0, None), (2002, say("law"), 1.0, None), (2002, "wave1 " * 5000, 1.0, None)]
    labelled = [(say(domain), domain) for domain in DOMAINS for _ in range(50)] + [(None, "sea"), ("wave1", None), ("other", "unknown")]
    return (spark.createDataFrame(docs, "doc_id long, text string, rate double, degrees string"), spark.createDataFrame(labelled, "text string, domain string"))


def shares(rows):
    tokens = {domain: sum(r["n_tokens"] * r["degrees"][domain] * r["rate"] for r in rows) for domain in DOMAINS}
    return {domain: n / sum(tokens.values()) for domain, n in tokens.items()}


def test_rates_meet_the_targets(tables):
    docs, labelled = tables
    rows = mixing_rates(docs, labelled, {"sea": 0.6, "law": 0.4}).collect()
    assert len(rows) == docs.count() and all(r["rate"] >= 0 and abs(sum(r["degrees"].values()) - 1) < 1e-6 for r in rows)
    assert shares(rows) == pytest.approx({"sea": 0.6, "law": 0.4}, abs=0.02)


def test_rare_domain_meets_its_target(spark, tables):
    """Made-up documents, three in a thousand about law."""
    rng = random.Random(4)
    docs = spark.createDataFrame([(n, " ".join(rng.choices(DOMAINS["law" if n % 1000 < 3 else "sea"], k=30))) for n in range(4000)], "doc_id long, text string")
    rows = mixing_rates(docs, tables[1], {"sea": 0.84, "law": 0.16}).collect()
    assert shares(rows) == pytest.approx({"sea": 0.84, "law": 0.16}, abs=0.005)


def test_budget_limits_all_tokens(tables):
    rows = mixing_rates(*tables, {"sea": 0.5, "law": 0.5}, budget=4000).collect()
    assert sum(r["n_tokens"] * r["rate"] for r in rows) == pytest.approx(4000, rel=0.05)


def test_mixture_keeps_columns_and_every_document_at_a_least_rate_of_one(tables):
    docs, labelled = tables
    mixed = mix(docs, labelled, {"sea": 0.6, "law": 0.4}, least=1.0)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs).count() > 0 and docs.exceptAll(mixed).count() == 0


def test_empty_tables(tables):
    docs, labelled = tables
    assert mixing_rates(docs.limit(0), labelled, {"sea": 0.6, "law": 0.4}).collect() == []
    assert mixing_rates(docs, labelled.limit(0), {"sea": 0.6, "law": 0.4}).count() == docs.count()
