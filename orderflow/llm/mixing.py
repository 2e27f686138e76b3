"""Mix documents of several domains to target shares of the tokens.

A document belongs to every domain to some degree.  A naive Bayes classifier,
learnt from labelled rows, gives these degrees; projected gradient descent
then finds how often each document should be used, so that the expected tokens
per domain come as close to their targets as possible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

FEATURES = 4096
#: Words of evidence that a text's mean word stands for, however long the text: keeps the degrees soft.
EVIDENCE = 10.0


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")


def _feature(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FEATURES)).cast("int")


def train_domains(labelled: DataFrame, domains: list[str], smoothing: float = 0.5) -> dict[str, list[float]]:
    """Learn each domain's log-likelihood per hashed word from ``labelled`` (text, domain).

    Rows of other domains or none are left out.  The model has FEATURES
    numbers per domain, whatever the size of the input.
    """
    counts = (labelled.where(F.col("domain").isin(domains)).select("domain", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("domain", _feature(F.col("word")).alias("feature")).count().collect())
    model = {domain: [smoothing] * FEATURES for domain in domains}
    for row in counts:
        model[row["domain"]][row["feature"]] += row["count"]
    return {domain: [math.log(n / sum(values)) for n in values] for domain, values in model.items()}


def add_degrees(docs: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """Add n_tokens (words) and ``degrees``, the document's degree of each domain, which sum to 1.

    A text without words belongs to all domains alike.
    """
    weights = [F.split(F.lit(",".join(f"{x:.4f}" for x in values)), ",").cast("array<double>") for values in model.values()]
    features = docs.withColumn("features", F.transform(_words(F.col("text")), _feature))
    fit = lambda w: F.aggregate("features", F.lit(0.0), lambda total, at: total + F.get(w, at))
    scaled = features.select(*docs.columns, F.size("features").cast("long").alias("n_tokens"), F.array(*[fit(w) * EVIDENCE / F.greatest(F.size("features"), F.lit(1)) for w in weights]).alias("fits"))
    odds = F.transform("fits", lambda fit: F.exp(fit - F.array_max("fits")))
    return scaled.withColumn("odds", odds).withColumn(
        "degrees", F.transform("odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))).drop("fits", "odds")


def fit_steps(sized: DataFrame, shares: list[float], budget: float | None = None, least: float = 0.0,
              tolerance: float = 0.002) -> list[list[float]]:
    """Projected gradient steps for the rates of all documents, from a rate of 1.

    Minimises the squared differences between the domains' expected tokens and
    ``shares`` of ``budget``, each relative to its target.  Returns the domains'
    tokens at a rate of 1, relative to their targets, and then one number per
    domain for each step: its remaining gap, relative to its target.  A step
    moves every rate by the mean of the gaps over the document's domains, divided
    by the same mean of the tokens, so rare domains move as fast as common ones
    and no step overshoots.  It keeps rates from falling below ``least``.
    Steps end when all domains are within ``tolerance`` of the budget, or when
    none of the others closes a thousandth of its gap any more.  So the list says
    all about the rates, and :func:`rate` recomputes them anywhere.  Without a
    budget, it is large enough that no domain has to lose tokens.
    """
    expected = lambda rates: list(sized.select("n_tokens", "degrees", rates.alias("rate")).agg(
        *[F.sum(F.col("n_tokens") * F.get("degrees", F.lit(k)) * F.col("rate")) for k in range(len(shares))]).first())
    totals = [total or 0.0 for total in expected(F.lit(1.0))]
    if not sum(totals):
        return []
    budget = budget or max(total / share for total, share in zip(totals, shares) if share > 0)
    targets = [max(share * budget, 1.0) for share in shares]
    gaps = [target - total for total, target in zip(totals, targets)]
    steps = [[total / target for total, target in zip(totals, targets)]]
    moving = True
    while moving and max(map(abs, gaps)) > tolerance * budget:
        steps.append([gap / target for gap, target in zip(gaps, targets)])
        before, gaps = gaps, [target - total for total, target in zip(expected(rate(steps, least)), targets)]
        moving = any(abs(gap) > tolerance * budget and abs(gap - last) > 1e-3 * abs(gap) for gap, last in zip(gaps, before))
    return steps


def rate(steps: list[list[float]], least: float = 0.0) -> Column:
    """A document's rate after the given steps (see :func:`fit_steps`), from its ``degrees``."""
    if len(steps) < 2:
        return F.lit(1.0)
    mean = lambda numbers: sum((F.get("degrees", F.lit(k)) * x for k, x in enumerate(numbers[1:], 1)), F.get("degrees", F.lit(0)) * numbers[0])
    moves = [F.split(F.lit(",".join(map(repr, gaps))), ",").cast("array<double>") for gaps in zip(*steps[1:])]
    return F.aggregate(F.sequence(F.lit(0), F.lit(len(steps) - 2)), F.lit(1.0), lambda now, at: F.greatest(
        F.lit(float(least)), now + mean([F.get(gaps, at) for gaps in moves]) / mean(steps[0])))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], budget: float | None = None) -> DataFrame:
    """Rates at which to use the documents so that domains reach their target shares of the tokens.

    ``docs`` needs doc_id and text, ``labelled`` text and domain; ``targets``
    maps domains to shares that sum to 1.  Returns one row per input row:
    doc_id, n_tokens (words), degrees (by domain) and rate (0 or more).  A null
    text has no tokens; it counts for nothing and gets a rate all the same.
    """
    model = train_domains(labelled, list(targets))
    sized = materialize(add_degrees(docs.select("doc_id", F.col("text").cast("string").alias("text")), model).drop("text"), "domain-degrees")
    steps = fit_steps(sized, list(targets.values()), budget)
    names = F.array(*map(F.lit, targets))
    return sized.withColumn("rate", rate(steps)).select("doc_id", "n_tokens", F.map_from_arrays(names, "degrees").alias("degrees"), "rate")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], budget: float | None = None, least: float = 0.0) -> DataFrame:
    """Repeat or drop documents by their rates (see :func:`mixing_rates`); same columns.

    With a ``least`` rate of 1, documents are only repeated and none is dropped.

    A rate of 2.3 gives two copies, and a third for 3 of 10 documents, chosen by
    a hash of doc_id and text.
    """
    model = train_domains(labelled, list(targets))
    text = docs.select(F.col("text").cast("string").alias("text"))
    steps = fit_steps(materialize(add_degrees(text, model).drop("text"), "domain-degrees"), list(targets.values()), budget, least)
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "text"), F.lit(2**30)) / 2**30
    row = F.struct(*docs.columns)
    sized = add_degrees(docs.select(row.alias("row"), F.col("text").cast("string").alias("text"), chance.alias("chance")), model)
    copies = F.floor(rate(steps, least) + F.col("chance")).cast("int")
    return sized.select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("row.*")
