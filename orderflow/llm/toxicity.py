"""Toxic passages as maximal scoring segments of word log-odds.

Every word gets the log-odds of standing in toxic against other labelled texts,
smoothed by a Dirichlet prior in proportion to the word's share of all of them,
less a small cost per word.  Word beginnings are counted like words, so unseen
forms of a known word score too.  Toxic passages are the text's maximal scoring
segments, found in one pass (Ruzzo and Tompa).  Extreme-value statistics
(Karlin and Altschul) say how surprising a segment's score is in a text of
that length; the surprises of a text's passages add up to its evidence, and
the labels turn evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

_WORD = re.compile(r"[^\W\d_]+")
#: Words of the prior, and a floor for words that the corpus hardly has.
PRIOR_WORDS, PRIOR_FLOOR = 2000.0, 0.05
COST = 0.02
#: Log-odds below this come from how long or in what language the texts are, not from what they say.
LEAST_ODDS = 1.5
BINS_PER_UNIT, TOP_BIN = 4, 400


class _WordScores(dict):
    """Scores of words by the beginning that says most about them; 0 for words that say nothing."""

    def __init__(self, stems: dict[str, tuple[float, float]]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        known = [self.stems[stem] for stem in beginnings(word) if stem in self.stems]
        score = self[word] = max(known, key=lambda found: abs(found[0]))[1] - COST if known else 0.0
        return score


def beginnings(word: str) -> set[str]:
    """The word and its first 4 to 8 letters."""
    return {word, *(word[:n] for n in range(4, min(len(word), 9)))}


@dataclass
class ToxicityModel:
    """Word beginnings with their surprise and log-odds, the two extreme-value parameters and the calibration."""

    stems: dict[str, tuple[float, float]] = field(default_factory=dict)
    decay: float = 1.0
    rate: float = 1.0
    probability: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self):
        self.weights = _WordScores(self.stems)

    def __reduce__(self):
        return ToxicityModel, (self.stems, self.decay, self.rate, self.probability)

    def scored(self, text: str | None) -> tuple[int, list[tuple[int, float]]]:
        """Number of words, and (place, score) of those that say something."""
        words = _WORD.findall((text or "").lower())
        scored = [(at, score) for at, score in enumerate(map(self.weights.__getitem__, words)) if score]
        return len(words), scored

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Segments that score beyond what chance gives in a text of this length, as (first word, end, surprise)."""
        size, scored = self.scored(text)
        found, chance = maximal_segments(scored), math.log(self.rate * size + 1)
        return [(first, end, self.decay * score - chance) for first, end, score in found if self.decay * score > chance]

    def evidence(self, text: str | None) -> float:
        """The surprise of all passages together."""
        return sum(surprise for *_, surprise in self.passages(text))

    def probability_of(self, evidence: float) -> float:
        """Probability that a text with this evidence is labelled toxic."""
        at = min(evidence * BINS_PER_UNIT, len(self.probability) - 1)
        low = int(at)
        high = min(low + 1, len(self.probability) - 1)
        return self.probability[low] + (at - low) * (self.probability[high] - self.probability[low])

    def score(self, text: str | None) -> float:
        """Probability that the text is labelled toxic."""
        return self.probability_of(self.evidence(text))


def maximal_segments(scored: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, in linear time.

    ``scored`` holds (position, score) of the words that score other than
    ``-COST``, in order.  Segments are (first, end, score) and don't overlap.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest entry with a lower sum before
    total, last = 0.0, -1
    for at, value in scored:
        before = total - COST * (at - last - 1)
        total, last = before + value, at
        if value <= 0:
            continue
        first, low = at, before
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= low:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= total:
                break
            first, low = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, at + 1, low, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in stack]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each word beginning; how often one text repeats a word says little about its label."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[toxic].update(set().union(*map(beginnings, words)))
            if len(counts[toxic]) > 200_000:
                yield _as_batch(toxic, counts[toxic])
    for toxic, words in counts.items():
        yield _as_batch(toxic, words)


def _as_batch(toxic: bool, words: Counter) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "toxic": pa.array([float(toxic)] * len(words), pa.float64()),
                                        "n": pa.array(words.values(), pa.int64())})
    words.clear()
    return batch


def _decay(shares: list[tuple[float, float]]) -> float:
    """The positive root of sum(share * exp(decay * score)) = 1."""
    if not any(share > 0 and score > 0 for share, score in shares):
        return 1.0
    low, high = 0.0, 1.0
    value = lambda x: sum(share * math.exp(min(700.0, x * score)) for share, score in shares) - 1
    while value(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


def train_toxicity(labelled: DataFrame, max_words: int = 100_000, surprise: float = 5.0) -> ToxicityModel:
    """Fit the model on all rows of ``labelled`` (text, toxic 0/1; rows without a label are left out).

    Only words whose shares differ by more than ``surprise`` standard deviations
    score; of these the ``max_words`` with the largest deviation are
    kept, which bounds the model.  Without any toxic row every score is 0.
    """
    rows = labelled.where(F.col("toxic").isNotNull()).select(F.col("text").cast("string").alias("text"), (F.col("toxic") > 0).alias("toxic"))
    counts = materialize(rows.mapInArrow(_word_counts, "word string, toxic double, n long").groupBy("word").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")), "word-counts")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words")).first()
    if not total["bad"] or not total["good"]:
        return ToxicityModel()
    prior = PRIOR_WORDS * (F.col("bad") + F.col("good")) / (total["bad"] + total["good"]) + PRIOR_FLOOR
    weight = PRIOR_WORDS + PRIOR_FLOOR * total["words"]
    odds = lambda n, size: F.log((F.col(n) + F.col("prior")) / (size + weight - F.col(n) - F.col("prior")))
    # Likelihood ratio of the word's own shares against one share in both: it holds for words that one side lacks, too.
    together = (F.col("bad") + F.col("good")) / (total["bad"] + total["good"])
    against_chance = lambda n, size: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (size * together))).otherwise(0.0)
    chosen = (counts.withColumn("prior", prior).withColumn("odds", odds("bad", total["bad"]) - odds("good", total["good"]))
              .withColumn("z", F.signum("odds") * F.sqrt(2 * (against_chance("bad", total["bad"]) + against_chance("good", total["good"]))))
              .where((F.abs("z") > surprise) & (F.abs("odds") > LEAST_ODDS)).orderBy(F.desc(F.abs("z")), "word").limit(max_words).select("word", "z", "odds").collect())
    model = ToxicityModel({row["word"]: (row["z"], row["odds"]) for row in chosen})

    # How words score in texts that aren't toxic, and how high these texts' best segments get, both by tenths.
    def chance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for size, scored in map(model.scored, frame["text"]):
                best = max((score for *_, score in maximal_segments(scored)), default=0.0)
                seen.update([("texts", 0.0)])
                seen["best", round(best, 1)] += size
                seen["word", -COST] += size - len(scored)
                seen.update(("word", round(score, 1)) for _, score in scored)
        yield pd.DataFrame([(what, score, n) for (what, score), n in seen.items()], columns=["what", "score", "n"]).astype({"score": float, "n": float})
    found = rows.where("not toxic").mapInPandas(chance, "what string, score double, n double").groupBy("what", "score").agg(F.sum("n").alias("n")).collect()
    of = lambda what: [(row["n"], row["score"]) for row in found if row["what"] == what]
    words = sum(n for n, _ in of("word"))
    model.decay = _decay([(n / max(words, 1), score) for n, score in of("word")])
    expected = sum(n * math.exp(-model.decay * score) for n, score in of("best"))
    model.rate = of("texts")[0][0] / max(expected, 1e-9)

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = [min(TOP_BIN, math.ceil(model.evidence(text) * BINS_PER_UNIT)) for text in frame["text"]]
            yield pd.DataFrame({"bin": at, "toxic": frame["toxic"].astype(float)})
    bins = rows.mapInPandas(binned, "bin int, toxic double").groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    model.probability = _rising({row["bin"]: (row["toxic"], row["n"]) for row in bins})
    return model


def _rising(bins: dict[int, tuple[float, int]]) -> list[float]:
    """The rising step function closest to the share of toxic texts per bin, with a slight slope so that more evidence scores higher."""
    pools: list[list[float]] = []
    for at in range(TOP_BIN + 1):
        toxic, n = bins.get(at, (0.0, 0))
        pools.append([toxic, n, 1])
        while len(pools) > 1 and (not pools[-1][1] or not pools[-2][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            toxic, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + toxic, pools[-1][1] + n, pools[-1][2] + width]
    shares = [(toxic + 0.5) / (n + 1) if n else 0.0 for toxic, n, width in pools for _ in range(int(width))]
    return [min(1.0, 0.98 * share + 0.02 * at / TOP_BIN) for at, share in enumerate(shares)]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, ``score`` (0 to 1), ``predicted`` (1
    from a score of 0.5) and ``passages``, the toxic passages beyond chance as
    (first word, end, surprise).  Null texts and texts without words get the
    score of no evidence.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("passages", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.probability_of(sum(p[2] for p in passages)) for passages in found], pa.float64()),
                                              pa.array([[dict(zip(("first", "end", "surprise"), p)) for p in passages] for passages in found], schema.field(2).type)], schema=schema)

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, passages array<struct<first int, end int, surprise double>>")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; same columns."""
    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.score(text) >= 0.5).astype(bool)

    return docs.where(~toxic(F.coalesce(F.col("text").cast("string"), F.lit(""))))
