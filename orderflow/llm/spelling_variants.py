"""Spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is a minimised acceptor.  Composed with a transducer that makes
exactly one edit, and then with the acceptor again, it accepts the pairs of
words that differ by one edit.

The composed machine is cut by its initial states, so no task needs the whole
vocabulary.  Two words one edit apart are equal outside the region in which
they first differ; all words that are equal outside a region start the machine
in one state.  Each word goes to two regions, its halves, once as the shorter
and once as the longer word of a pair.  A region that too many words share is
halved again, down to a single letter, where the alphabet bounds them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Words that a task counts before it hands them on, and words that start the machine in one state at most.
WORDS_AT_ONCE, CROWD = 500_000, 5_000


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Count the words of all whole texts of ``docs`` (text; other columns are ignored).

    Words are the longest runs of Latin letters, A-Z in lower case.  Returns word
    and n for those of at least ``least_length`` letters that occur at least
    ``least_count`` times.  Null texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update(run.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(words) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
                    words.clear()
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """The minimal deterministic acceptor of some words, given in code-point order."""

    def __init__(self, words: list[str]):
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]  # the states along the last word: whether it may end here, and its arcs
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1][last[len(path) - 1]] = known.setdefault((final, tuple(arcs.items())), len(known))

        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(same)
            path.extend([False, {}] for _ in word[same:])
            path[-1][0] = True
            last = word
        close(0)
        self.start = known.setdefault((path[0][0], tuple(path[0][1].items())), len(known))
        self.final = [final for final, _ in known]
        self.arcs = [dict(arcs) for _, arcs in known]
        self._common: dict[tuple[int, int], list[str]] = {}

    def common(self, one: int, other: int) -> list[str]:
        """What both states accept."""
        key = (one, other) if one < other else (other, one)
        if key not in self._common:
            found, todo = self._common.setdefault(key, []), [(one, other, "")]
            while todo:
                p, q, read = todo.pop()
                if self.final[p] and self.final[q]:
                    found.append(read)
                todo += [(at, self.arcs[q][letter], read + letter) for letter, at in self.arcs[p].items() if letter in self.arcs[q]]
        return self._common[key]

    def one_edit_apart(self) -> Iterator[tuple[str, str, int]]:
        """Pairs that the acceptor, one edit and the acceptor again lead through, each once.

        Yields both words, the shorter one first, and the place where they differ.
        """
        todo = [(self.start, "")]
        while todo:
            state, read = todo.pop()
            arcs, at = self.arcs[state], len(read)
            for letter, after in arcs.items():  # a letter more; the same pair with a later place is left out
                for rest in self.common(state, after):
                    if rest[:1] != letter:
                        yield read + rest, read + letter + rest, at
                todo.append((after, read + letter))
            for (letter, after), (instead, other) in combinations(arcs.items(), 2):
                for rest in self.common(after, other):
                    yield read + letter + rest, read + instead + rest, at


def _outside(word: str, size: int, low: int, high: int) -> tuple[str, str]:
    return word[:low], word[high + len(word) - size:]


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among the words of each initial state; rows come sorted by it."""
    def pairs(key: tuple, words: dict[str, int]) -> list[tuple]:
        size, low, high, head, tail = key
        if all(len(word) > size for word in words):
            return []
        end = len(tail)
        middles = sorted(word[low:len(word) - end] for word in words)
        found = []
        for one, other, at in Acceptor(middles).one_edit_apart():
            one, other = head + one + tail, head + other + tail
            if len(one) == size and low + at < high:  # two longer words meet elsewhere, and so do those that differ behind the region
                found.append((one, words[one], other, words[other]))
        return found

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                          ["one", "one_n", "other", "other_n"])

    now, words, found = None, {}, []
    for batch in batches:
        for size, low, high, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            key = (size, low, high, *_outside(word, size, low, high))
            if key != now:
                if len(words) > 1:
                    found += pairs(now, words)
                now, words = key, {}
                if len(found) > 10_000:
                    yield batch_of(found)
                    found = []
            words[word] = n
    if len(words) > 1:
        found += pairs(now, words)
    yield batch_of(found)


_STATE = ["size", "low", "high", "head", "tail"]


def _with_outside(regions: DataFrame) -> DataFrame:
    """Add what stands before and behind the region; words that agree in both start the machine in one state."""
    return (regions.withColumn("head", F.expr("substring(word, 1, low)"))
            .withColumn("tail", F.expr("substring(word, high + length(word) - size + 1)")))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that one inserted, deleted or replaced letter sets apart.

    Returns each pair once: one, one_n, other, other_n, the shorter word as ``one``.
    """
    halves = F.explode(F.expr("""flatten(transform(array(length(word), length(word) - 1), size -> array(
        named_struct('size', size, 'low', 0, 'high', size div 2), named_struct('size', size, 'low', size div 2, 'high', size + 1))))"""))
    regions = _with_outside(words.where("word <> ''").select("word", "n", halves.alias("r")).select("word", "n", "r.*").where("high > low"))
    regions = materialize(regions, "word-regions")
    while True:
        crowded = regions.groupBy(*_STATE).count().where((F.col("count") > crowd) & (F.col("high") - F.col("low") > 1)).drop("count")
        crowded = materialize(crowded, "crowded-regions")
        if crowded.isEmpty():
            break
        parts = F.explode(F.expr("array(named_struct('low', low, 'high', (low + high) div 2), named_struct('low', (low + high) div 2, 'high', high))"))
        split = regions.join(crowded, _STATE).select("word", "n", "size", parts.alias("r")).select("word", "n", "size", "r.*")
        regions = materialize(regions.join(crowded, _STATE, "left_anti").unionByName(_with_outside(split)), "word-regions")
    return (regions.repartition(*_STATE).sortWithinPartitions(*_STATE, "word").select("size", "low", "high", "word", "n")
            .mapInArrow(_compose, "one string, one_n long, other string, other_n long"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Trace every word back to the common word that it is a variant of.

    ``words`` holds word and n, each word once.  A word's form is the most
    frequent word near it (ties: the first in code-point order), if that occurs
    at least ``ratio`` times as often.  Returns one row per word: word, form and
    root (the last word that forms lead to, or the word itself), n, n_near (how
    many words are near) and form_n.
    """
    pairs = materialize(near_words(words), "near-words")
    both = pairs.select(F.col("one").alias("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")).union(pairs.select("other", "one", "one_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "word-forms")

    # A form occurs several times as often as its word, so chains are short; each step doubles the way that is known.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "further")
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        ended = roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if ended:
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Count the words of ``docs`` (see :func:`count_words`) and trace variants to their forms (see :func:`group_variants`)."""
    return group_variants(materialize(count_words(docs), "word-counts"))
