"""Benchmark passages in training texts, found in spite of replaced words.

Fixed masks pick six of up to ten neighbouring words and ignore the rest, so a
replaced word spoils only the hashes that look at it.  Together the two masks
hit every passage of 13 words with up to two replaced, of 11 or 12 words with
one, and of ten with none.  Hits are verified on the words around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ((0, 1, 2, 4, 7, 8), (0, 3, 4, 5, 7, 9))
#: Words of a verified passage, and of the shortest benchmark text that can match.
PASSAGE, SHORTEST = 13, 10
FILTER_BITS = 2**21


def _word_hashes(text: Column) -> Column:
    """Hashes of the text's words: letters and digits in lower case, punctuation left out."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per word that can start a mask, with the masks' hashes there."""
    last = max(max(mask) for mask in MASKS)
    at = texts.where(F.size("words") > last).select(*keys, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1 - last)).alias("at"))
    return at.select("*", *[F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + k) for k in mask]).alias(f"seed{n}") for n, mask in enumerate(MASKS)])


def _around(words: str, at: str) -> Column:
    """The words that a passage of PASSAGE words around the mask at ``at`` can hold; null beyond the text."""
    last = max(max(mask) for mask in MASKS)
    return F.array(*[F.when(F.col(at) + k >= 0, F.get(words, F.col(at) + k)) for k in range(last + 1 - PASSAGE, PASSAGE)])


def _bits(seed: Column) -> list[Column]:
    return [F.pmod(seed, F.lit(FILTER_BITS)), F.pmod(F.shiftrightunsigned(seed, 32), F.lit(FILTER_BITS))]


def _filter(seeds: DataFrame) -> Column:
    """A Bloom filter of the benchmark's seeds as a constant array of FILTER_BITS bits, whatever the benchmark's size."""
    bits = seeds.select(F.explode(F.array(*_bits(F.col("seed")))).alias("bit"))
    words = bits.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("mask"))
    found = {row["word"]: row["mask"] for row in words.collect()}
    return F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(FILTER_BITS // 64))), ",").cast("array<long>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Find documents that hold a passage of a benchmark text.

    A match is a run of 13 words of which at least ``share``, and 11 in any case,
    are the same, in the same places, as in the benchmark text; places beyond the
    end of a text count as different.  A benchmark text of 11 or 12 words must be
    there with one word replaced at most, one of ten words as it is.  Texts of
    fewer than ten words can't match.  ``docs`` needs doc_id and text, ``benchmark`` item_id and text;
    other columns are ignored and null texts match nothing.  Returns one row per
    document and benchmark text that match: doc_id, item_id, same_words (of the
    best passage) and at_word (where the first verified hit lies).
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("words"))
    seeds = _seeds(items, "item_id").select(
        "item_id", F.least(F.size("words"), F.lit(PASSAGE)).alias("length"), _around("words", "at").alias("item_words"),
        F.explode(F.array(*[F.col(f"seed{n}") for n in range(len(MASKS))])).alias("seed"))
    bits = _filter(seeds)
    marked = lambda bit: F.getbit(F.get(bits, (bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1
    passes = lambda seed: marked(_bits(seed)[0]) & marked(_bits(seed)[1])

    places = _seeds(docs.select("doc_id", _word_hashes(F.col("text")).alias("words")), "doc_id")
    hits = places.where(passes(F.col("seed0")) | passes(F.col("seed1"))).select(
        "doc_id", "at", _around("words", "at").alias("doc_words"), F.explode(F.array("seed0", "seed1")).alias("seed"))

    same = F.zip_with("doc_words", "item_words", lambda one, other: F.coalesce(one == other, F.lit(False)).cast("int"))
    passages = F.array(*[sum((F.get("same", F.lit(k + n)) for n in range(1, PASSAGE)), F.get("same", F.lit(k))) for k in range(PASSAGE - max(max(m) for m in MASKS))])
    return (hits.join(seeds, "seed").withColumn("same", same).withColumn("same_words", F.array_max(passages))
            .where((F.col("same_words") >= share * F.col("length")) & (F.col("same_words") >= F.col("length") - F.floor((F.col("length") - 9) / 2)))
            .groupBy("doc_id", "item_id").agg(F.max("same_words").alias("same_words"), F.min("at").alias("at_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; same columns.

    Rows that share a doc_id, or have none, stay or go together.
    """
    found = find_contamination(docs, benchmark, share).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found"]), "left_anti")
