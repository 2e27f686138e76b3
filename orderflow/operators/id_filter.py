"""A Bloom filter as a small table: tells in a scan which rows can't have a known key.

Each key sets four bits in one 64-bit word.  The filter is a table of (slot,
bits), one row per word that isn't empty.  It's built by an aggregate that
combines within tasks, filters of several batches merge by OR, and a lookup is
one broadcast join on the slot.  A key that was put in is always found; others
rarely are.  ``slots`` bounds the table, and so what is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter that is broadcast: a million rows of 16 bytes.
MOST_SLOTS = 2**20
KEYS_PER_SLOT = 4


def slots_for(keys: int) -> int:
    """A power of two that gives ``keys`` keys about 16 bits each, up to MOST_SLOTS."""
    return min(MOST_SLOTS, 1 << max(0, (max(keys, 1) - 1) // KEYS_PER_SLOT).bit_length())


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def _bits(key: Column) -> Column:
    marks = F.xxhash64(F.lit("bits"), key)
    return reduce(lambda a, b: a.bitwiseOR(b), [_mark(marks, n) for n in range(4)])


def _mark(marks: Column, n: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(marks, 6 * n).bitwiseAND(F.lit(63)).cast("int"))


def filter_of(keys: DataFrame, key: str, slots: int, *also: Column) -> DataFrame:
    """The filter of a key column, with further aggregates per slot; nulls aren't in it."""
    return keys.where(F.col(key).isNotNull()).groupBy(_slot(F.col(key), slots).alias("slot")).agg(F.bit_or(_bits(F.col(key))).alias("bits"), *also)


def merged(filters: DataFrame, *also: Column) -> DataFrame:
    """One filter from the rows of several with equal numbers of slots."""
    return filters.groupBy("slot").agg(F.bit_or("bits").alias("bits"), *also)


def with_maybe_in(df: DataFrame, key: str, known: DataFrame, slots: int, mark: str) -> DataFrame:
    """``df`` with the column ``mark``: whether the row's key may be among those of the filter ``known``; if not, it surely isn't."""
    lookup = F.broadcast(known.select(F.col("slot").alias("_slot"), F.col("bits").alias("_bits")))
    found = F.col("_bits").bitwiseAND(_bits(F.col(key))) == _bits(F.col(key))
    return (df.join(lookup, _slot(F.col(key), slots) == F.col("_slot"), "left")
            .withColumn(mark, F.coalesce(found, F.lit(False))).drop("_slot", "_bits"))


def maybe_in(df: DataFrame, key: str, known: DataFrame, slots: int) -> DataFrame:
    """The rows of ``df`` whose key may be among those of the filter ``known``; the rest is surely not."""
    return with_maybe_in(df, key, known, slots, "_maybe").where("_maybe").drop("_maybe")
