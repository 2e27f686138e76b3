"""Ranked search of whole texts: K2-treaps over grids of terms and documents.

A grid's cells hold the impact of a term in a document.  The K2-treap is a
quadtree of the grid that keeps a bit per quarter (is there anything?) and the
largest impact below it.  A query has a row per term.  All its rows go down the
tree together over one range of documents: the ranges' largest impacts bound
the score of any document in them, so the most promising ranges are opened
first, and the search ends when no range can beat the documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

#: Terms are runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case.
_TERMS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BLOCK_DOCS = 16_384
RANGES_AT_ONCE = 50_000


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


class K2Treap:
    """Quadtree over the cells (row, column) of a sparse grid; each node knows the largest value below it."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(int(max(rows.max(initial=0), columns.max(initial=0))).bit_length(), 1)
        codes = np.zeros(len(rows), np.uint64)
        for bit in range(self.depth):
            codes |= ((rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)).astype(np.uint64)
        order = np.argsort(codes)
        codes, largest = codes[order], values[order].astype(np.uint32)
        self.levels = []  # from the root: one bit per child of each node, children before every 64th bit, the children's largest values
        for _ in range(self.depth):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.r_[len(codes) > 0, parents[1:] != parents[:-1]]) if len(codes) else np.zeros(0, int)
            node = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(codes)]))
            bits = np.zeros(-(-4 * max(len(starts), 1) // 64) * 64, np.uint8)
            bits[4 * node + (codes & np.uint64(3)).astype(np.int64)] = 1
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]].astype(np.int32)
            self.levels.insert(0, (words, before, largest))
            codes, largest = parents[starts], np.maximum.reduceat(largest, starts) if len(starts) else largest

    def children(self, level: int, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The nodes' children in the given quarters, -1 where there is none."""
        words, before, _ = self.levels[level]
        place = 4 * np.maximum(nodes, 0).astype(np.int64) + quarter
        word, shift = words[place >> 6], (place & 63).astype(np.uint64)
        there = (nodes >= 0) & ((word >> shift & np.uint64(1)) == 1)
        return np.where(there, before[place >> 6] + np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1))), -1).astype(np.int32)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, top: int) -> list[tuple[int, int]]:
        """The ``top`` columns by weighted sum over ``rows``, as (column, sum) from the highest sum above 0; ties in column order."""
        at_once = max(16, RANGES_AT_ONCE // max(len(rows), 1))
        # Per level the ranges not opened yet: first column, bound, and the node of each row.
        open_ranges = {0: (np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max), np.zeros((1, len(rows)), np.int32))}
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while open_ranges:
            level = max(open_ranges, key=lambda k: (open_ranges[k][1].max(), k))
            first, bound, nodes = open_ranges.pop(level)
            if len(columns) >= top:  # a range with an equal bound may hold an earlier column
                hopeful = (bound > sums[-1]) | (bound == sums[-1]) & (first < columns[-1])
                first, bound, nodes = first[hopeful], bound[hopeful], nodes[hopeful]
            if len(first) > at_once:
                order = np.argpartition(-bound, at_once)
                later = order[at_once:]
                open_ranges[level] = first[later], bound[later], nodes[later]
                first, nodes = first[order[:at_once]], nodes[order[:at_once]]
            if not len(first):
                continue
            bit = self.depth - level - 1
            upper = 2 * (rows >> bit & 1)
            below = np.concatenate([self.children(level, nodes, upper + half) for half in (0, 1)])
            starts = np.concatenate([first, first + (1 << bit)])
            bounds = (np.where(below >= 0, self.levels[level][2][np.maximum(below, 0)], 0).astype(np.int64) * weights).sum(axis=1)
            some = bounds > 0
            starts, bounds, below = starts[some], bounds[some], below[some]
            if not len(starts):
                continue
            if bit:
                held = open_ranges.get(level + 1)
                fresh = (starts, bounds, below)
                open_ranges[level + 1] = tuple(np.concatenate(both) for both in zip(held, fresh)) if held else fresh
            else:
                columns, sums = np.concatenate([columns, starts]), np.concatenate([sums, bounds])
                best = np.lexsort((columns, -sums))[:top]
                columns, sums = columns[best], sums[best]
        return list(zip(columns.tolist(), sums.tolist()))


def _count_terms(row_of: dict[bytes, int]):
    """Per text its number of terms, and which of the queried terms it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets, rows, times = [], [0], [], []
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                found = Counter(row_of[term] for term in terms if term in row_of)
                sizes.append(len(terms))
                rows += found.keys()
                times += found.values()
                offsets.append(len(rows))
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(rows, pa.int32())),
                                              pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n_terms", "rows", "times"])
    return run


def _search(queries: list[tuple[np.ndarray, np.ndarray]], docs: int, terms: int, top: int):
    """The best documents of every block of rows, for each query (rows of the grid, weights)."""
    def search(table: pa.Table) -> pa.RecordBatch:
        # In order of doc_id, a missing one last, so that the order of columns settles ties.
        table = table.take(pa.compute.sort_indices(table, [("doc_id", "ascending")], null_placement="at_end")).combine_chunks()
        ids, sizes = table["doc_id"].to_pylist(), table["n_terms"].to_numpy()
        rows, times = (table[c].combine_chunks() for c in ("rows", "times"))
        column = np.repeat(np.arange(len(ids)), np.diff(rows.offsets.to_numpy()))
        often, length = times.flatten().to_numpy().astype(np.int64), 75 + 25 * sizes * docs // terms
        treap = K2Treap(rows.flatten().to_numpy().astype(np.int64), column, 1_000_000_000 * often // (1000 * often + 12 * length[column]))
        found = [(query, ids[at], score) for query, (wanted, weights) in enumerate(queries) if len(wanted) for at, score in treap.best_columns(wanted, weights, top)]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.int64()) for k in range(3)], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK_DOCS:
                yield search(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield search(pa.Table.from_batches(held))
    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, items_at_once: int = 10_000) -> DataFrame:
    """The ``top`` documents for every item, from all whole texts of ``docs``.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A document scores, for every term of the item that it holds, the
    term's rarity times an impact that grows with its occurrences and falls with
    the document's length; terms that an item repeats count each time.  Returns
    item_id, rank (from 1), doc_id and score for scores above 0; equal scores go
    by doc_id, a null one last.  Null texts have no terms.  Items that repeat an
    id are ranked each by itself.

    About ``items_at_once`` items are searched together: only their terms are
    sent to the tasks, so the memory needed is bounded however many items there are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = max(1, -(-items.count() // items_at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_rank(texts, items.select("item_id", F.col("text").cast("string").alias("text")).where(part == k), top) for k in range(parts)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def _rank(texts: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = texts.sparkSession
    asked = items.collect()
    row_of: dict[bytes, int] = {}
    wanted = [Counter(row_of.setdefault(term, len(row_of)) for term in terms_of(row["text"])) for row in asked]
    counts = materialize(texts.mapInArrow(_count_terms(row_of), "doc_id long, n_terms long, rows array<int>, times array<int>").where("n_terms > 0"), "term-counts")
    docs, terms = counts.agg(F.count("*"), F.sum("n_terms")).first()

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(row_of), np.int64)
        for batch in batches:
            held += np.bincount(batch["rows"].flatten().to_numpy(), minlength=len(row_of))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(row_of))), pa.array(held)], ["row", "n"])

    holders = dict(map(tuple, counts.select("rows").mapInArrow(holding, "row long, n long").groupBy("row").agg(F.sum("n")).collect()))
    rarity = lambda row: math.floor(1000 * math.log((2 * docs + 2) / (2 * holders.get(row, 0) + 1)))
    queries = [(np.array([*query], np.int64), np.array([times * rarity(row) for row, times in query.items()], np.int64)) for query in wanted]
    best = counts.mapInArrow(_search(queries, docs, terms or 1, top), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(asked)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "query").select("item_id", "rank", "doc_id", "score")
