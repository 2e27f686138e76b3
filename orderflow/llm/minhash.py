"""Near-duplicate documents: MinHash bands find groups, full shingle sets confirm links.

1. Each document gets its set of word shingles and the minima of many
   universal hash functions over it.  Documents with equal sets collapse into
   one class, so exact copies cost nothing further.
2. Minima are cut into bands.  Classes that share a band and whose signatures
   don't rule out a link are in one candidate group.  A band's classes are first
   tested against the least of them, then those still apart with each other.
3. Within a candidate group, blocks of classes are compared on their full
   sets.  A task holds two blocks, never a whole group, and returns only the
   links that join classes it hasn't joined yet, never all pairs.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import WordHashes, materialize
from orderflow.llm.components import connected_components
from orderflow.operators.id_filter import filter_of, maybe_in, slots_for

ROWS_PER_BAND = 6
BANDS = 40
BLOCK = 256
COLUMNS_AT_ONCE = 8192

_words = WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``size``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words)) or 1
    count = len(words) - size + 1 if words else 0
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of the universal hash functions x -> a * x + b (mod 2^32)."""
    random = np.random.default_rng(20240229)
    factors, summands = random.integers(0, 2**32, (2, BANDS * ROWS_PER_BAND), dtype=np.uint64)
    return (factors | np.uint64(1)).astype(np.uint32)[:, None], summands.astype(np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the shingles."""
    factors, summands = _hash_functions()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 256):  # blocks that stay in the processor's cache
        np.minimum(least, (factors * values[None, start:start + 256] + summands).min(axis=1), out=least)
    return least


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS_PER_BAND).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                sets = [shingle_set(text, size) for text in part["text"].to_pylist()]
                minima = [signature(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "bands": pa.array([[] if m is None else _band_keys(m) for m in minima], pa.list_(pa.int64())),
                    "minima": pa.array([None if m is None else (m & 0xFF).astype(np.uint8).tobytes() for m in minima], pa.binary()),
                })
    return run


def _plausible(least: float):
    """Whether two signatures may belong to sets of at least this similarity (both cut to a byte per minimum)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                one, other = (np.frombuffer(b"".join(frame[c]), np.uint8).reshape(len(frame), -1) for c in ("one", "other"))
                frame = frame[(one == other).mean(axis=1) >= least]
            yield frame[["a", "b"]]
    return run


def _signature_links(least: float):
    """Links that join plausible pairs of classes within the groups (grp, i, j) of sorted rows (see :func:`_plausible`)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            group = np.stack([table[c].to_numpy() for c in ("grp", "i", "j")])
            starts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            whole = int(starts[-1]) if len(starts) else 0  # the last group may go on in the next batch
            rest = table.slice(whole)
            if whole:
                yield links(table.slice(0, whole))
        if rest is not None and rest.num_rows:
            yield links(rest)

    def links(table: pa.Table) -> pa.RecordBatch:
        grp, i, j, side, doc_id, joined = (table[c].to_numpy() for c in ("grp", "i", "j", "side", "doc_id", "joined"))
        minima = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint8).reshape(len(grp), -1)
        names, label = np.unique(joined, return_inverse=True)
        parent = np.arange(len(names))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        found, now = [], label
        for step in range(1, len(grp)):
            near = (grp[step:] == grp[:-step]) & (i[step:] == i[:-step]) & (j[step:] == j[:-step])
            if not near.any():
                break
            at = np.flatnonzero(near & (now[step:] != now[:-step]) & ((i == j)[step:] | (side[step:] != side[:-step])))
            hits = at[(minima[at] == minima[at + step]).mean(axis=1) >= least]
            for k in hits.tolist():
                if (one := root(label[k])) != (other := root(label[k + step])):
                    parent[max(one, other)] = min(one, other)
                    found.append((doc_id[k], doc_id[k + step]))
            if len(hits):
                now = np.array([root(x) for x in range(len(names))])[label]
        return pa.RecordBatch.from_arrays([pa.array([pair[n] for pair in found], pa.int64()) for n in (0, 1)], ["a", "b"])
    return run


def _overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``sets`` with all ``others``, as products of 0/1 matrices."""
    values, column = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    row = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in (*sets, *others)])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(values), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        dense = np.zeros((len(sets) + len(others), COLUMNS_AT_ONCE), np.float32)
        dense[row[low:high], column[low:high] - start] = 1
        total += dense[:len(sets)] @ dense[len(sets):].T
    return total


def _links(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the classes of two blocks (or within one), as few as join all that are linked."""
        first, second = ([*group[group["side"] == side].itertuples()] for side in (0, 1))
        second = second or first
        sets, others = ([np.frombuffer(r.shingles, np.uint64) for r in side] for side in (first, second))
        common = _overlaps(sets, others)
        union = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in others])[None, :] - common
        joined = {r.doc_id: r.joined for r in (*first, *second)}

        def root(x: int) -> int:
            while joined.get(x, x) != x:
                x = joined[x]
            return x

        found = []
        for i, j in zip(*np.nonzero(100 * common >= percent * union)):
            a, b = int(first[i].doc_id), int(second[j].doc_id)
            if (one := root(a)) != (other := root(b)):
                joined[max(one, other)] = min(one, other)
                joined.setdefault(min(one, other), min(one, other))
                found.append((a, b))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _pair_up(members: DataFrame, pairs_of_blocks: DataFrame) -> DataFrame:
    """The members of both blocks (side 0 and 1, or 0 alone for a block with itself) of each given pair (grp, i, j)."""
    sides = pairs_of_blocks.select("grp", "i", "j", F.explode(F.when(F.col("i") == F.col("j"), F.array(F.struct(F.lit(0).alias("side"), F.col("i").alias("block"))))
                                   .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("i").alias("block")), F.struct(F.lit(1).alias("side"), F.col("j").alias("block"))))).alias("s"))
    return sides.select("grp", "i", "j", "s.side", "s.block").join(members, ["grp", "block"])


def _compare(members: DataFrame, pairs_of_blocks: DataFrame, percent: int) -> DataFrame:
    """Links found by comparing the given pairs of blocks of each candidate group."""
    rows = _pair_up(members, pairs_of_blocks)
    return rows.select("grp", "i", "j", "side", "doc_id", "joined", "shingles").groupBy("grp", "i", "j").applyInPandas(_links(percent), "a long, b long")


def _open_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a group's blocks, and single blocks as pairs with themselves, that hold classes not joined yet."""
    span = members.groupBy("grp", "block").agg(F.min("joined").alias("low"), F.max("joined").alias("high"))
    one, other = span.toDF("grp", "i", "low", "high"), span.toDF("grp", "j", "low_j", "high_j")
    return one.join(other, "grp").where("i <= j and (low <> high or low_j <> high_j or low <> low_j)").select("grp", "i", "j")


def _candidate_links(first: DataFrame, least: float) -> DataFrame:
    """Links that join all classes which share a band and have plausible signatures (see :func:`_plausible`)."""
    banded = materialize(first.select("doc_id", F.explode("bands").alias("band")), "bands")
    pivots = materialize(banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1"), "shared-bands")
    pairs = banded.join(pivots.select("band", "a"), "band").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    minima = first.select("doc_id", "minima")
    signed = pairs.join(minima.toDF("a", "one"), "a").join(minima.toDF("b", "other"), "b")
    links = materialize(signed.mapInPandas(_plausible(least), "a long, b long"), "plausible-pairs")

    # A class unlike the least one of its band may still be like others there.
    joined = connected_components(links).toDF("doc_id", "joined")
    shared = materialize(banded.join(pivots.where("n > 2").select("band", "n"), "band").join(joined, "doc_id", "left")
                         .select(F.col("band").alias("grp"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK)).cast("int").alias("block"),
                                 "doc_id", F.coalesce("joined", "doc_id").alias("joined")), "shared-bands")
    rows = _pair_up(shared, _open_pairs(shared)).join(minima, "doc_id").select("grp", "i", "j", "side", "doc_id", "joined", "minima")
    return links.union(rows.repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j").mapInArrow(_signature_links(least), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (doc_id = component_id).
    Documents without words are linked with nothing.  Rows that repeat a
    doc_id are grouped together.  A row without doc_id is its own group: its
    component_id is null and it's kept.
    """
    described = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>, minima binary"), "shingle-sets")
    known = described.where("n_shingles > 0 and doc_id is not null")
    # Written before the joins, so that Spark can split a class with very many copies over tasks.
    classes = materialize(known.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    first = known.join(classes.withColumnRenamed("class_id", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["doc_id", "digest"])
    # Copies belong to their class without a link; a doc_id with several texts links their classes.
    placed_copies = materialize(known.select("doc_id", "digest").distinct().join(classes, "digest"), "copies")
    spans = placed_copies.groupBy("doc_id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("high")).where("a < high")
    same_id = placed_copies.join(spans, "doc_id").select("a", F.col("class_id").alias("b")).where("a < b")

    # The bound lies well below the wanted similarity, so that signatures rule out no link by chance.
    groups = connected_components(_candidate_links(first, percent / 100 - 0.3))

    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    sizes = members.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = materialize(placed, "candidates")
    slots = slots_for(placed.count())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The filter loses no candidate, and most other texts are never shuffled.
    candidates = maybe_in(texts, "doc_id", filter_of(placed, "doc_id", slots), slots)
    sets = materialize(candidates.join(placed, "doc_id").distinct()
                       .mapInArrow(_with_sets(shingle_words), "doc_id long, grp long, block int, blocks int, shingles binary"), "candidate-sets")

    # First every block with itself and with the group's first block: enough for all small groups.
    blocks = sets.groupBy("grp", "block").agg(F.first("blocks").alias("blocks"))
    alone = blocks.select("grp", F.col("block").alias("i"), F.col("block").alias("j"))
    with_first = blocks.where("block > 0").select("grp", F.lit(0).alias("i"), F.col("block").alias("j"))
    links = materialize(_compare(sets.withColumn("joined", F.col("doc_id")), alone.union(with_first), percent), "links")

    # Then the other pairs of blocks, but for classes that are joined already.
    large = sets.where("blocks > 2")
    if not large.isEmpty():
        joined = connected_components(links)
        state = materialize(large.join(joined.select(F.col("node").alias("doc_id"), F.col("component").alias("joined")), "doc_id", "left")
                            .withColumn("joined", F.coalesce("joined", "doc_id")), "candidate-sets")
        open_pairs = _open_pairs(state).where("i > 0 and i < j")
        links = links.union(_compare(state, open_pairs, percent))

    components = connected_components(links.union(same_id))
    grouped = placed_copies.join(components, F.col("class_id") == F.col("node"), "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "class_id")).alias("component_id"))
    return (described.select("doc_id", "n_shingles").join(grouped.where("component_id <> doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                sets = pa.array([shingle_set(text, size).tobytes() for text in part["text"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["grp"], part["block"], part["blocks"], sets],
                                                 ["doc_id", "grp", "block", "blocks", "shingles"])
    return run


def keep_first_of_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that :func:`near_duplicates` doesn't keep; same columns.

    Of rows that repeat a doc_id all stay or all go.
    """
    dropped = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
