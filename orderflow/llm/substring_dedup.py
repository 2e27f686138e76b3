"""Repeated passages: long runs of words that an earlier place already has.

A passage of ``2 * BLOCK`` words always holds one whole block of its first
occurrence's document, if that is cut into blocks of ``BLOCK`` words.

1. The blocks of all documents are indexed by hash, and every run of ``BLOCK``
   words of every document probes the index.
2. Around each hit, the windows of ``WINDOW`` words that hold it are compared by
   a 128-bit hash; all but the first of equal windows are repeats.  Neighbouring
   repeats merge into maximal ones.

Hashes and places travel packed in arrays, one row per batch of documents and
bucket of the hash, so the many runs of words never become rows of their own.
What a batch of documents settles by itself, such as the copies of a very common
passage, goes straight to its documents; one copy a batch stands for them elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import WordHashes, materialize

WINDOW = 20
BLOCK = WINDOW // 2
DOCUMENTS_AT_ONCE = 2000
TEXT_PER_BUCKET = 32 * 2**20
NO_ID = 2**63 - 1

_words = WordHashes()
_PACKED = "bucket int, docs binary, counts binary, places binary, keys binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("docs", "counts", "places", "keys"))])
_PLACES = "doc long, tie long, places binary"


def _mix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    out = one * np.uint64(0x9E3779B97F4A7C15) + other
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words from each word on, by doubling."""
    parts, total, length = hashes, None, 0
    step = 1
    while step <= size:
        if size & step:
            if total is None:
                total = parts
            else:
                n = len(parts) - length
                total = _mix(total[:max(n, 0)], parts[length:]) if n > 0 else total[:0]
            length += step
        parts = _mix(parts[:-step], parts[step:]) if len(parts) > step else parts[:0]
        step *= 2
    return total


def _pack(bucket: np.ndarray, owner: np.ndarray, ids: np.ndarray, places: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket: its documents, how many places each has, the places and their keys."""
    bucket = bucket.astype(np.min_scalar_type(int(bucket.max(initial=0))))  # small integers sort in linear time
    order = np.argsort(bucket, kind="stable")
    bucket, owner, places, keys = bucket[order], owner[order], places[order], keys[order]
    numbers, starts = np.unique(bucket, return_index=True)
    rows = []
    for number, start, end in zip(numbers, starts, [*starts[1:], len(bucket)]):
        own = owner[start:end]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        rows.append((int(number), ids[own[first]].tobytes(), np.diff(first, append=len(own)).astype(np.uint32).tobytes(), places[start:end].tobytes(), keys[start:end].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED_ARROW.types)], schema=_PACKED_ARROW)


def _unpack(table: pa.Table, key: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, counts, places, keys = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("docs", np.int64), ("counts", np.uint32), ("places", np.uint32), ("keys", key)))
    return np.repeat(docs.reshape(-1, 2), counts, axis=0), places, keys


def _changes(rows: np.ndarray) -> np.ndarray:
    """Which rows of a sorted table differ from the row before; the first one does."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return new


def _home(buckets: int, docs: np.ndarray, places: np.ndarray, settled: bool = False) -> Iterator[pa.RecordBatch]:
    """Pack places by a bucket of their document, to bring a document's places together.

    Settled places travel among others that still have to be compared; their buckets come after those.
    """
    order = np.lexsort((docs[:, 1], docs[:, 0]))
    new = _changes(docs[order])
    ids, owner = docs[order][new], np.cumsum(new) - 1
    homes = _mix(ids[:, 0].astype(np.uint64), ids[:, 1].astype(np.uint64)) % np.uint64(buckets) + np.uint64(buckets * settled)
    return _pack(homes[owner], owner, ids, places[order], np.zeros(len(order), np.uint8))


def _unless_settled(buckets: int, compare):
    """Compare the places of a bucket, or pass them on to their documents if they are settled."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket >= buckets:
            return table.set_column(0, "bucket", pa.array(np.full(len(table), bucket - buckets, np.int32)))
        return pa.Table.from_batches(_home(buckets, *compare(table)), _PACKED_ARROW)
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document with its places."""
    docs, places, _ = _unpack(table, np.uint8)
    order = np.lexsort((docs[:, 1], docs[:, 0]))
    docs, places = docs[order], places[order]
    starts = np.flatnonzero(_changes(docs))
    parts = np.split(places, starts[1:]) if len(starts) else []
    return pa.table([pa.array(docs[starts, 0]), pa.array(docs[starts, 1]), pa.array([np.unique(part).tobytes() for part in parts], pa.binary())], ["doc", "tie", "places"])


def _ids(part: pa.RecordBatch) -> np.ndarray:
    return np.stack([part["doc"].to_numpy(), part["tie"].to_numpy()], axis=1)


def _word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; for each word the number of its text and its place in it."""
    split = [(text or b"").split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    hashes = np.concatenate([np.fromiter(map(_words.__getitem__, words), np.uint64, len(words)) for words in split])
    owner = np.repeat(np.arange(len(split)), sizes)
    return hashes, owner, (np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)


def _repeated_blocks(keys: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key stands in more than one place, one of them a block of the index; and one such block per key."""
    order = np.argsort(keys)
    group = np.cumsum(np.diff(keys[order], prepend=keys[order][:1]) != 0)
    hit = ((np.bincount(group) > 1) & (np.bincount(group, weights=blocks[order]) > 0))[group]
    among = np.flatnonzero(hit & blocks[order])
    return order[hit], order[among[np.unique(group[among], return_index=True)[1]]]


def _probe(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of every run of BLOCK words; the lowest bit tells blocks of the index."""
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                hashes, owner, place = _word_hashes(part["text"].cast(pa.binary()).to_pylist())
                runs = _runs(hashes, BLOCK)
                inside = owner[:len(runs)] == owner[len(hashes) - len(runs):]
                runs, owner, place, ids = runs[inside], owner[:len(inside)][inside], place[:len(inside)][inside], _ids(part)
                hits, stand_ins = _repeated_blocks(runs, place % BLOCK == 0)
                yield from _home(buckets, ids[owner[hits]], place[hits], settled=True)
                open_ = np.ones(len(runs), bool)
                open_[hits] = False
                open_[stand_ins] = True
                runs, owner, place = runs[open_], owner[open_], place[open_]
                keys = (runs >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | (place % BLOCK == 0)
                yield from _pack((runs & np.uint64(0xFFFFFFFF)) % np.uint64(buckets), owner, ids, place, keys.astype(np.uint32))
    return run


def _hits(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places whose run of words is a block of the index and stands in more than one place."""
    docs, places, keys = _unpack(table, np.uint32)
    hit, _ = _repeated_blocks(keys >> 1, (keys & 1).astype(bool))
    return docs[hit], places[hit]


def _later(docs: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which windows have words that an earlier one of these windows already has."""
    order = np.lexsort((places, docs[:, 1], docs[:, 0], keys[:, 1], keys[:, 0]))
    later = np.zeros(len(keys), bool)
    later[order] = ~_changes(keys[order])
    return later


def _compare(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """128-bit hashes of the windows that hold a hit."""
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                hashes, owner, place = _word_hashes(part["text"].cast(pa.binary()).to_pylist())
                first, second = _runs(hashes, WINDOW), _runs(hashes ^ np.uint64(0x5851F42D4C957F2D), WINDOW)
                offsets = np.searchsorted(owner, np.arange(part.num_rows))
                change = np.zeros(len(hashes) + 2, np.int64)
                for offset, hits in zip(offsets, part["places"].to_pylist()):
                    at = np.frombuffer(hits, np.uint32).astype(np.int64)
                    np.add.at(change, offset + np.maximum(at - (WINDOW - BLOCK), 0), 1)
                    np.add.at(change, offset + at + 1, -1)
                near = np.cumsum(change)[:len(first)] > 0
                near &= owner[:len(first)] == owner[len(hashes) - len(first):]
                keys, ids = np.stack([first[near], second[near]], axis=1), _ids(part)
                owner, place = owner[:len(first)][near], place[:len(first)][near]
                later = _later(ids[owner], place, keys)
                yield from _home(buckets, ids[owner[later]], place[later], settled=True)
                keys, owner, place = keys[~later], owner[~later], place[~later]
                yield from _pack(keys[:, 0] % np.uint64(buckets), owner, ids, place, keys)
    return run


def _repeats(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Windows whose words an earlier window already has."""
    docs, places, keys = _unpack(table, np.uint64)
    later = _later(docs, places, keys.reshape(-1, 2))
    return docs[later], places[later]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()):
            words = (text or b"").split()
            kept = words
            if repeats:
                change = np.zeros(len(words) + WINDOW + 1, np.int64)
                at = np.unique(np.frombuffer(repeats, np.uint32)).astype(np.int64)
                at = at[at + WINDOW <= len(words)]
                change[at] += 1
                change[at + WINDOW] -= 1
                covered = np.cumsum(change)
                kept = [word for word, gone in zip(words, covered) if not gone]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        if rows:
            n_words, n_removed, kept_text = (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))
            yield pa.RecordBatch.from_arrays([batch["doc"], n_words, n_removed, kept_text.cast(pa.string())], ["doc", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that a repeated window of ``WINDOW`` words covers.

    Words are runs of anything but ASCII white space.  A window is a repeat when
    its words also start at an earlier place: in a document with a smaller
    doc_id, or earlier in the same one.  Repeats are judged on the input, not on
    what is left.  ``docs`` needs doc_id and text; other columns are ignored.
    Null texts have no words, and a null doc_id comes last.  Rows that share a
    doc_id, or have none, are documents of their own in the order of a hash of
    their texts; only those with equal texts, too, count as one and lose the same
    words.  Returns one row per input row: doc_id, n_words, n_removed and
    kept_text (the kept words, joined by a space).
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("tie"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # A task holds one bucket at a time, so buckets keep their size and become more as the corpus grows.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TEXT_PER_BUCKET + 1)

    def places(packed: DataFrame, compare) -> DataFrame:
        """Choose places within each bucket of hashes, then bring them together by document."""
        chosen = packed.groupBy("bucket").applyInArrow(_unless_settled(buckets, compare), _PACKED)
        return materialize(chosen.groupBy("bucket").applyInArrow(_by_document, _PLACES), "passage-places")

    hits = places(texts.mapInArrow(_probe(buckets), _PACKED), _hits)
    repeats = places(texts.join(hits, ["doc", "tie"]).mapInArrow(_compare(buckets), _PACKED), _repeats)
    cleaned = texts.join(repeats, ["doc", "tie"], "left").mapInArrow(_remove, "doc long, n_words long, n_removed long, kept_text string")
    return cleaned.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept_text")
