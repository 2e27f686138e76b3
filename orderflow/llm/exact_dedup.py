"""Exact duplicates, found by comparing whole texts in compressed radix tries.

Texts are equal when they are identical without their ASCII white space.
Each task first merges the equal texts that it reads.  What remains is dealt
out by length and content hash, and each partition inserts the full texts into
a trie whose terminal nodes hold the copy that stays.  So a text that very many
documents share travels once per task, not once per document.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import WHITE_SPACE, materialize

MEMORY = 64 * 2**20
_NODE_BYTES = 250

#: Of two copies the lesser stays: most characters first, then the smallest id, ids before null.
Rank = tuple[int, bool, int]


class _Node:
    __slots__ = ("label", "children", "rank", "count", "spill")

    def __init__(self, label: bytes):
        self.label, self.children, self.rank, self.count, self.spill = label, {}, None, 0, None


def _common(one: bytes, other: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


class OwnerTrie:
    """A compressed radix trie from texts to the copy that stays and the number of copies.

    Beyond ``memory`` bytes, the largest subtree below the root's first fork
    moves to a scratch file that only this process sees and that ends with it.
    Later texts of that subtree follow it there; :meth:`items` builds a trie of
    its own from each such file in turn.
    """

    def __init__(self, memory: int = MEMORY):
        self.root, self.memory, self.held = _Node(b""), memory, 0

    def insert(self, text: bytes, rank: Rank, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label) + _NODE_BYTES
            if child.spill is not None:
                pickle.dump((text, rank, count), child.spill)
                return
            if not text.startswith(child.label, at):
                same = _common(child.label, text[at:at + len(child.label)])
                fork = _Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
                self.held += _NODE_BYTES
            node, at = child, at + len(child.label)
        node.rank, node.count = min(node.rank or rank, rank), node.count + count
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        top, prefix = self.root, b""
        while len(top.children) == 1 and top.rank is None:
            top = next(iter(top.children.values()))
            prefix += top.label
        sizes = {key: sum(len(n.label) + _NODE_BYTES for n, _ in self._nodes(child, b"")) for key, child in top.children.items() if child.spill is None}
        if not sizes:
            return
        key = max(sizes, key=sizes.get)
        moved, file = top.children[key], tempfile.TemporaryFile()
        for node, text in self._nodes(moved, prefix):
            if node.rank is not None:
                pickle.dump((text, node.rank, node.count), file)
        held = top.children[key] = _Node(moved.label[:1])
        held.spill = file
        self.held -= sizes[key]

    @staticmethod
    def _nodes(node: _Node, prefix: bytes) -> Iterator[tuple[_Node, bytes]]:
        todo = [(node, prefix)]
        while todo:
            node, prefix = todo.pop()
            text = prefix + node.label
            yield node, text
            todo += [(child, text) for child in node.children.values()]

    def items(self) -> Iterator[tuple[bytes, Rank, int]]:
        """Every distinct text with its owner's rank and its number of copies."""
        for node, text in self._nodes(self.root, b""):
            if node.spill is not None:
                below = OwnerTrie(max(self.memory, 1))
                with node.spill as file:
                    end = file.tell()
                    file.seek(0)
                    while file.tell() < end:
                        below.insert(*pickle.load(file))
                yield from below.items()
            elif node.rank is not None:
                yield text, node.rank, node.count


def _rank(chars: int, doc_id: int | None) -> Rank:
    return -chars, doc_id is None, doc_id or 0


def _bare(text: pa.Array) -> list[bytes]:
    return [(value or b"").translate(None, WHITE_SPACE) for value in text.cast(pa.binary()).to_pylist()]


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([hashlib.sha256(text).hexdigest() for text in _bare(batch["text"])])], ["doc_id", "text_sha256"])


_MERGED = "length long, hash long, content binary, chars long, doc_id long, n long"


def _as_batches(trie: OwnerTrie) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    schema = pa.schema([("length", pa.int64()), ("hash", pa.int64()), ("content", pa.binary()), ("chars", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64())])
    for text, (chars, no_id, doc_id), count in trie.items():
        rows.append((len(text), xxhash.xxh3_64_intdigest(text) - 2**63, text, -chars, None if no_id else doc_id, count))
        size += len(text) + 100
        if size > 2**23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the equal texts of a task, as far as memory goes."""
    trie = OwnerTrie(2**62)
    for batch in batches:
        for text, chars, doc_id in zip(_bare(batch["text"]), batch["chars"].to_pylist(), batch["doc_id"].to_pylist()):
            trie.insert(text, _rank(chars, doc_id))
            if trie.held > MEMORY:
                yield from _as_batches(trie)
                trie = OwnerTrie(2**62)
    yield from _as_batches(trie)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the owner of every text of a partition."""
    trie = OwnerTrie()
    for batch in batches:
        for text, chars, doc_id, count in zip(*(batch[c].to_pylist() for c in ("content", "chars", "doc_id", "n"))):
            trie.insert(text, _rank(chars, doc_id), count)
    rows = []
    for text, (_, no_id, doc_id), count in trie.items():
        rows.append((hashlib.sha256(text).hexdigest(), None if no_id else doc_id, count))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))], ["text_sha256", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find for every document the copy of its text that stays.

    ``docs`` needs doc_id and text; null counts as an empty text, other columns
    are ignored.  Of equal texts the one with the most characters, white space
    included, stays; then the smallest doc_id, and a null doc_id last.  Returns
    one row per input row: doc_id, keep_id, group_size, kept and text_sha256
    (of the text without white space).  Rows that repeat both a doc_id and a
    text are kept or dropped together.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    facts = texts.mapInArrow(_facts, "doc_id long, text_sha256 string")
    merged = texts.withColumn("chars", F.length("text").cast("long")).mapInArrow(_merge, _MERGED)
    owners = merged.repartition("length", "hash").mapInArrow(_own, "text_sha256 string, keep_id long, group_size long")
    return (facts.join(materialize(owners, "text-owners"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
