"""Language-model scores of texts by three-word sequences, with the model spread over tasks.

A word's probability mixes how often it follows the two words before it, how
often it follows the last of them, and how often it occurs at all:

    (n(a b c) + SHARE * n(b c) + BASE * p(c)) / (n(a b) + SHARE * n(b) + BASE),  p(c) = (n(c) + 1) / (tokens + words + 1)

The denominator is known where the pair (a b) is counted, the rest where c is.
So sequences are sent by their last word to tasks that each hold the part of
the model for some words, and no task needs the whole model.

1. Texts are packed into chunks.  A chunk asks once for each different sequence in it.
2. A task builds a trie from the sequences it receives of texts to learn from:
   words, then the words before each, then those before these.  Levels are flat
   memory-mapped arrays: word ids, Elias-Fano coded pointers to the next level,
   and quantised logarithms of the sums above.  Sequences are looked up by
   searching a word among those that its context leads to.
3. The answers go back to the chunks, which add them up for each text.

Words that are too frequent for one task are spread by the word before them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import WordHashes, materialize

SHARE, BASE = 0.01, 50.0
#: Bytes of text in a chunk, tokens that a task holds, and learnt tokens from which a word is spread over tasks.
CHUNK_BYTES, TASK_TOKENS, SPREAD_TOKENS = 4 * 2**20, 500_000, 100_000
#: Logarithms are kept in steps of 1/250 from -18.
LOWEST, STEPS = -18.0, 250.0
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)

_words = WordHashes()
_CHUNK = pa.schema([("doc_id", pa.int64()), ("learn", pa.bool_()), ("text", pa.large_string())])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed chunks of about equal size."""
    def chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _CHUNK, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as out:
            out.write_table(pa.Table.from_batches(rows).cast(_CHUNK).combine_chunks())  # compressed as a whole
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["data"])

    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            held.append(batch.slice(start, 100))
            size += held[-1].nbytes
            if size > CHUNK_BYTES:
                yield chunk(held)
                held, size = [], 0
    if held:
        yield chunk(held)


def _tokens(data: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A chunk's texts, the hashes of all their words and ends in a row, and the number of them in each text."""
    table = pa.ipc.open_stream(data).read_all()
    texts = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in table["text"].to_pylist()]
    sizes = np.fromiter((len(words) + 1 for words in texts), np.int64, len(texts))
    hashes = np.full(int(sizes.sum()), END)
    is_word = np.ones(len(hashes), bool)
    is_word[np.cumsum(sizes) - 1] = False
    hashes[is_word] = np.fromiter(map(_words.__getitem__, chain.from_iterable(texts)), np.uint64, int(is_word.sum()))
    return table, hashes, sizes


@dataclass
class Sequences:
    """The different three-word sequences of a chunk, by task and then by last, middle and first word.

    ``word_at``, ``pair_at`` and ``at`` tell for every token which word, pair and sequence ends there.
    """

    part: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    pairs_of_word: np.ndarray
    firsts: np.ndarray
    firsts_of_pair: np.ndarray
    learnt: np.ndarray
    word_at: np.ndarray
    pair_at: np.ndarray
    at: np.ndarray

    def of_tasks(self) -> Iterator[tuple[int, slice, slice, slice]]:
        """For every task its places among the words, pairs and sequences."""
        ends = np.flatnonzero(np.r_[self.part[1:] != self.part[:-1], len(self.part) > 0])
        pairs, firsts = np.r_[0, np.cumsum(self.pairs_of_word)], np.r_[0, np.cumsum(self.firsts_of_pair)]
        start = 0
        for end in (ends + 1).tolist():
            yield int(self.part[start]), slice(start, end), slice(pairs[start], pairs[end]), slice(firsts[pairs[start]], firsts[pairs[end]])
            start = end


def sequences(hashes: np.ndarray, sizes: np.ndarray, learn: np.ndarray, parts: int, spread: np.ndarray) -> Sequences:
    """Sort a chunk's sequences; ``spread`` holds the words that several tasks share."""
    before, second = np.r_[START, hashes][:-1], np.r_[START, START, hashes][:-2]
    firsts = np.cumsum(sizes) - sizes
    before[firsts] = second[firsts] = START
    later = firsts[sizes > 1] + 1
    second[later] = START
    middle, first = before >> np.uint64(40), second >> np.uint64(40)
    # Each level is put in order by one sort of whole numbers: the place of what comes above it, then its own bits.
    below = lambda above, bits, own: np.unique(above.astype(np.uint64) << np.uint64(bits) | own, return_inverse=True)
    hash_of, word = np.unique(hashes, return_inverse=True)
    part = (hashes ^ np.where(np.isin(hash_of, spread)[word], before >> np.uint64(17), np.uint64(0))) % np.uint64(parts)
    words, word_at = below(part, 32, word.astype(np.uint64))
    pairs, pair_at = below(word_at, 24, middle)
    firsts, at = below(pair_at, 24, first)
    under = lambda keys: np.bincount((keys >> np.uint64(24)).astype(np.int64))
    learnt = np.bincount(at, weights=np.repeat(learn, sizes)).astype(np.int64)
    return Sequences(words >> np.uint64(32), hash_of[words & np.uint64(2**32 - 1)], pairs & np.uint64(2**24 - 1), under(pairs),
                     firsts & np.uint64(2**24 - 1), under(firsts), learnt, word_at, pair_at, at)


class Pointers:
    """A rising sequence of numbers, Elias-Fano coded: low bytes as they are, the rest as gaps in unary."""

    def __init__(self, values: np.ndarray, mapped):
        mean = int(values[-1]) // len(values) if len(values) else 0
        self.low_bits = 0 if mean < 256 else 8 if mean < 65536 else 16
        self.low = mapped((values & ((1 << self.low_bits) - 1)).astype(np.uint8 if self.low_bits <= 8 else np.uint16))
        ones = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        bits[ones] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.words, self.before = mapped(words), mapped(np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, side="right") - 1
        left, bits, place = at - self.before[word], self.words[word], 64 * word
        for width in (32, 16, 8, 4, 2, 1):  # the place of the wanted one within its 64 bits
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= below
            left, place = left - below * beyond, place + width * beyond
            bits = np.where(beyond, bits >> np.uint64(width), bits)
        return (place - at << self.low_bits) | self.low[at]


def search(ids: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands among ``ids[low:high]``, which rise; -1 if it doesn't."""
    first, end = low.copy(), high.copy()
    active = np.flatnonzero(first < end)
    while len(active):
        middle = first[active] + end[active] >> 1
        ahead = ids[middle] < wanted[active]
        first[active] = np.where(ahead, middle + 1, first[active])
        end[active] = np.where(ahead, end[active], middle)
        active = active[first[active] < end[active]]
    there = first < high
    there[there] = ids[first[there]] == wanted[there]
    return np.where(there, first, -1)


def _steps(value: np.ndarray) -> np.ndarray:
    return np.round((np.log10(value) - LOWEST) * STEPS).astype(np.uint16)


class Trie:
    """Words, the words before each, and the words before these, with what the model's sums need of their counts.

    ``spread`` maps words that other tasks share to their count in all tasks; ids of words are their hashes' high 48 bits.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, firsts: np.ndarray, learnt: np.ndarray, total: int, spread: dict[int, int]):
        self.file, self.total = tempfile.TemporaryFile(), total
        self.words, word = np.unique(words, return_inverse=True)
        pair_keys, pair = np.unique(word.astype(np.uint64) << np.uint64(32) | pairs, return_inverse=True)
        keys, at = np.unique(pair.astype(np.uint64) << np.uint64(24) | firsts, return_inverse=True)
        word_of_pair, pair_of_first = (pair_keys >> np.uint64(32)).astype(np.int64), (keys >> np.uint64(24)).astype(np.int64)
        n = np.bincount(at, weights=learnt, minlength=len(keys))
        n_pair = np.bincount(pair_of_first, weights=n, minlength=len(pair_keys))
        self.counts = np.bincount(word_of_pair, weights=n_pair, minlength=len(self.words)).astype(np.int64)
        for k in np.flatnonzero(np.isin(self.words, np.array([*spread], np.uint64))):
            self.counts[k] = spread[int(self.words[k])]
        self.pair_start = Pointers(np.searchsorted(word_of_pair, np.arange(len(self.words) + 1)), self._mapped)
        self.first_start = Pointers(np.searchsorted(pair_of_first, np.arange(len(pair_keys) + 1)), self._mapped)
        self.pairs = self._mapped((pair_keys & np.uint64(2**32 - 1)).astype(np.uint32))
        self.firsts = self._mapped((keys & np.uint64(2**24 - 1)).astype(np.uint32))
        base = BASE * (self.counts + 1) / total
        self.word_value, self.word_context = _steps(base), _steps(SHARE * self.counts + BASE)
        self.pair_value = self._mapped(_steps(SHARE * n_pair + base[word_of_pair]))
        self.pair_context = self._mapped(_steps(n_pair + SHARE * self.counts[word_of_pair] + BASE))
        self.value = self._mapped(_steps(n + (SHARE * n_pair + base[word_of_pair])[pair_of_first]))

    def _mapped(self, values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        start = self.file.seek(0, 2)
        self.file.write(np.ascontiguousarray(values).tobytes() + bytes(-values.nbytes % 8))
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", start, values.shape)

    def look_up(self, words: np.ndarray, pairs: np.ndarray, word_of_pair: np.ndarray, firsts: np.ndarray, pair_of_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the words, contexts of the pairs and values of the sequences."""
        def below(start: Pointers, ids: np.ndarray, context: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            found, known = np.full(len(wanted), -1), np.flatnonzero(context >= 0)
            found[known] = search(ids, start[context[known]], start[context[known] + 1], wanted[known])
            return found

        def first_known(*choices: tuple[np.ndarray, np.ndarray], otherwise: int) -> np.ndarray:
            out = np.full(len(choices[0][0]), otherwise, np.uint16)
            for at, values in reversed(choices):
                known = at >= 0
                out[known] = values[at[known]]
            return out

        word = np.searchsorted(self.words, words)
        word[np.r_[self.words, np.uint64(2**64 - 1)][word] != words] = -1
        pair = below(self.pair_start, self.pairs, word[word_of_pair], pairs)
        at = below(self.first_start, self.firsts, pair[pair_of_first], firsts)
        counts = np.zeros(len(words), np.int64)
        counts[word >= 0] = self.counts[word[word >= 0]]
        context = first_known((pair, self.pair_context), (word[word_of_pair], self.word_context), otherwise=_steps(np.float64(BASE)))
        value = first_known((at, self.value), (pair[pair_of_first], self.pair_value), (word[word_of_pair][pair_of_first], self.word_value),
                            otherwise=_steps(np.float64(BASE / self.total)))
        return counts, context, value


def _packed(*arrays: tuple[np.ndarray, int]) -> bytes:
    """The low bytes of each array's numbers, as many as given: all first bytes, then all second ones, which compresses better."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(
        values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].T.tobytes() for values, size in arrays))


def _unpacked(data: bytes, place: int, *arrays: tuple[type, int, int]) -> Iterator[np.ndarray]:
    """The arrays, given by type, bytes of a number and length, that stand in ``data`` from ``place`` on."""
    for kind, size, n in arrays:
        whole = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
        whole[:, :size] = np.frombuffer(data, np.uint8, n * size, place).reshape(size, n).T
        place += n * size
        yield whole.view(kind)[:, 0]


def _gaps(ids: np.ndarray) -> np.ndarray:
    """Differences between neighbours; their running sum, cut to the ids' bits, gives the ids again."""
    return np.diff(ids, prepend=np.uint64(0))


_ANSWER = "chunk long, part int, data binary"


def _ask(parts: int, spread: np.ndarray):
    """One row per chunk and task with the sequences that the chunk asks the task for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"]):
                table, hashes, sizes = _tokens(data.as_buffer())
                found = sequences(hashes, sizes, table["learn"].to_numpy(), parts, spread)
                rows = [(chunk, part, np.array([w.stop - w.start, p.stop - p.start, f.stop - f.start]).tobytes() + _packed(
                            (found.pairs_of_word[w], 4), (found.firsts_of_pair[p], 4), (found.learnt[f], 4),
                            (_gaps(found.words[w] >> np.uint64(16)), 6), (_gaps(found.pairs[p]), 3), (found.firsts[f], 3)))
                        for part, w, p, f in found.of_tasks()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))], ["chunk", "part", "data"])
    return run


def _answer(total: int, spread: dict[int, int]):
    """Build the trie of a task's sequences and answer every chunk, in the order of its question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, columns = [], [], [[] for _ in range(6)]
        for batch in batches:
            for chunk, part, data in zip(batch["chunk"].to_pylist(), batch["part"].to_pylist(), batch["data"]):
                words, pairs, firsts = np.frombuffer(data.as_buffer(), np.int64, 3).tolist()
                found = [*_unpacked(zstandard.decompress(data.as_buffer()[24:]), 0, (np.uint32, 4, words), (np.uint32, 4, pairs), (np.uint32, 4, firsts),
                                    (np.uint64, 6, words), (np.uint32, 3, pairs), (np.uint32, 3, firsts))]
                found[3] = np.cumsum(found[3]) & np.uint64(2**48 - 1)
                found[4] = np.cumsum(found[4], dtype=np.uint32) & np.uint32(2**24 - 1)
                for column, values in zip(columns, found):
                    column.append(values)
                keys.append((chunk, part))
                sizes.append((words, pairs, firsts))
        if not keys:
            return
        pairs_of_word, firsts_of_pair, learnt, words, pairs, thirds = map(np.concatenate, columns)
        del columns
        word_of_pair, pair_of_first = np.repeat(np.arange(len(words)), pairs_of_word), np.repeat(np.arange(len(pairs)), firsts_of_pair)
        known = learnt > 0
        of = pair_of_first[known]
        trie = Trie(words[word_of_pair[of]], pairs[of], thirds[known], learnt[known], total, spread)
        counts, contexts, values = trie.look_up(words, pairs, word_of_pair, thirds, pair_of_first)
        ends = np.cumsum(np.array(sizes), axis=0)
        for (chunk, part), (w, p, f), (nw, np_, nf) in zip(keys, ends.tolist(), sizes):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([part], pa.int32()),
                                              pa.array([_packed((counts[w - nw:w], 8), (contexts[p - np_:p], 2), (values[f - nf:f], 2))], pa.binary())], ["chunk", "part", "data"])
    return run


def _add_up(parts: int, spread: np.ndarray, total: int, learnt_tokens: int, start_context: float):
    """Scores of the texts of each chunk; its own row comes first, then the answers in the order of tasks."""
    def scores(rows: list) -> pa.RecordBatch:
        table, hashes, sizes = _tokens(rows[0])
        found = sequences(hashes, sizes, table["learn"].to_numpy(), parts, spread)
        counts, contexts, values = np.zeros(len(found.words), np.int64), np.zeros(len(found.pairs), np.uint16), np.zeros(len(found.firsts), np.uint16)
        for data, (_, w, p, f) in zip(rows[1:], found.of_tasks(), strict=True):
            lengths = [at.stop - at.start for at in (w, p, f)]
            counts[w], contexts[p], values[f] = _unpacked(zstandard.decompress(data), 0, *zip((np.int64, np.uint16, np.uint16), (8, 2, 2), lengths))
        unpacked = lambda steps: steps / STEPS + LOWEST
        count, starts = counts[found.word_at], np.cumsum(sizes) - sizes
        context = np.r_[start_context, unpacked(contexts)[found.pair_at][:-1]]
        context[starts] = start_context
        per_text = lambda x: np.add.reduceat(x, starts)
        return pa.RecordBatch.from_pydict({
            "doc_id": table["doc_id"].combine_chunks(), "learnt": table["learn"].combine_chunks(), "n_tokens": sizes, "n_known": per_text((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(sizes), learnt_tokens), "base_score": per_text(np.log10((count + 1) / total)), "score": per_text(unpacked(values)[found.at] - context)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"]):
                if chunk != now and rows:
                    yield scores(rows)
                    rows = []
                now = chunk
                rows.append(data.as_buffer())
        if rows:
            yield scores(rows)
    return run


def _count_learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, by hash, stands in texts to learn from."""
    for batch in batches:
        for data in batch["data"]:
            table, hashes, sizes = _tokens(data.as_buffer())
            words, n = np.unique(hashes[np.repeat(table["learn"].to_numpy(), sizes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text of ``docs`` by a model learnt from the rows where ``learn`` holds.

    ``docs`` needs doc_id and text; other columns only serve ``learn``, and a null
    there counts as false.  Words are runs of anything but ASCII white space, A-Z
    in lower case; each text ends with one more token, so a null or empty text has
    one.  Returns one row per input row: doc_id, learnt, n_tokens, n_known (tokens
    seen in learning), train_tokens (tokens learnt from), base_score (log10
    probability by word counts alone) and score (log10 probability by the model).

    Words are told apart by hashes of 48 bits and more, the words before them by 24
    bits among those that stand in the same place.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text"))
    chunks = materialize(texts.mapInArrow(_pack, "data binary").select(F.monotonically_increasing_id().alias("chunk"), "data"), "text-chunks")
    # At most one word for every SPREAD_TOKENS tokens can be frequent.
    counts = chunks.select("data").mapInArrow(_count_learnt, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    end = int(END.astype(np.int64))
    words, tokens, texts_learnt, frequent = counts.agg(F.count("*"), F.sum("n"), F.sum(F.when(F.col("word") == end, F.col("n"))),
                                                       F.collect_list(F.when(F.col("n") > SPREAD_TOKENS, F.struct("word", "n")))).first()
    tokens, texts_learnt = tokens or 0, texts_learnt or 0
    names = np.array([row["word"] % 2**64 for row in frequent], np.uint64)
    spread = {row["word"] % 2**64 >> 16: row["n"] for row in frequent}
    total, parts = tokens + words + 1, tokens // TASK_TOKENS + 1
    asked = chunks.mapInArrow(_ask(parts, names), _ANSWER).repartition(parts, "part")
    answers = asked.mapInArrow(_answer(total, spread), _ANSWER)
    start_context = float(np.log10(texts_learnt * (1 + SHARE) + BASE))
    met = chunks.select("chunk", F.lit(-1).alias("part"), "data").union(answers).repartition("chunk").sortWithinPartitions("chunk", "part")
    return met.select("chunk", "data").mapInArrow(_add_up(parts, names, total, tokens, start_context),
                                                  "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
