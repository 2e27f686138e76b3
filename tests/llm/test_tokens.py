"""Token ids, files and counts against the tokenizers' own libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderflow.llm.token_counts import count_tokens, open_cache
from orderflow.llm.token_files import describe_token_files, encode_corpus, open_token_files, read_documents, read_folder
from orderflow.llm.tokenizing import TextEncoder

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
PARTS = ["word", "Étude", "naïve", " ", "  ", "\n", "\r\n", "\t", ",", ".", "...", ",.", "_", "'s", "don't", "42", "3.14", "1,000", "\0", " ", " ", "日本語",
         "é", "😀", "-", "--", "(", ")", "!", "<|endoftext|>", "<s>", "</s>", "<pad>", "ſ", "²", "ª", "​"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path(name)).encode
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of every kind of character that a tokenizer may treat apart."""
    rng = random.Random(1)
    return ["", " ", "\n\n", "a", *("".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14))) for _ in range(6000)), "long text, " * 20_000]


@pytest.mark.parametrize("name", NAMES)
def test_ids_are_the_librarys(name, texts):
    encode, own = TextEncoder(path(name)), library(name)
    for text in texts:
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == own(text), repr(text[:80])


def test_files_hold_every_document_once_and_in_order(spark, texts, tmp_path):
    rng, own = random.Random(2), library(NAMES[0])
    rows = [(doc_id, text) for doc_id, text in zip(rng.sample(range(10**6), 300), [None, *texts[-299:]])]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, start int")
    folder = (tmp_path / "tokens").as_uri()
    described = encode_corpus(docs, path(NAMES[0]), end_id=2, length=64, folder=folder).collect()
    got = sorted(tuple(r)[:4] for r in described)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*own(text or ""), 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want

    (tmp_path / "tokens" / "left-by-a-lost-task.arrows").write_bytes(b"half a file")  # made up: the manifest doesn't name it
    assert [(doc_id, ids.tolist()) for doc_id, ids in read_folder(folder)] == [(doc_id, [*own(text or ""), 2]) for doc_id, text in sorted(rows, key=lambda row: row[0])]
    assert sorted(map(tuple, describe_token_files(open_token_files(spark, folder), folder).collect())) == sorted(map(tuple, described))

    (tmp_path / "tokens" / "left-by-a-lost-task.arrows").unlink()
    file = max((tmp_path / "tokens").glob("*.arrows"), key=lambda f: f.stat().st_size)
    with pa.memory_map(str(file)) as source:
        first = next(iter(pa.ipc.open_stream(source)))
        assert first.schema.field("tokens").type.list_size == first.schema.field("mask").type.list_size == 64
    with pa.memory_map(str(file)) as source:
        for doc_id, ids in read_documents(source):
            assert ids.tolist() == [*own(dict(rows)[doc_id] or ""), 2]


def test_empty_table_and_rows_that_repeat(spark):
    docs = spark.createDataFrame([(3, "b"), (3, "a"), (None, "c"), (3, "a")], "doc_id long, text string")
    assert [r["n_tokens"] for r in encode_corpus(docs, path(NAMES[0])).collect()] == [2] * 4
    assert encode_corpus(docs.limit(0), path(NAMES[0])).collect() == []
    assert count_tokens(docs.limit(0), path(NAMES[0])).collect() == []


@pytest.mark.parametrize("name", NAMES)
def test_counts_are_the_librarys(spark, name, texts):
    own = library(name)
    rows = list(enumerate([None, *texts[-200:], "twice", "twice"])) + [(1, "another text of document 1"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, digest string")
    want = [(doc_id, len((text or "").encode()), n := len(own(text or "")), n > 1024) for doc_id, text in rows]
    assert sorted(map(tuple, count_tokens(docs, path(name)).collect()), key=str) == sorted(want, key=str)


def test_cached_counts_are_not_computed_again(spark, tmp_path):
    cache = str(tmp_path / "cache")
    first = spark.createDataFrame([(1, "one text"), (2, "another"), (3, "one text")], "doc_id long, text string")
    count_tokens(first, path(NAMES[0]), cache=cache).collect()
    assert open_cache(spark, cache).count() == 2
    more = first.union(spark.createDataFrame([(4, "new")], first.schema))
    assert count_tokens(more, path(NAMES[0]), cache=cache).count() == 4
    assert open_cache(spark, cache).count() == 3
    count_tokens(more, path(NAMES[1]), cache=cache).collect()
    assert open_cache(spark, cache).count() == 6
