"""Token counts with a cache, so that no text is encoded twice by the same tokenizer.

The cache is a Parquet table keyed by the digests of the text and of the
tokenizer file.  A run encodes one document of each text that the cache lacks
and appends the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize
from orderflow.llm.tokenizing import encoder
from orderflow.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: another version of the file never meets this one's counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def open_cache(spark, path: str) -> DataFrame:
    """The cached counts below ``path``; none where nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        width = int(encode.dtype[-1])
        for batch in batches:
            counts = [len(encode.encode(text.as_py())) // width for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())})
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, cache: str | None = None) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` needs doc_id and text; a null text counts as empty, and other
    columns are ignored.  ``cache`` is the folder of the stored counts, by
    default a new one; runs that share a folder must not overlap in time.
    The key is the text itself, null made empty: any stronger normal form
    could change the count.  Returns one row per input row: doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).
    """
    spark = docs.sparkSession
    cache, version = cache or new_work_dir(spark, "token-counts"), tokenizer_version(tokenizer)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    facts = materialize(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")

    stored = open_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    # One document stands for all of equal text: its id finds the text again without grouping whole texts.
    missing = facts.groupBy("digest").agg(F.min("doc_id").alias("holder")).join(stored, "digest", "left_anti").withColumnRenamed("digest", "wanted")
    texts = keyed.join(missing, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("digest") == F.col("wanted")), "left_semi")
    counted = texts.select("digest", "text").mapInArrow(_count(tokenizer), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    # Written before the join, so that Spark can split the rows of a text with very many copies over tasks.
    counts = materialize(open_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "text-counts")
    return facts.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
