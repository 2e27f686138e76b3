"""Helpers shared by the text operators."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession

from orderflow.session import new_work_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` below ``root``; its columns are those of the files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: if an executor is lost later, nothing before this
    point has to run again, and code that isn't repeatable runs only once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered for as long as they fit into ``limit`` entries."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value
