"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before kept, written as Parquet in
between, so a failed run can go on from the last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm import jobs
from orderflow.llm.common import materialize, read_corpus
from orderflow.llm.decontamination import drop_contaminated
from orderflow.llm.minhash import keep_first_of_near_duplicates
from orderflow.llm.mixing import mix
from orderflow.llm.token_files import encode_corpus
from orderflow.llm.toxicity import drop_toxic


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_first_of_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rare languages until the languages' shares are met; none is dropped for it."""
    return mix(docs, jobs.language_samples(spark, sf_dir), jobs.LANGUAGE_TARGETS, least=1.0)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return encode_corpus(docs, jobs.tokenizer_path(), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents below ``sf_dir``; returns the last one's result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
