"""The text operators as jobs over the corpus tables below a root folder.

Each takes (spark, root) and reads ``documents``, ``pages``, ``benchmark`` or
``labels`` as Parquet.  Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.common import materialize, read_corpus
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.exact_dedup import exact_duplicates
from orderflow.llm.html_content import extract_main_text
from orderflow.llm.line_dedup import drop_boilerplate_lines, host_of, html_lines
from orderflow.llm.minhash import near_duplicates
from orderflow.llm.mixing import mixing_rates
from orderflow.llm.ngram_scores import score_texts
from orderflow.llm.ranked_search import rank_documents
from orderflow.llm.substring_dedup import remove_repeated_passages
from orderflow.llm.token_counts import count_tokens
from orderflow.llm.token_files import encode_corpus
from orderflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Shares of the tokens per language that the mixture aims at.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
#: Most labelled documents that a model learns from.
LABELLED_ROWS = 50_000


def tokenizer_path() -> str:
    """Path of the corpus tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(spark: SparkSession, root: str, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Documents with their labels, written once; of more than ``most`` labelled ones, those that come first by a hash of doc_id."""
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *labels.columns).limit(most)
    return materialize(read_corpus(spark, root, "documents").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id"), "labelled-texts")


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """The toxicity model of the labelled documents that aren't held out."""
    labels = read_corpus(spark, root, "labels").select("doc_id", "toxic").where(~held_out())
    return train_toxicity(labelled_texts(spark, root, labels))


def language_samples(spark: SparkSession, root: str) -> DataFrame:
    """Texts whose language is sure: labelled as good prose, with the language as domain."""
    good = read_corpus(spark, root, "labels").where("quality = 1").select("doc_id")
    return labelled_texts(spark, root, good).select("doc_id", "text", F.col("lang").alias("domain"))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of every page without those that its host repeats on more than a fifth of its pages."""
    pages = read_corpus(spark, root, "pages")
    return drop_boilerplate_lines(pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text")))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares."""
    return mixing_rates(read_corpus(spark, root, "documents"), language_samples(spark, root), LANGUAGE_TARGETS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the benchmark text."""
    return find_contamination(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    scored = score_toxicity(read_corpus(spark, root, "documents"), toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "passages")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_corpus(spark, root, "documents"), shingle_words=2, percent=80)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list where each one lies."""
    return encode_corpus(read_corpus(spark, root, "documents"), tokenizer_path(), END_ID)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_corpus(spark, root, "documents"), tokenizer_path())


def exact_duplicate_owners(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays of all that differ in white space only."""
    return exact_duplicates(read_corpus(spark, root, "documents"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read_corpus(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages that appeared earlier are removed."""
    cleaned = remove_repeated_passages(read_corpus(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that fit each benchmark text best."""
    return rank_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a model learnt from six sevenths of them."""
    held_out_here = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_corpus(spark, root, "documents"), ~held_out_here)
    return scores.select("doc_id", held_out_here.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
