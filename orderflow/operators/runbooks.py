"""Runbook lookups: keyword search, current revisions and citable passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import simple_lower


def search(docs: DataFrame, keyword: str, text_col: str = "body") -> DataFrame:
    """Documents whose lower-cased text contains the lower-cased keyword.

    Literal match, no accent folding or normalisation; ``position`` is the
    1-based code-point index of the first occurrence.
    """
    pos = F.call_function("instr", simple_lower(F.col(text_col)), simple_lower(F.lit(keyword)))
    return docs.select("doc_id", "title", pos.alias("position")).where(F.col("position") > 0)


def latest_revisions(docs: DataFrame) -> DataFrame:
    """One row per exact title: greatest updated_at, ties by greatest doc_id.

    A ``max_by`` aggregate keyed on title (partial + final), so many copies
    of one title are combined map-side.
    """
    cols = docs.columns
    best = F.max_by(F.struct(*cols), F.struct("updated_at", "doc_id")).alias("_d")
    return docs.groupBy("title").agg(best).select(*[F.col(f"_d.{c}").alias(c) for c in cols])


def passages(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """Non-blank lines of each body with their 1-based line numbers, trimmed.

    Lines split at LF with a preceding CR dropped; numbering counts blank
    lines.  ``posexplode`` runs per row inside its task (no shuffle).
    """
    lines = F.split(F.col(text_col), "\r?\n", -1)
    exploded = docs.select("doc_id", F.posexplode(lines).alias("_pos", "_line"))
    text = F.btrim(F.col("_line"), F.lit(" \t\n\r\x0b\x0c"))
    return (exploded.select("doc_id", (F.col("_pos") + 1).cast("int").alias("line_no"), text.alias("text"))
                    .where(F.length("text") > 0))
