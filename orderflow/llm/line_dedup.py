"""Boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

#: HTML elements that start or end a line of text.
_BLOCKS = "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line per block element, markup removed."""
    bare = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    lines = F.regexp_replace(F.regexp_replace(bare, r"\s+", " "), rf"(?i)</?(?:{_BLOCKS})\b[^>]*>", "\n")
    return F.regexp_replace(lines, r"</?[A-Za-z][^>]*>", "")


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user and port; null for what isn't a URL."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def drop_boilerplate_lines(pages: DataFrame, key: str = "page_id", max_share: float = 0.2, min_pages: int = 5) -> DataFrame:
    """Drop the lines that more than ``max_share`` of a host's pages contain.

    ``pages`` needs ``key``, host and text; other columns are ignored.  Lines
    are compared without outer white space, and a page counts once however
    often it repeats a line.  A host's pages with the same set of lines count as
    one, so that copies of an article keep their text, and a line on only two pages
    stays.  On hosts of fewer than ``min_pages`` pages counted so, and on pages
    without a host, no line is dropped.  Returns one row per input row:
    ``key``, host, text (the kept lines that aren't blank), n_lines and
    n_dropped; a null text has no lines.

    A host has fewer boilerplate lines than its mean page has lines, divided by
    ``max_share``, so they fit into one array per host.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), r"\R"), lambda line: F.trim(line)), lambda line: line != "")
    split = pages.select(key, "host", lines.alias("lines"))
    hashes = F.array_sort(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))))
    distinct = materialize(split.where("host is not null").select("host", hashes.alias("hashes")).distinct(), "line-sets")
    totals = distinct.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    counts = distinct.select("host", F.explode("hashes").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where("n > 2")
    common = (counts.join(totals, "host").where(F.col("n") > max_share * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    return (split.join(common, "host", "left").withColumn("kept", kept)
            .select(key, "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped")))
