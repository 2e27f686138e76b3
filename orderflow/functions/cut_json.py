"""Repair of JSON objects whose text was cut off anywhere, as column expressions.

The text is split into tokens, and a fold over them keeps the brackets still
open, what may come next, and the last place where closing the open brackets
gives an object.  Whether a text was cut at all is left to the JSON parser: it
must accept the text once the open token, member and brackets are completed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.messages import is_object, strip_outer_space

#: Strings (the last one maybe open), brackets and separators, white space, and anything else as numbers and names.
_TOKENS = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?$)|[{}\[\],:]|[ \t\r\n]++|[^ \t\r\n{}\[\],:"]++'
#: What may come next: a key or the end ('K'), a key ('k'), a colon ('c'), a value or the end ('V'), a value ('v'), a comma or the end ('e').
_FOLD = r"""aggregate(tokens, named_struct('at', 0, 'open', '', 'next', 'v', 'good', 0, 'good_open', ''), (s, t) -> transform(array(named_struct(
    'at', s.at + length(t),
    'open', case when t = '{' then concat('}', s.open) when t = '[' then concat(']', s.open) when t in ('}', ']') then substring(s.open, 2) else s.open end,
    'next', case when t rlike '^[ \\t\\r\\n]' then s.next when t = '{' then 'K' when t = '[' then 'V' when t in ('}', ']') then 'e'
                 when t = ',' then if(startswith(s.open, '}'), 'k', 'v') when t = ':' then 'v' when t like '"%' and lower(s.next) = 'k' then 'c' else 'e' end,
    'whole', s.at + length(t) < length(_text) or t in ('{', '[', '}', ']', 'true', 'false', 'null') or (t like '"%' and not is_open))),
    n -> named_struct('at', n.at, 'open', n.open, 'next', n.next, 'good', if(n.whole and n.next in ('K', 'V', 'e'), n.at, s.good),
                      'good_open', if(n.whole and n.next in ('K', 'V', 'e'), n.open, s.good_open)))[0])"""
#: A name that no message has, so that a completed key repeats no other.
_NEW = r'\u0001new"'
#: What a string lacks that ends within an escape: after a backslash, or after some digits of a character code.
_BACKSLASH = r'(?s)^"[^"\\]*+(?:\\.[^"\\]*+)*+\\$'
_CODE = r'(?s)^"(?:[^"\\]|\\[^u]|\\u[0-9a-fA-F]{4})*+\\u([0-9a-fA-F]{0,3})$'


def _ending() -> Column:
    """The shortest text that completes the open token, member and brackets."""
    last, after = F.col("last"), F.col("state.next")
    string = F.concat(F.when(last.rlike(_BACKSLASH), F.lit("\\")).when(last.rlike(_CODE), F.substring(F.lit("0000"), F.length(F.regexp_extract(last, _CODE, 1)) + 1, F.lit(4)))
                      .otherwise(""), F.lit(_NEW))
    token = F.when(F.col("is_open"), string)
    for word in ("true", "false", "null"):
        token = token.when((last != "") & F.startswith(F.lit(word), last), F.substring(F.lit(word), F.length(last) + 1, F.lit(5)))
    token = token.when(last.rlike(r"^-?[0-9.eE+-]*[-.eE+]$"), F.lit("0")).otherwise("")
    member = F.when(after == "c", F.lit(":0")).when(after == "v", F.lit("0")).when(after == "k", F.lit(f'"{_NEW}:0')).otherwise("")
    return F.concat(token, member, F.col("state.open"))


def with_cut_repaired(df: DataFrame, line_col: str, into: str) -> DataFrame:
    """Add column ``into``: the line without outer white space and, if it was cut, closed at the last place that leaves an object.

    A number at the very end goes, as digits may be missing.  Lines that no
    further text would turn into one JSON object stay as they are.
    """
    steps = df.withColumn("_text", strip_outer_space(F.col(line_col)))
    steps = steps.withColumn("tokens", F.regexp_extract_all("_text", F.lit(_TOKENS), F.lit(0))).withColumn("last", F.coalesce(F.try_element_at("tokens", F.lit(-1)), F.lit("")))
    steps = steps.withColumn("is_open", F.col("last").startswith('"') & ~F.col("last").rlike(r'(?s)^"[^"\\]*+(?:\\.[^"\\]*+)*+"$'))
    steps = steps.withColumn("state", F.expr(_FOLD)).withColumn("_whole", F.concat("_text", _ending()))
    cut = F.col("_text").startswith("{") & ~is_object(F.col("_text")) & is_object(F.col("_whole"))
    return steps.withColumn(into, F.when(cut, F.expr("concat(substring(_text, 1, state.good), state.good_open)")).otherwise(F.col("_text"))).select(*df.columns, into)
