"""Find and mask known customer addresses inside log messages.

An address is looked up by its text from the first to the last word.  A message
offers every run of words that has as many words as some address.  A Bloom
filter of the addresses drops nearly all of these runs in the scan; the others
meet the addresses in a join and are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.pii import REDACTED
from orderflow.functions.text import simple_lower
from orderflow.operators.id_filter import MOST_SLOTS, filter_of, maybe_in

_SPACE = " \t\n\r\x0b\x0c"
_LETTER = r"[\p{L}\p{N}]"
#: Between a letter or digit and anything else.
_EDGE = rf"(?<={_LETTER})(?!{_LETTER})|(?<!{_LETTER})(?={_LETTER})"


def known_addresses(logs: DataFrame) -> DataFrame:
    """Distinct addresses in lower case, with their part from the first to the last word, its start and number of words.

    Addresses without a letter or digit are left out.
    """
    core = F.regexp_extract("address", rf"(?s){_LETTER}(?:.*{_LETTER})?", 0)
    return (logs.select(simple_lower(F.btrim("customer_address", F.lit(_SPACE))).alias("address")).where(F.col("address").rlike(_LETTER)).distinct()
            .select("address", core.alias("core"), (F.instr(F.col("address"), core) - 1).alias("skipped"))
            .withColumn("words", F.size(F.regexp_extract_all("core", F.lit(rf"{_LETTER}+"), F.lit(0)))))


def find_addresses(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Where the distinct ``message`` texts hold an address: message, start (from 1) and length, overlaps included."""
    sizes = [row["words"] for row in addresses.select("words").distinct().collect()]  # as many as an address can have words
    runs = F.expr(f"""flatten(transform(filter(sequence(1, size(parts)), i -> parts[i - 1] rlike '^[\\\\p{{L}}\\\\p{{N}}]'),
        i -> transform(filter(array({", ".join(map(str, sizes)) or "0"}), n -> i + 2 * n - 2 <= size(parts)),
                       n -> named_struct('part', i, 'core', array_join(slice(parts, i, 2 * n - 1), '')))))""")
    lower = messages.select("message").where("message is not null").distinct().withColumn("lower", simple_lower(F.col("message")))
    offered = lower.withColumn("parts", F.split("lower", _EDGE)).select("message", "lower", "parts", F.explode(runs).alias("run")).select("message", "lower", "parts", "run.*")
    likely = maybe_in(offered, "core", filter_of(addresses, "core", MOST_SLOTS), MOST_SLOTS)
    placed = likely.select("message", "lower", "core", F.expr("length(array_join(slice(parts, 1, part - 1), '')) + 1").alias("at"))
    found = placed.join(addresses, "core").withColumn("start", F.col("at") - F.col("skipped")).withColumn("length", F.length("address"))
    around = F.expr("concat(if(start > 1, substring(lower, start - 1, 1), ''), ' ', substring(lower, start + length, 1))")
    return found.where((F.col("start") > 0) & (F.expr("substring(lower, start, length)") == F.col("address")) & ~around.rlike(_LETTER)).select("message", "start", "length")


def mask_addresses(logs: DataFrame, addresses: DataFrame) -> DataFrame:
    """``logs`` with every known address in ``message`` replaced: from left to right, the longest one that starts at a place."""
    spans = find_addresses(logs, addresses).groupBy("message").agg(F.sort_array(F.collect_set(F.struct("start", (-F.col("length")).alias("less")))).alias("spans"))
    masked = F.expr(f"""aggregate(spans, named_struct('done', '', 'next', 1),
        (now, span) -> if(span.start < now.next, now, named_struct(
            'done', concat(now.done, substring(message, now.next, span.start - now.next), '{REDACTED}'), 'next', span.start - span.less)),
        now -> concat(now.done, substring(message, now.next)))""")
    return logs.join(spans.select("message", masked.alias("_masked")), "message", "left").withColumn("message", F.coalesce("_masked", "message")).select(logs.columns)
