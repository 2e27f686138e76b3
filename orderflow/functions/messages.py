"""Strict validation and typed extraction of JSON order-event messages.

Everything is a column expression over the raw line, evaluated in the JVM:
``try_parse_json`` gives a VARIANT (it rejects single quotes, repeated
member names, NaN and bare control characters), and two
``json_array_length`` probes reject trailing text, which the variant
parser would otherwise ignore.  Required members are looked up by their
exact, case-sensitive names and their JSON types checked with
``schema_of_variant`` before any value is read, so ``"102"`` or ``1.5``
never become an order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.temporal import parse_utc, round_to_second

MAX_TEXT = 50

# Rejection reasons, in the order they are tested (the first that applies wins).
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_TIMESTAMP = "bad_timestamp"
TOO_LONG = "too_long"
REASONS = (MALFORMED_JSON, MISSING_FIELD, WRONG_TYPE, BAD_TIMESTAMP, TOO_LONG)

# Required members: JSON name, output column, required VARIANT type.
REQUIRED = (
    ("messageId", "message_id", "STRING"),
    ("orderId", "order_id", "BIGINT"),
    ("eventType", "event_type", "STRING"),
    ("occurredAt", "_occurred_text", "STRING"),
)


def strip_outer_space(c: Column) -> Column:
    """Remove outer ASCII white space (spaces, tabs, CR, LF, VT, FF)."""
    return F.btrim(c, F.lit(" \t\n\r\x0b\x0c"))


def _single_value(text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing after it.

    ``[text]`` must hold one element and ``[text,0]`` two: any trailing
    text either breaks the array, adds elements, or closes it early.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def is_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, by the strict rules for messages."""
    return F.try_parse_json(text).isNotNull() & text.startswith("{") & _single_value(text)


def with_parsed_message(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``raw_message``, typed fields and ``reason`` (NULL when the line is valid).

    Added columns: raw_message (line without outer white space), message_id,
    order_id, event_type, occurred_at (UTC, rounded to the whole second) and
    reason.  Typed fields are NULL on invalid lines.
    """
    raw = strip_outer_space(F.col(line_col))
    step = df.withColumn("raw_message", raw)
    step = step.withColumn("_v", F.try_parse_json("raw_message"))
    step = step.withColumn("_obj", F.col("_v").isNotNull() & F.col("raw_message").startswith("{")
                           & _single_value(F.col("raw_message")))
    for name, _, _ in REQUIRED:
        step = step.withColumn(f"_f_{name}", F.try_variant_get("_v", f"$.{name}", "variant"))
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, _, vtype in REQUIRED:
        f = F.col(f"_f_{name}")
        missing = missing | f.isNull() | F.is_variant_null(f)
        wrong = wrong | (F.schema_of_variant(f) != F.lit(vtype))
    step = step.withColumns({
        "message_id": F.try_variant_get("_f_messageId", "$", "string"),
        "order_id": F.try_variant_get("_f_orderId", "$", "bigint"),
        "event_type": F.try_variant_get("_f_eventType", "$", "string"),
        "_occurred_text": F.try_variant_get("_f_occurredAt", "$", "string"),
        "_missing": missing,
        "_wrong": wrong,
    })
    step = step.withColumn("_ts", parse_utc(F.col("_occurred_text")))
    too_long = (F.length("message_id") > MAX_TEXT) | (F.length("event_type") > MAX_TEXT)
    reason = (F.when(~F.col("_obj"), F.lit(MALFORMED_JSON))
               .when(F.col("_missing"), F.lit(MISSING_FIELD))
               .when(F.col("_wrong"), F.lit(WRONG_TYPE))
               .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
               .when(too_long, F.lit(TOO_LONG)))
    valid = reason.isNull()
    outcome = F.struct(
        reason.alias("reason"),
        F.when(valid, F.col("message_id")).alias("message_id"),
        F.when(valid, F.col("order_id")).alias("order_id"),
        F.when(valid, F.col("event_type")).alias("event_type"),
        F.when(valid, round_to_second(F.col("_ts"))).alias("occurred_at"))
    # The outcome leaves through a one-row generator: Catalyst does not push
    # filters on generated columns below the generator, so a later filter on
    # ``reason`` runs after the single parse instead of being rewritten into
    # one re-parse per referenced field.
    kept = [c for c in step.columns if not c.startswith("_") and c not in
            ("message_id", "order_id", "event_type")]
    return step.select(*kept, F.inline(F.array(outcome)))


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def repair_closing_brace(c: Column) -> Column:
    """Append one ``}`` to a trimmed line that starts with ``{`` but does not end with ``}``."""
    t = strip_outer_space(c)
    return F.when(t.startswith("{") & ~t.endswith("}"), F.concat(t, F.lit("}"))).otherwise(c)
