"""Order-event operators: deduplication, insert-if-absent, surrogate ids, outcomes.

The event table itself is the dedup state: a message id is stored once and
for ever, so new rows are found with a left anti join against the stored
ids instead of an ever-growing streaming state store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.temporal import ntz
from orderflow.operators.merge import with_defaults

EVENT_FIELDS = ["message_id", "order_id", "event_type", "occurred_at", "raw_message"]
LINE_KEY = ["source_file", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Rows equal in that key are whole copies (a file delivered twice), so a
    plain ``distinct`` removes them; it runs as a hash aggregate with
    map-side combine, unlike keyed ``dropDuplicates`` over string columns.
    """
    return lines.distinct()


def first_per_key(events: DataFrame, keys: list[str], order_by: list[str],
                  carry: list[str]) -> DataFrame:
    """One row per key: the least ``order_by`` tuple wins; ``carry`` columns come with it.

    ``min`` over a struct is a partial + final aggregate, so a key with many
    copies is combined map-side before the shuffle.  The carried columns must
    be functions of the ordering columns (here they are parsed from the raw
    text), which makes the winner unique.
    """
    best = F.min(F.struct(*order_by, *carry)).alias("_w")
    return events.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order_by + carry])


def dedup_messages(valid: DataFrame) -> DataFrame:
    """One event per exact message id; least (occurred_at, raw_message) wins."""
    return first_per_key(valid, ["message_id"], ["occurred_at", "raw_message"],
                         ["order_id", "event_type"]).select(*EVENT_FIELDS)


def dedup_by_content(valid: DataFrame) -> DataFrame:
    """One row per (order_id, event_type, occurred_at): least id and number of ids."""
    return (valid.groupBy("order_id", "event_type", "occurred_at")
                 .agg(F.min("message_id").alias("message_id"),
                      F.count_distinct("message_id").alias("copies")))


# Largest candidate set, in rows, whose keys are broadcast to the stored
# table's scan tasks instead of shuffling the stored table.
BROADCAST_ROWS = 1_000_000


def insert_if_absent(candidates: DataFrame, stored: DataFrame, keys: list[str] | None = None,
                     candidate_rows: int | None = None, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Candidate rows whose key the stored table does not hold (exact match).

    With a counted, small candidate set, the stored keys are filtered by a
    broadcast semi join in their own scan tasks (the stored table is never
    shuffled) and only the matches meet the candidates.  Otherwise a
    shuffled left anti join is used.
    """
    keys = keys or ["message_id"]
    if candidate_rows is not None and candidate_rows <= broadcast_rows:
        held = stored.select(*keys).join(F.broadcast(candidates.select(*keys)), keys, "left_semi")
        return candidates.join(F.broadcast(held), keys, "left_anti")
    return candidates.join(stored.select(*keys), keys, "left_anti")


def new_or_better(candidates: DataFrame, fixed: DataFrame, appended: DataFrame,
                  candidate_rows: int | None = None, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Candidates whose id ``fixed`` lacks and that beat any ``appended`` copy.

    ``fixed`` rows always win; the best ``appended`` copy of an id (least
    (occurred_at, raw_message)) loses to a candidate with a smaller pair.
    Both lookups are keyed joins on message_id; the ids of a counted, small
    candidate set are broadcast to both scans, message texts never are.
    """
    prior = appended.select("message_id", F.struct("occurred_at", "raw_message").alias("_prior"))
    small = candidate_rows is not None and candidate_rows <= broadcast_rows
    if small:
        prior = prior.join(F.broadcast(candidates.select("message_id")), "message_id", "left_semi")
    # An id may have been appended more than once (each copy better than the
    # one before); a candidate must beat the best of them, met once.
    prior = prior.groupBy("message_id").agg(F.min("_prior").alias("_prior"))
    fresh = insert_if_absent(candidates, fixed, candidate_rows=candidate_rows, broadcast_rows=broadcast_rows)
    better = F.col("_prior").isNull() | (F.struct("occurred_at", "raw_message") < F.col("_prior"))
    return fresh.join(prior, "message_id", "left").where(better).drop("_prior")


def assign_ids(df: DataFrame, key: str, start: int, id_col: str = "event_id",
               buckets: int | None = None) -> DataFrame:
    """Dense, reproducible surrogate ids ``start + 1 ...`` without a global sort.

    Rows are spread over ``buckets`` by a hash of ``key`` (by default twice the
    session's shuffle partitions, at least 64, so the numbering runs in as many
    tasks as any other shuffle); each bucket numbers its rows by ``key``, and
    bucket offsets come from a cumulative sum over the per-bucket counts (one
    row per bucket, broadcast).  The ids depend only on the key set and the
    bucket count, so a recomputed task reproduces them.  ``key`` must be unique.
    """
    if buckets is None:
        buckets = max(64, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_off"))
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    numbered = with_b.withColumn("_rn", rn)
    return (numbered.join(F.broadcast(offsets), "_bucket")
                    .withColumn(id_col, F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn"))
                    .drop("_bucket", "_rn", "_off"))


def next_id_start(stored: DataFrame, id_col: str = "event_id") -> int:
    """Largest stored id (0 when empty): one global max, a single small row."""
    return stored.agg(F.max(id_col)).first()[0] or 0


def new_event_rows(new: DataFrame, start: int, received_at: datetime) -> DataFrame:
    """New events in the event table's column order, with ids; received_at is the batch stamp unless they have their own."""
    return with_defaults(assign_ids(new, "message_id", start), {"received_at": ntz(received_at)}).select("event_id", *EVENT_FIELDS, "received_at")


def ingest_outcomes(parsed_lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Counts of distinct lines that would be stored, skipped as duplicate, or rejected.

    ``parsed_lines`` is one row per distinct line with ``reason`` set.  Every
    new message id stores exactly one line; all other valid lines are
    duplicates.  One pass over the lines: an aggregate per message id (the
    rejected lines fall in the NULL group), a join with the stored ids, and
    a final one-row aggregate.
    """
    ok = F.col("reason").isNull()
    per_id = parsed_lines.groupBy(F.when(ok, F.col("message_id")).alias("message_id")).agg(
        F.count(F.when(ok, 1)).alias("_valid"), F.count(F.when(~ok, 1)).alias("_rejected"))
    held = stored.select("message_id").distinct().withColumn("_held", F.lit(True))
    marked = per_id.join(held, "message_id", "left")
    totals = marked.agg(
        F.sum("_valid").alias("v"), F.sum("_rejected").alias("r"),
        F.count(F.when((F.col("_valid") > 0) & F.col("_held").isNull(), 1)).alias("s"))
    return totals.select(F.expr(
        "stack(3, 'stored', s, 'duplicate', v - s, 'rejected', r) AS (outcome, messages)"))
