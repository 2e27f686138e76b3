"""Batch ingestion of order-event lines into the event table.

One batch: parse and validate every distinct line, set invalid lines aside
as dead letters with their reason, keep one message per id (a stored event
always wins, otherwise the least occurred_at then raw text), number the new
events after the table's largest id, and append them.  Both writes are
idempotent per batch label, so a rerun or replay adds nothing.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderflow.functions.cut_json import with_cut_repaired
from orderflow.functions.messages import rejected_messages, repair_closing_brace, valid_messages, with_parsed_message
from orderflow.functions.temporal import utc_now
from orderflow.operators import events as ev
from orderflow.operators.id_filter import MOST_SLOTS, with_maybe_in
from orderflow.operators.backlog import backlog_alarms, daily_failures
from orderflow.session import new_work_dir, scratch_dir, side_jobs, written
from orderflow.sources.event_store import EventStore
from orderflow.sources.messages import read_message_files

# Error numbers a database reports for conditions worth retrying
# (timeouts, lost connections, deadlock victim, throttling).
TRANSIENT_ERROR_CODES = (-2, 53, 1205, 40197, 49918, 49919, 49920)
RETRY_DELAYS = (0.2, 0.4, 0.8)


class TransientWriteError(RuntimeError):
    """A write failure that may succeed when retried; ``code`` is the error number."""

    def __init__(self, code: int, message: str = ""):
        super().__init__(message or f"transient write error {code}")
        self.code = code


def error_codes(exc: BaseException) -> set[int]:
    """Error numbers of an exception, and of the database errors among its Java causes."""
    codes = {getattr(exc, "code", None)}
    cause = getattr(exc, "java_exception", None) or getattr(exc, "_origin", None)
    while cause is not None:
        try:
            codes.add(cause.getErrorCode())
        except Exception:  # only database errors have a number
            pass
        cause = cause.getCause()
    return {code for code in codes if isinstance(code, int)}


def is_transient(exc: BaseException) -> bool:
    """Whether any of the error's numbers is one that a retry may mend."""
    return bool(error_codes(exc) & set(TRANSIENT_ERROR_CODES))


def with_retries(action: Callable[[], None], delays=RETRY_DELAYS,
                 transient: Callable[[BaseException], bool] = is_transient,
                 sleep: Callable[[float], None] = time.sleep) -> int:
    """Run ``action``; retry transient failures after each delay, then re-raise.

    Returns the number of retries used.  Non-transient errors are raised at once.
    """
    for attempt in range(len(delays) + 1):
        try:
            action()
            return attempt
        except Exception as exc:
            if attempt == len(delays) or not transient(exc):
                raise
            sleep(delays[attempt])
    return len(delays)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with typed fields and rejection reason."""
    return with_parsed_message(ev.distinct_lines(lines))


def feed_rejects(parsed: DataFrame) -> DataFrame:
    """Dead-letter rows of parsed feed lines: the line exactly as read and the reason."""
    return rejected_messages(parsed).select("source_file", "line_no", F.col("line").alias("raw_message"), "reason")


def ingest_batch(lines: DataFrame, store: EventStore, label: str, received_at: datetime,
                 write_events: Callable[[DataFrame, str], None] | None = None,
                 retry_delays=RETRY_DELAYS, transient: Callable[[BaseException], bool] = is_transient,
                 run_prefix: str | None = None, repeated_lines: bool = True) -> dict:
    """Ingest one batch of feed lines; returns bounded counts for monitoring.

    ``write_events(rows, label)`` must write ``rows`` (its row count is
    observed during that write).  The parsed batch is written once, so validation runs once and the
    counts, the dead letters and the new events all read the same rows.
    Each write attempt looks ids up again without the batch's own rows, so a
    retried write never stores a message twice.  An id that is stored already is never stored again.
    Only the micro-batches of one stream, whose labels start with ``run_prefix``,
    may replace each other's copies by better ones: where the stream cuts its
    batches then makes no difference.
    ``repeated_lines=False`` tells that no line occurs twice, which saves a shuffle.
    """
    def known_ids() -> tuple[DataFrame, int]:
        known = store.known_ids(exclude=label)
        return known, ev.next_id_start(known, "last_id")

    with scratch_dir(lines.sparkSession, "ingest") as scratch, side_jobs(lines.sparkSession) as beside:
        looked_up = beside(known_ids)
        parsed = parse_lines(lines) if repeated_lines else with_parsed_message(lines)
        read, matched = Observation(), Observation()
        # The line as read only matters for dead letters; valid messages have their text in raw_message.
        parsed = written(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
                         .observe(read, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected")), f"{scratch}/parsed")

        def write_dead_letters() -> None:
            prior = store.dead_letters(exclude=label).select("source_file", "line_no")
            store.write_dead_letters(feed_rejects(parsed).join(prior, ["source_file", "line_no"], "left_anti"), label)

        dead_letters = beside(write_dead_letters)
        known, start = looked_up.result()
        # One row per message id of the batch.  Most new ids are surely not stored; only the others are looked up in the event table.
        candidates = with_maybe_in(ev.dedup_messages(valid_messages(parsed)), "message_id", known, MOST_SLOTS, "suspect")
        candidates = written(candidates.observe(matched, F.count_if("suspect").alias("suspects")), f"{scratch}/candidates")
        n_suspects = matched.get["suspects"]
        unknown, suspects = (candidates.where(F.col("suspect") == suspect).drop("suspect") for suspect in (False, True))
        writer = write_events or store.write_events
        result, attempts = {}, itertools.count(1)

        def attempt() -> None:
            new = unknown
            if n_suspects:
                own, earlier = store.appended_events(exclude=label, run_prefix=run_prefix), store.events_before(run_prefix, exclude=label)
                # Written, as numbering reads the rows twice and the stored events are only to be read once.
                kept = written(ev.new_or_better(suspects, earlier, own, n_suspects), f"{scratch}/kept-{next(attempts)}")
                new = unknown.unionByName(kept)
            observed = Observation()
            rows = ev.new_event_rows(new, start, received_at).observe(observed, F.count(F.lit(1)).alias("n"))
            writer(rows, label)
            result["stored"] = observed.get["n"]

        result["retries"] = with_retries(attempt, retry_delays, transient)
        dead_letters.result()
        if run_prefix is None:
            store.mark_sole_copies(label)
        result["rejected"] = read.get["rejected"]
        result["duplicate"] = read.get["lines"] - result["rejected"] - result["stored"]
        return result


def repaired_backlog(failed: DataFrame) -> DataFrame:
    """Backlog lines with a lost closing brace restored, parsed and validated."""
    return with_parsed_message(failed.withColumn("_repaired", repair_closing_brace(F.col("line"))),
                               line_col="_repaired")


def reprocess_backlog(failed: DataFrame, store: EventStore, label: str, received_at: datetime) -> dict:
    """Store backlog messages whose ids the event table lacks; dead-letter the rest."""
    with scratch_dir(failed.sparkSession, "backlog") as scratch:
        parsed = written(repaired_backlog(failed), f"{scratch}/parsed")
        prior = store.backlog_rejects(exclude=label).select("failed_id")
        rejects = (rejected_messages(parsed)
                   .select("failed_id", F.col("line").alias("raw_message"), "reason")
                   .join(prior, "failed_id", "left_anti"))
        store.write_backlog_rejects(rejects, label)
        stored = store.events(exclude=label)
        candidates = written(ev.dedup_messages(valid_messages(parsed)), f"{scratch}/candidates")
        new = ev.insert_if_absent(candidates, stored, candidate_rows=candidates.count())
        store.write_events(ev.new_event_rows(new, ev.next_id_start(stored), received_at), label)
        store.mark_sole_copies(label)
    return {"stored": store.spark.read.parquet(f"{store.root}/events/batch={label}").count()}


def recover_cut_messages(failed: DataFrame, store: EventStore, label: str, received_at: datetime) -> DataFrame:
    """Repair lines (failed_id, line) that were cut off anywhere, and store the messages that the event table lacks.

    Returns one row per line: failed_id, repaired, and either the message's fields or the reason why it can't be saved.
    """
    spark = failed.sparkSession
    parsed = written(with_parsed_message(with_cut_repaired(failed, "line", "repaired"), "repaired"), new_work_dir(spark, "recovered"))
    candidates = ev.dedup_messages(valid_messages(parsed))
    stored = store.events(exclude=label)
    store.write_events(ev.new_event_rows(ev.insert_if_absent(candidates, stored), ev.next_id_start(stored), received_at), label)
    return parsed.select("failed_id", "repaired", "message_id", "order_id", "event_type", "occurred_at", "reason")


def guard_backlog(failed: DataFrame, store: EventStore, label: str, received_at: datetime) -> DataFrame:
    """Judge the backlog day by day (see ``backlog_alarms``) and reprocess what waits at every alarm.

    All alarms are handled in one pass: a line belongs to the first alarm on or
    after its day, and a message id to the first alarm that has it.  Returns the
    days with ``stored``, the number of messages that each alarm added.
    """
    spark = failed.sparkSession
    days = written(backlog_alarms(daily_failures(failed)), new_work_dir(spark, "backlog-days"))
    taken = days.where("reprocessed_on is not null").select(F.col("day").alias("_day"), F.col("reprocessed_on").alias("alarm_day"))
    with scratch_dir(spark, "backlog") as scratch:
        parsed = written(repaired_backlog(failed.join(taken, F.to_date("failed_at") == F.col("_day"))), f"{scratch}/parsed")
        prior = store.backlog_rejects(exclude=label).select("failed_id")
        store.write_backlog_rejects(rejected_messages(parsed).select("failed_id", F.col("line").alias("raw_message"), "reason").join(prior, "failed_id", "left_anti"), label)
        stored = store.events(exclude=label)
        first = ev.first_per_key(valid_messages(parsed), ["message_id"], ["alarm_day", "occurred_at", "raw_message"], ["order_id", "event_type"])
        new = written(ev.insert_if_absent(first, stored), new_work_dir(spark, "backlog-stored"))
        store.write_events(ev.new_event_rows(new, ev.next_id_start(stored), received_at), label)
    added = new.groupBy(F.col("alarm_day").alias("day")).agg(F.count("*").alias("stored"))
    return days.join(added, "day", "left").select("day", "failed", "usual", "excess", "alarm", F.coalesce("stored", F.lit(0)).alias("stored"), "waiting")


def ingest_inbox(inbox: str, store: EventStore, label: str, received_at: datetime | None = None) -> dict:
    """Create the event table if it is absent, then ingest the JSON Lines files below ``inbox``.

    Starting again over the same files stores and rejects nothing more.
    ``received_at`` is the current UTC time by default.
    """
    store.create_if_absent()
    return ingest_batch(read_message_files(store.spark, inbox), store, label, received_at or utc_now(), repeated_lines=False)
