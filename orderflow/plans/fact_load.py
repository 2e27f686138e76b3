"""Lead-time fact load: compute the window's lead times and upsert them.

The fact lives as versioned snapshots (``sources.snapshots``): each load
reads the newest complete version, computes the new table with one full
outer join, and publishes it as the next version.  A failed load publishes
nothing, so readers keep seeing the previous version; a load whose source
repeats an order id is rejected before anything is written.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow import schemas
from orderflow.functions.temporal import as_datetime, ntz, utc_now
from orderflow.operators.lead_time import daily_lead_times, lead_times
from orderflow.operators.merge import changes_anything, upsert
from orderflow.operators.quality import duplicate_keys
from orderflow.session import scratch_dir, written
from orderflow.sources import snapshots

COMPARED = ["ordered_at", "first_shipped_at", "lead_days"]


class DuplicateSourceKeys(ValueError):
    """The load source repeats a key; upserting it would multiply rows."""


def fact_after_load(fact: DataFrame, source: DataFrame, now: datetime,
                    source_rows: int | None = None) -> DataFrame:
    """The fact after a change-aware upsert of ``source`` stamped ``now``.

    Pass ``source_rows`` (a count of ``source``) to let a small source be
    broadcast instead of shuffling the whole fact.
    """
    return upsert(fact, source, ["order_id"], COMPARED, "loaded_at", now, source_rows)


def check_unique(source: DataFrame, keys: list[str]) -> None:
    """Raise when ``source`` repeats a key (one keyed aggregate, first hit only)."""
    if not duplicate_keys(source, keys).isEmpty():
        raise DuplicateSourceKeys(f"source repeats {keys}; load rejected")


def load_lead_time_fact(orders: DataFrame, shipments: DataFrame, fact_root: str,
                        initial_fact: str | None = None, as_of: datetime | None = None,
                        now: datetime | None = None, first: str = "in_window",
                        days: int = 30, version: int | None = None) -> DataFrame:
    """Run one load and return the fact after it.

    A load that inserts and changes nothing publishes no new version.
    ``as_of`` and ``now`` (the load stamp) each default to the current UTC
    time, which is taken once, before any action.  ``initial_fact`` is the plain
    Parquet path used while ``fact_root`` holds no version yet.
    """
    spark = orders.sparkSession
    clock = utc_now()
    now, as_of = as_datetime(now, clock), as_datetime(as_of, clock)
    with scratch_dir(spark, "lead_times") as scratch:
        # Written once: the key check, the size check and the upsert all
        # read the same rows, and the fact's plan no longer carries the window's.
        source = written(lead_times(orders, shipments, as_of, days, first), scratch)
        check_unique(source, ["order_id"])
        current = snapshots.read_latest(spark, fact_root, schemas.LEAD_TIME_FACT, initial_fact)
        if version is None and snapshots.complete_versions(spark, fact_root) and not changes_anything(current, source, ["order_id"], COMPARED):
            return current
        v = snapshots.publish(fact_after_load(current, source, now, source.count()), fact_root, version)
    return spark.read.schema(schemas.LEAD_TIME_FACT).parquet(snapshots.version_path(fact_root, v))


ATTEMPTS_PER_SLOT = 10**9


def next_attempt(spark: SparkSession, root: str, slot: int) -> int | None:
    """Version number for the next attempt of step ``slot``; None when it already completed.

    A version is the step times a thousand million plus the attempt, so no
    number of failed attempts reaches the next step.  A retried or replayed
    step never reuses a folder that an interrupted attempt left behind, and a
    completed step is skipped.
    """
    span = range(slot * ATTEMPTS_PER_SLOT, (slot + 1) * ATTEMPTS_PER_SLOT)
    if any(v in span for v in snapshots.complete_versions(spark, root)):
        return None
    tried = [v for v in snapshots.all_versions(spark, root) if v in span]
    return max(tried, default=slot * ATTEMPTS_PER_SLOT - 1) + 1


def replay_daily(orders: DataFrame, shipments: DataFrame, fact_root: str, initial_fact: str,
                 first_day: datetime, last_day: datetime, stamp_offset: timedelta = timedelta(hours=6),
                 days: int = 30) -> DataFrame:
    """Backfill with one load per day, each applied to the previous day's output.

    Day ``k`` (1-based) runs the load at as_of = ``first_day`` + k - 1 days,
    stamped ``stamp_offset`` later, and is published in slot ``k`` (see
    ``next_attempt``).  Days already published are skipped, so a stopped
    backfill resumes at the first day with no complete version, starting from
    that version's predecessor.

    The chained loads are computed together rather than one after another.
    Every pending day's source comes from one pass (``daily_lead_times``).
    For one order, the fact after day k is its last source row up to k (or
    the stored row when it had none), and its loaded_at is the stamp of the
    last day whose source differed from the value before it.  So the stored
    row and the order's daily source rows (at most one per day, a bounded
    group) are ordered by day in one window keyed on order_id, each row is
    marked as a change or not, and each state is repeated for the days it
    stays current.  All pending days are then written in one job and marked
    complete in day order.
    """
    spark: SparkSession = orders.sparkSession
    n_days = (last_day - first_day).days + 1
    done = 0
    while done < n_days and next_attempt(spark, fact_root, done + 1) is None:
        done += 1
    if done < n_days:
        _replay_days(orders, shipments, fact_root, initial_fact, first_day + timedelta(days=done),
                     n_days - done, done + 1, stamp_offset, days)
    return snapshots.read_latest(spark, fact_root, schemas.LEAD_TIME_FACT, initial_fact)


def _replay_days(orders: DataFrame, shipments: DataFrame, fact_root: str, initial_fact: str,
                 first_day: datetime, n_days: int, first_slot: int, stamp_offset: timedelta,
                 days: int) -> None:
    """Publish the facts after loads on ``n_days`` days from ``first_day`` (slots from ``first_slot``)."""
    spark: SparkSession = orders.sparkSession
    with scratch_dir(spark, "daily_lead_times") as scratch:
        current = snapshots.read_latest(spark, fact_root, schemas.LEAD_TIME_FACT, initial_fact)
        daily = written(daily_lead_times(orders, shipments, first_day, n_days, days), scratch)
        check_unique(daily, ["day_index", "order_id"])
        states = chained_states(current, daily, first_day, stamp_offset).select(
            "order_id", *COMPARED, "day_index", "loaded_at",
            F.coalesce(F.col("_next_day"), F.lit(n_days)).alias("_until"))
        first_current = F.greatest(F.col("day_index"), F.lit(0))
        per_day = (states.where(first_current < F.col("_until"))
                   .select(*schemas.LEAD_TIME_FACT.fieldNames(),
                           F.explode(F.sequence(first_current, F.col("_until") - 1)).alias("_day")))
        versions = [next_attempt(spark, fact_root, first_slot + r) for r in range(n_days)]
        version_of = F.element_at(F.array(*[F.lit(v) for v in versions]), F.col("_day") + 1)
        snapshots.publish_many(per_day.select(*schemas.LEAD_TIME_FACT.fieldNames(), version_of.alias("_version")),
                               fact_root, "_version", versions)


def chained_states(current: DataFrame, daily: DataFrame, first_day: datetime,
                   stamp_offset: timedelta = timedelta(hours=6)) -> DataFrame:
    """Each order's rows through a chain of daily loads, with what each load did to it.

    ``current`` is the fact before the first load; ``daily`` holds the loads'
    source rows tagged ``day_index`` (day 0 is ``first_day``, stamped
    ``stamp_offset`` later).  The stored row gets day_index -1.  Rows of one
    order (at most one per day, a bounded group) are ordered by day in one
    window keyed on order_id.  Output: order_id, the compared columns,
    day_index, loaded_at (the stamp of the last change up to that row, so
    the stored row keeps its own), ``_new`` (no earlier row: an insert),
    ``_changed`` (differs from the row before, or new) and ``_next_day``
    (day of the order's next row, NULL when none).
    """
    stamp = ntz(first_day + stamp_offset) + F.make_dt_interval(F.col("day_index"))
    steps = (current.select("order_id", F.lit(-1).alias("day_index"), *COMPARED, "loaded_at")
             .unionByName(daily.select("order_id", "day_index", *COMPARED, stamp.alias("loaded_at"))))
    by_day = Window.partitionBy("order_id").orderBy("day_index")
    value = F.struct(*COMPARED)
    before = F.lag(value).over(by_day)
    is_change = ~value.eqNullSafe(before)
    # The stored row counts as a change too, so it keeps its own loaded_at.
    return steps.select(
        "order_id", *COMPARED, "day_index",
        F.last(F.when(is_change, F.col("loaded_at")), ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("loaded_at"),
        before.isNull().alias("_new"), is_change.alias("_changed"),
        F.lead("day_index").over(by_day).alias("_next_day"))


def daily_changes(orders: DataFrame, shipments: DataFrame, stored_fact: DataFrame, first_day: datetime,
                  last_day: datetime, days: int = 30) -> DataFrame:
    """What each load of a daily chain from ``stored_fact`` does, counted per day.

    One row per day (as_of) with the orders the load inserts, updates and
    leaves unchanged, and the stored orders it does not touch (retained).
    The counts come from ``chained_states``, so the chain is never run load
    by load; the fact size before each day is the stored size plus the
    earlier days' inserts, a running sum over one row per day.
    """
    spark: SparkSession = orders.sparkSession
    n_days = (last_day - first_day).days + 1
    daily = daily_lead_times(orders, shipments, first_day, n_days, days)
    st = chained_states(stored_fact, daily, first_day)
    per_day = st.groupBy("day_index").agg(
        F.count(F.when(F.col("_new"), 1)).alias("inserted"),
        F.count(F.when(~F.col("_new") & F.col("_changed"), 1)).alias("updated"),
        F.count(F.when(~F.col("_new") & ~F.col("_changed"), 1)).alias("unchanged"))
    spine = spark.range(-1, n_days).select(F.col("id").cast("int").alias("day_index"))
    counts = spine.join(per_day, "day_index", "left").na.fill(0, ["inserted", "updated", "unchanged"])
    earlier = Window.orderBy("day_index").rowsBetween(Window.unboundedPreceding, -1)
    # Day -1 is the stored fact itself: its rows all count as inserted.
    size_before = F.coalesce(F.sum("inserted").over(earlier), F.lit(0))
    return (counts.withColumn("retained", size_before - F.col("updated") - F.col("unchanged"))
                  .where(F.col("day_index") >= 0)
                  .select((ntz(first_day) + F.make_dt_interval(F.col("day_index"))).alias("as_of"),
                          "inserted", "updated", "unchanged", "retained")
                  .orderBy("as_of"))
