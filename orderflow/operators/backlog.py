"""Watch the dead-letter backlog: when does it grow unusually fast?

A day's failures are compared with the usual number of the days before.  What
exceeds it adds up from day to day (a one-sided cumulative sum), so a slow rise
is noticed as well as a burst, while steady noise falls back to 0.  An alarm
means that the waiting lines are reprocessed; then the sum starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USUAL_DAYS = 32


def daily_failures(failed: DataFrame) -> DataFrame:
    """Failed lines per calendar day from the first to the last, days without failures included."""
    counted = failed.where("failed_at is not null").groupBy(F.to_date("failed_at").alias("day")).agg(F.count("*").alias("failed"))
    days = counted.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counted, "day", "left").select("day", F.coalesce("failed", F.lit(0)).alias("failed"))


def backlog_alarms(daily: DataFrame, slack: float = 1.5, limit: float = 5.0) -> DataFrame:
    """Judge every day of ``daily`` (day, failed; no day missing).

    Adds usual (mean of the 32 days before, at least 1), excess (what has come in
    beyond ``slack`` times the usual number), alarm (excess above ``limit`` times
    the usual number), waiting (lines left after the day) and reprocessed_on (the
    day of the alarm that takes the day's lines, if any).  The days are folded as
    one array: a backlog has a few thousand days, however many lines.
    """
    before = Window.orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    usual = F.greatest(F.lit(1.0), F.coalesce(F.sum("failed").over(before), F.lit(0)) / F.lit(float(USUAL_DAYS)))
    days = daily.withColumn("usual", usual).agg(F.sort_array(F.collect_list(F.struct("day", "failed", "usual"))).alias("days"))
    judged = days.select(F.inline(F.expr(f"""aggregate(days, cast(array() as array<struct<day: date, failed: bigint, usual: double, excess: double, alarm: boolean, waiting: bigint>>),
        (done, d) -> concat(done, transform(array(greatest(0D, if(size(done) = 0 or done[size(done) - 1].alarm, 0D, done[size(done) - 1].excess) + d.failed - {slack}D * d.usual)),
            excess -> named_struct('day', d.day, 'failed', d.failed, 'usual', d.usual, 'excess', excess, 'alarm', excess > {limit}D * d.usual,
                'waiting', if(excess > {limit}D * d.usual, 0L, if(size(done) = 0, 0L, done[size(done) - 1].waiting) + d.failed)))))""")))
    later = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return judged.withColumn("reprocessed_on", F.min(F.when(F.col("alarm"), F.col("day"))).over(later))
