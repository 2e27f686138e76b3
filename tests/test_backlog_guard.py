import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators.backlog import backlog_alarms, daily_failures


def judged(failed_per_day):
    """The cumulative sum written as a loop over the days."""
    rows, excess, waiting = [], 0.0, 0
    for k, (day, failed) in enumerate(failed_per_day):
        usual = max(1.0, sum(n for _, n in failed_per_day[max(0, k - 32):k]) / 32)
        excess = max(0.0, excess + failed - 1.5 * usual)
        alarm, waiting = excess > 5 * usual, waiting + failed
        rows.append((day, failed, usual, excess, alarm, 0 if alarm else waiting))
        if alarm:
            excess, waiting = 0.0, 0
    return rows


def test_planted_rises_are_reported_and_steady_noise_is_not(spark):
    noise = [10 + (7 * k) % 5 for k in range(200)]
    rising = noise[:100] + [40] * 10 + noise[110:]
    start = dt.date(2025, 1, 1)
    for counts in (noise, rising):
        days = [(start + dt.timedelta(days=k), n) for k, n in enumerate(counts)]
        found = [tuple(r)[:6] for r in backlog_alarms(spark.createDataFrame(days, "day date, failed long")).orderBy("day").collect()]
        assert found == judged(days)
        alarms = [k for k, row in enumerate(found) if row[4] and k > 32]
        assert bool(alarms) == (counts is rising) and all(100 <= k <= 103 for k in alarms[:1])


def test_no_failures_give_no_days(spark):
    assert backlog_alarms(daily_failures(spark.createDataFrame([], "failed_at timestamp_ntz"))).collect() == []
