"""Shipping lead times: earliest shipment per order and calendar days to ship.

The aggregate runs before the join (Catalyst would not push it below the
join), so only one row per shipped order reaches the shuffle join with the
orders.  The window filter is a plain range on ``shipped_at`` and lands in
the Parquet scan's pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.temporal import calendar_days, ntz, round_to_second, trailing_window

WINDOW_DAYS = 30


def shipments_in_window(shipments: DataFrame, as_of: datetime, days: int = WINDOW_DAYS) -> DataFrame:
    """Every shipment row with ``as_of - days <= shipped_at <= as_of``, unchanged."""
    return shipments.where(trailing_window(F.col("shipped_at"), as_of, days))


def earliest(df: DataFrame, keys: list[str], ts: str, alias: str) -> DataFrame:
    """Least ``ts`` per key; ties and repeated rows collapse (partial + final aggregate)."""
    return df.groupBy(*keys).agg(F.min(ts).alias(alias))


def first_shipment(shipments: DataFrame) -> DataFrame:
    """Earliest ship time of every order that has shipments, over all shipments."""
    return earliest(shipments.select("order_id", "shipped_at"), ["order_id"], "shipped_at", "first_shipped_at")


def _first_shipments(shipments: DataFrame, as_of: datetime, days: int, first: str) -> DataFrame:
    s = shipments.select("order_id", "shipped_at")
    if first == "in_window":
        return earliest(shipments_in_window(s, as_of, days), ["order_id"], "shipped_at", "first_shipped_at")
    if first == "ever":
        # One aggregate over shipments up to as_of: the earliest ever, and the
        # latest, which tells whether the order shipped inside the window.
        lo = as_of - timedelta(days=days)
        agg = (s.where(F.col("shipped_at") <= ntz(as_of))
                .groupBy("order_id")
                .agg(F.min("shipped_at").alias("first_shipped_at"), F.max("shipped_at").alias("_last")))
        return agg.where(F.col("_last") >= ntz(lo)).drop("_last")
    raise ValueError(f"first must be 'in_window' or 'ever', not {first!r}")


def lead_times(orders: DataFrame, shipments: DataFrame, as_of: datetime,
               days: int = WINDOW_DAYS, first: str = "in_window") -> DataFrame:
    """Lead time of each order shipped in the ``days`` up to ``as_of``.

    ``first="in_window"`` measures to the earliest in-window shipment;
    ``first="ever"`` keeps the same orders but measures to the earliest
    shipment at or before ``as_of``.  Orders need a non-null ``ordered_at``,
    which is rounded to the whole second.  Status is not filtered and
    negative lead days are kept.
    """
    firsts = _first_shipments(shipments, as_of, days, first)
    o = (orders.where(F.col("ordered_at").isNotNull())
               .select("order_id", round_to_second(F.col("ordered_at")).alias("ordered_at")))
    return (firsts.join(o, "order_id", "inner")
                  .select("order_id", "ordered_at", "first_shipped_at",
                          calendar_days(F.col("ordered_at"), F.col("first_shipped_at")).alias("lead_days")))


DAY_MICROS = 86_400_000_000


def daily_lead_times(orders: DataFrame, shipments: DataFrame, first_as_of: datetime, n_days: int,
                     days: int = WINDOW_DAYS) -> DataFrame:
    """``lead_times`` for as_of = first_as_of + k days, k = 0 .. n_days - 1, in one pass.

    A shipment at t lies in the window of every as_of with t <= as_of <= t + days,
    so it is repeated for at most ``days + 1`` values of k (a bounded factor),
    then one aggregate keyed on (k, order_id) and one join with the orders give
    every day's rows, tagged ``day_index`` = k.
    """
    last = first_as_of + timedelta(days=n_days - 1)
    s = shipments.where(F.col("shipped_at").between(ntz(first_as_of - timedelta(days=days)), ntz(last)))
    offset = F.unix_micros(F.col("shipped_at").cast("timestamp")) - F.unix_micros(ntz(first_as_of).cast("timestamp"))
    k_lo = F.greatest(F.ceil(offset / F.lit(DAY_MICROS)), F.lit(0)).cast("int")
    k_hi = F.least(F.floor((offset + F.lit(days * DAY_MICROS)) / F.lit(DAY_MICROS)), F.lit(n_days - 1)).cast("int")
    per_day = (s.select("order_id", "shipped_at", k_lo.alias("_lo"), k_hi.alias("_hi"))
                .where(F.col("_lo") <= F.col("_hi"))
                .select("order_id", "shipped_at", F.explode(F.sequence("_lo", "_hi")).alias("day_index")))
    firsts = per_day.groupBy("day_index", "order_id").agg(F.min("shipped_at").alias("first_shipped_at"))
    o = (orders.where(F.col("ordered_at").isNotNull())
               .select("order_id", round_to_second(F.col("ordered_at")).alias("ordered_at")))
    return (firsts.join(o, "order_id", "inner")
                  .select("day_index", "order_id", "ordered_at", "first_shipped_at",
                          calendar_days(F.col("ordered_at"), F.col("first_shipped_at")).alias("lead_days")))


UNKNOWN_CARRIER = "UNKNOWN"


def normalised_carrier(c) -> F.Column:
    """Carrier code upper-cased without outer white space; NULL or blank is UNKNOWN."""
    code = F.upper(F.btrim(c, F.lit(" \t\n\r\x0b\x0c")))
    return F.when(F.length(code) > 0, code).otherwise(F.lit(UNKNOWN_CARRIER))


def lead_times_by_carrier(orders: DataFrame, shipments: DataFrame, as_of: datetime,
                          days: int = WINDOW_DAYS) -> DataFrame:
    """Lead-time summary per carrier of each order's first in-window shipment.

    The first shipment and its carrier come from one aggregate,
    ``min(struct(shipped_at, carrier))`` (on a tie in time the least carrier
    code wins), so the per-order work stays a partial + final aggregate.
    """
    s = shipments_in_window(shipments, as_of, days).select(
        "order_id", F.struct("shipped_at", normalised_carrier(F.col("carrier_code")).alias("carrier")).alias("_s"))
    firsts = s.groupBy("order_id").agg(F.min("_s").alias("_f")).select(
        "order_id", F.col("_f.shipped_at").alias("first_shipped_at"), F.col("_f.carrier").alias("carrier"))
    o = (orders.where(F.col("ordered_at").isNotNull())
               .select("order_id", round_to_second(F.col("ordered_at")).alias("ordered_at")))
    lt = firsts.join(o, "order_id").select(
        "carrier", calendar_days(F.col("ordered_at"), F.col("first_shipped_at")).alias("lead_days"))
    return lt.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("lead_days").alias("avg_lead_days"),
        F.max("lead_days").alias("max_lead_days"), F.count(F.when(F.col("lead_days") < 0, 1)).alias("negative_orders"))


def lead_day_mismatches(fact: DataFrame) -> DataFrame:
    """Fact rows whose stored lead_days disagrees with their own stored dates."""
    expected = calendar_days(F.col("ordered_at"), F.col("first_shipped_at"))
    return (fact.select("order_id", "lead_days", expected.alias("expected_days"))
                .where(~F.col("lead_days").eqNullSafe(F.col("expected_days"))))


def lead_days_histogram(lt: DataFrame) -> DataFrame:
    """Number of orders per lead_days value."""
    return lt.groupBy("lead_days").agg(F.count(F.lit(1)).alias("orders"))


def lead_day_percentiles(lt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of lead_days (rank error about 1/accuracy) and the exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition,
    so the work is one pass with a tiny final merge.
    """
    pct = F.percentile_approx("lead_days", [0.5, 0.9, 0.99], accuracy)
    return (lt.agg(F.count(F.lit(1)).alias("orders"), pct.alias("_p"))
              .select("orders", F.col("_p")[0].cast("int").alias("p50"),
                      F.col("_p")[1].cast("int").alias("p90"), F.col("_p")[2].cast("int").alias("p99")))


def unshipped_orders(orders: DataFrame, shipments: DataFrame, as_of: datetime) -> DataFrame:
    """Orders with no shipment at or before ``as_of`` (a left anti join).

    Shipments are reduced to one row per order first, so an order with very
    many of them doesn't fill one task.
    """
    shipped = shipments.where(F.col("shipped_at") <= ntz(as_of)).select("order_id").distinct()
    return orders.join(shipped, "order_id", "left_anti").select("order_id", "ordered_at", "status")
