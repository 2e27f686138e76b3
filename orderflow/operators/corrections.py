"""Order correction log: latest value per field, and same-instant conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.merge import changed

CORRECTED_FIELDS = ("ordered_at", "status")


def latest_corrections(corrections: DataFrame, fields=CORRECTED_FIELDS) -> DataFrame:
    """Per order and field, the non-null value of the latest correction setting it.

    Latest is by ``corrected_at``, ties broken by the larger
    ``correction_id``.  ``max_by`` over a (time, id) struct is a partial +
    final aggregate keyed on order_id, so a heavily corrected order never
    gathers its rows in one place.
    """
    aggs = []
    for f in fields:
        key = F.when(F.col(f).isNotNull(), F.struct("corrected_at", "correction_id"))
        aggs.append(F.max_by(F.col(f), key).alias(f"new_{f}"))
        aggs.append(F.max(F.col(f).isNotNull()).alias(f"sets_{f}"))
    return corrections.groupBy("order_id").agg(*aggs)


def apply_corrections(orders: DataFrame, corrections: DataFrame, fields=CORRECTED_FIELDS) -> DataFrame:
    """Orders with each corrected field at its latest value, plus ``changed``.

    Corrections of unknown orders are ignored (left join from the orders).
    """
    lc = latest_corrections(corrections, fields)
    j = orders.join(lc, "order_id", "left")
    out = [F.col("order_id"), F.col("customer_id")]
    for f in fields:
        out.append(F.when(F.col(f"sets_{f}") == F.lit(True), F.col(f"new_{f}")).otherwise(F.col(f)).alias(f))
    res = j.select(*out, *[F.col(f).alias(f"_old_{f}") for f in fields])
    res = res.withColumn("changed", changed([F.col(f"_old_{f}") for f in fields], [F.col(f) for f in fields]))
    return res.drop(*[f"_old_{f}" for f in fields])


def correction_ties(corrections: DataFrame, fields=CORRECTED_FIELDS) -> DataFrame:
    """(order, instant, field) where two corrections set different values at once."""
    parts = []
    for f in fields:
        parts.append(corrections.where(F.col(f).isNotNull())
                     .select("order_id", "corrected_at", F.lit(f).alias("field"),
                             F.col(f).cast("string").alias("_v")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy("order_id", "corrected_at", "field")
             .agg(F.count_distinct("_v").alias("values"))
             .where(F.col("values") > 1))
