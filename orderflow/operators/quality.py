"""Declared table rules, re-expressed as queries that return the violations.

Parquet does not enforce keys, NOT NULL or widths, so each rule is a scan
(or a keyed aggregate / anti join) that lists the rows breaking it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def null_violations(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    """One row per (key, required column) that is NULL, found in one scan."""
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.select(key, nulls.alias("_n")).where(F.size("_n") > 0)
              .select(key, F.explode("_n").alias("column_name")))


def width_violations(df: DataFrame, table: str, key: str, widths: dict[str, int]) -> DataFrame:
    """Rows whose text is longer than its declared width (code points; NULL never violates)."""
    checks = F.array_compact(F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
        for c, n in widths.items()]))
    return (df.select(F.col(key).alias("row_id"), checks.alias("_w")).where(F.size("_w") > 0)
              .select(F.lit(table).alias("table_name"), "row_id", F.explode("_w").alias("_v"))
              .select("table_name", "row_id", "_v.column_name", F.col("_v.length").cast("int").alias("length")))


def orphans(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows whose key matches no parent row (a left anti join)."""
    return child.join(parent.select(*keys), keys, "left_anti")


def repeated_rows(df: DataFrame, group: list[str], id_col: str) -> DataFrame:
    """Groups of rows equal in ``group`` (NULLs equal) under different ids."""
    return (df.groupBy(*group)
              .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list(id_col)).alias(f"{id_col}s"))
              .where(F.col("copies") > 1))


def flag_repeated_keys(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``df`` with a boolean ``flag`` telling whether its key occurs more than once.

    The counts are a partial + final aggregate, so a key holding a large share
    of the rows is combined map-side; only the repeated keys are joined back,
    and AQE splits a skewed join partition.
    """
    repeated = duplicate_keys(df, keys).select(*keys, F.lit(True).alias(flag))
    return df.join(repeated, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


QUARANTINE_REASONS = ("duplicate_key", "null_field", "orphan", "too_long")


def input_quarantine(orders: DataFrame, shipments: DataFrame, status_width: int = 20,
                     carrier_width: int = 20) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split order and shipment rows breaking declared rules from the clean ones.

    Returns ``(quarantine, clean_orders, clean_shipments)``; the quarantine
    has one row per offending key with all its broken rules, sorted.  Rows
    sharing a key are merged with one boolean ``max`` per rule, so the merge
    state stays the same size however many rows share the key.
    """
    o = flag_repeated_keys(orders, ["order_id"], "_dup")
    o = o.withColumn("_reasons", F.array_compact(F.array(
        F.when(F.col("customer_id").isNull() | F.col("ordered_at").isNull() | F.col("status").isNull(),
               F.lit("null_field")),
        F.when(F.length("status") > status_width, F.lit("too_long")),
        F.when(F.col("_dup"), F.lit("duplicate_key"))))).drop("_dup")
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    s = flag_repeated_keys(shipments, ["shipment_id"], "_dup").join(known, "order_id", "left")
    s = (s.withColumn("_reasons", F.array_compact(F.array(
            F.when(F.col("_known").isNull(), F.lit("orphan")),
            F.when(F.length("carrier_code") > carrier_width, F.lit("too_long")),
            F.when(F.col("_dup"), F.lit("duplicate_key")))))
          .drop("_known", "_dup"))
    bad_o = o.where(F.size("_reasons") > 0).select(
        F.lit("shop_orders").alias("table_name"), F.col("order_id").alias("row_id"), "_reasons")
    bad_s = s.where(F.size("_reasons") > 0).select(
        F.lit("shipments").alias("table_name"), F.col("shipment_id").alias("row_id"), "_reasons")
    merged = bad_o.unionByName(bad_s).groupBy("table_name", "row_id").agg(
        *[F.max(F.array_contains("_reasons", r)).alias(f"_{r}") for r in QUARANTINE_REASONS])
    reasons = F.array_compact(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in QUARANTINE_REASONS]))
    quarantine = merged.select("table_name", "row_id", reasons.alias("reasons"))
    clean_o = o.where(F.size("_reasons") == 0).select(*orders.columns)
    clean_s = s.where(F.size("_reasons") == 0).select(*shipments.columns)
    return quarantine, clean_o, clean_s
