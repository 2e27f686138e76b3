"""Change-aware upsert of a keyed table, expressed as one full outer join.

Plain Parquet has no MERGE, so the new table version is computed whole:
new keys are inserted and stamped, changed rows updated and restamped,
equal rows keep their old stamp, and target-only rows are kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, UNCHANGED, RETAINED = "insert", "update", "unchanged", "retained"


def changed(old: list[Column], new: list[Column]) -> Column:
    """True when any tracked column differs; NULLs compare as values."""
    return ~F.struct(*old).eqNullSafe(F.struct(*new))


def classify_changes(target: DataFrame, source: DataFrame, keys: list[str],
                     compare: list[str]) -> DataFrame:
    """Pair target and source rows by key and label each key's outcome.

    Output columns: the keys, ``t_<col>`` / ``s_<col>`` for every non-key
    column of each side, and ``outcome``.
    """
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    outcome = (F.when(F.col("_in_t").isNull(), F.lit(INSERT))
                .when(F.col("_in_s").isNull(), F.lit(RETAINED))
                .when(changed([F.col(f"t_{c}") for c in compare], [F.col(f"s_{c}") for c in compare]),
                      F.lit(UPDATE))
                .otherwise(F.lit(UNCHANGED)))
    return j.withColumn("outcome", outcome).drop("_in_t", "_in_s")


def changes_anything(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str]) -> bool:
    """Whether an upsert of ``source`` would insert a row or change one."""
    held = target.select(*keys, *compare).join(source.select(*keys), keys, "left_semi")
    s, t = source.alias("s"), held.alias("t")
    same = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys] + [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in compare]
    return not s.join(t, same, "left_anti").isEmpty()


# Largest source, in rows, that an upsert broadcasts to the target's tasks
# (four to six narrow columns: well under 100 MB on each executor).
BROADCAST_ROWS = 1_000_000


def upsert(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str],
           stamp_col: str, now: datetime, source_rows: int | None = None,
           broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The target after a change-aware upsert of ``source`` stamped ``now``.

    ``source`` must not repeat a key (check with ``quality.duplicate_keys``
    first) or the join multiplies rows.  Columns follow ``target``'s order.

    When the caller has counted the source (``source_rows``) and it is at most
    ``broadcast_rows``, the source is broadcast: the target is scanned in place
    with a broadcast hash join and never shuffled, and a key-only semi join
    finds the keys to insert.  Otherwise, or when the size is unknown, one
    shuffled full outer join pairs the two sides.
    """
    from orderflow.functions.temporal import ntz

    if source_rows is not None and source_rows <= broadcast_rows:
        return _upsert_broadcast(target, source, keys, compare, stamp_col, ntz(now))
    c = classify_changes(target, source, keys, compare)
    take_source = F.col("outcome").isin(INSERT, UPDATE)
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name == stamp_col:
            cols.append(F.when(take_source, ntz(now)).otherwise(F.col(f"t_{name}")).alias(name))
        else:
            cols.append(F.when(take_source, F.col(f"s_{name}")).otherwise(F.col(f"t_{name}")).alias(name))
    return c.select(*cols)


def _upsert_broadcast(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str],
                      stamp_col: str, stamp: Column) -> DataFrame:
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("_in_s"))
    j = target.join(F.broadcast(s), keys, "left")
    hit = F.col("_in_s").isNotNull() & changed([F.col(c) for c in compare], [F.col(f"s_{c}") for c in compare])
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name == stamp_col:
            cols.append(F.when(hit, stamp).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.when(hit, F.col(f"s_{name}")).otherwise(F.col(name)).alias(name))
    kept = j.select(*cols)
    found = target.select(*keys).join(F.broadcast(source.select(*keys)), keys, "left_semi")
    inserts = source.join(F.broadcast(found), keys, "left_anti")
    new_rows = inserts.select(*[stamp.alias(n) if n == stamp_col else F.col(n) for n in target.columns])
    return kept.unionByName(new_rows)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows matching ``condition``; other rows keep their values."""
    return df.withColumns({k: F.when(condition, v).otherwise(F.col(k) if k in df.columns else F.lit(None))
                           for k, v in assignments.items()})


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column that ``df`` omits; present columns, NULLs included, are kept."""
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
