"""Compare two versions of a keyed table without joining what is equal.

Rows fall into buckets by their key.  Each bucket of each version gets a digest
that doesn't depend on row order, and only buckets whose digests differ are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 65_536


def changed_rows(old: DataFrame, new: DataFrame, key: str, fields: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Keys whose ``fields`` differ between ``old`` and ``new``, or that only one of them holds.

    Keys are unique in each version.  Returns the key, and every field as
    old_<field> and new_<field>, null where a version lacks the key.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket")
    sides = [df.select(bucket, key, F.struct(*fields).alias(side)) for df, side in ((old, "_old"), (new, "_new"))]
    # Nulls are marked, as the hash passes over them; the long sum can't overflow as a decimal.
    digest = lambda side: F.xxhash64(key, *[value for f in fields for value in (F.col(f"{side}.{f}"), F.col(f"{side}.{f}").isNull())]).cast("decimal(38,0)")
    digests = [df.select("_bucket", digest(side).alias("_digest"), F.lit(n).alias("_side")) for n, (df, side) in enumerate(zip(sides, ("_old", "_new")))]
    of = lambda n: F.struct(F.count(F.when(F.col("_side") == n, 1)), F.sum(F.when(F.col("_side") == n, F.col("_digest"))))
    unequal = digests[0].union(digests[1]).groupBy("_bucket").agg(of(0).alias("one"), of(1).alias("other")).where(~F.col("one").eqNullSafe(F.col("other"))).select("_bucket")
    left, right = (df.join(F.broadcast(unequal), "_bucket", "left_semi").drop("_bucket") for df in sides)  # at most one row per bucket
    return (left.join(right, key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, *[F.col(f"{side}.{f}").alias(f"{side[1:]}_{f}") for f in fields for side in ("_old", "_new")]))
