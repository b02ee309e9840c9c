"""Join helpers: size-checked broadcasts and salting of hot keys.

A side is broadcast only after counting that it holds at most a given number
of rows. The count is a distributed aggregate (on a plain Parquet scan it is
answered from file metadata), never a limit that funnels rows into one task.
Above the bound the join
shuffles, and a skewed key on the large side is spread over ``buckets`` tasks
by salting: the large side gets a deterministic salt from its row values, the
small side is replicated once per salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``."""
    if has_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


def salt_column(cols: list[str], buckets: int) -> Column:
    """A deterministic salt in [0, buckets) from the given columns' values.

    Deterministic, so a recomputed task after an executor loss sends every row
    to the same place again.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def replicate_for_salt(df: DataFrame, buckets: int) -> DataFrame:
    """One copy of every row per salt value, for the small side of a salted join."""
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def rows_within(frames: dict[str, tuple[DataFrame, int]]) -> dict[str, bool]:
    """For each named ``(df, max_rows)``, whether ``df`` has at most ``max_rows`` rows.

    All bounds are checked by one Spark job with one shuffle: the frames'
    rows, reduced to their frame's name, are unioned and counted per name.
    """
    if not frames:
        return {}
    parts = [df.select(F.lit(name).alias("name")) for name, (df, _) in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = {row["name"]: row["n"] for row in
              union.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) <= bound for name, (_, bound) in frames.items()}
