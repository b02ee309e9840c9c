"""Data checks that return the offending rows: no rows means a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their counts.

    A grouped count: partial counts are combined per task before the shuffle,
    so a heavily repeated value costs one row per task.
    """
    return (df.where(F.col(column).isNotNull())
              .groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from ``parent[field]``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """``(value, column_name)`` rows where ``column`` is below ``low`` or above ``high``.

    NULLs pass. ``value`` is a double.
    """
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return df.where(cond).select(c.cast("double").alias("value"),
                                 F.lit(column).alias("column_name"))
