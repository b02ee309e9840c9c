"""Validity-period (type-2 history) operators.

``latest_per_key`` picks one row per key by aggregation, not by a window, so a
key that holds a large share of the rows is combined map-side and never lands
whole in one task. ``point_in_time_join`` and ``history_with_fallback`` attach
the period valid at a fact's timestamp: an equi-join on the key with the range
as a residual condition, broadcast when the history is small and salted when it
is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.measures import valid_at
from marginlens.operators.joins import (
    SALT, broadcast_if_small, replicate_for_salt, salt_column,
)


@dataclass(frozen=True)
class JoinPlan:
    """How a fact table meets a keyed side table.

    ``broadcast_max_rows`` bounds the side table for a broadcast join; above it
    the join shuffles with the fact rows salted over ``salt_buckets`` tasks per
    key.
    """

    broadcast_max_rows: int = 1_000_000
    salt_buckets: int = 32


def latest_per_key(df: DataFrame, key: str, order: str, value: str,
                   order_out: str | None = None, value_out: str | None = None) -> DataFrame:
    """Per non-NULL key, the ``(order, value)`` of the row with the greatest ``order``.

    A NULL ``order`` ranks above every value (it sorts first in descending
    order); ties go to the higher ``value``, a NULL value ranking lowest.
    """
    ordering = F.struct(
        F.col(order).isNull().alias("o_null"),
        F.col(order).alias("o"),
        F.col(value).isNotNull().alias("v_known"),
        F.col(value).alias("v"),
    )
    best = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(ordering).alias("_best")))
    return best.select(
        F.col(key),
        F.col("_best.o").alias(order_out or order),
        F.col("_best.v").alias(value_out or value),
    )


def _prefixed(history: DataFrame, key: str, start: str, end: str, value: str,
              prefix: str) -> DataFrame:
    return history.select(
        F.col(key).alias(f"{prefix}key"),
        F.col(start).alias(f"{prefix}start"),
        F.col(end).alias(f"{prefix}end"),
        F.col(value).alias(f"{prefix}value"),
    )


def _attach(facts: DataFrame, sides: list[tuple[DataFrame, str, Column | None]],
            key: str, plan: JoinPlan, salt_from: list[str], small: bool) -> DataFrame:
    """Left-join ``facts`` to each side on ``facts[key] == side[side_key]`` plus ``extra``.

    With ``small`` every side is broadcast; otherwise all sides are joined on
    (key, salt), so the fact rows are shuffled once for all of them.
    """
    out = facts if small else facts.withColumn(SALT, salt_column(salt_from, plan.salt_buckets))
    for side, side_key, extra in sides:
        if small:
            side_df = F.broadcast(side)
            cond = F.col(key) == F.col(side_key)
        else:
            side_salt = f"{side_key}_salt"
            side_df = replicate_for_salt(side, plan.salt_buckets).withColumnRenamed(SALT, side_salt)
            cond = (F.col(key) == F.col(side_key)) & (F.col(SALT) == F.col(side_salt))
        if extra is not None:
            cond = cond & extra
        out = out.join(side_df, cond, "left")
        if not small:
            out = out.drop(side_salt)
    return out if small else out.drop(SALT)


def point_in_time_join(facts: DataFrame, history: DataFrame, *, key: str, ts: str,
                       start: str, end: str, value: str, salt_from: list[str],
                       plan: JoinPlan = JoinPlan(), prefix: str = "_p_",
                       history_is_small: bool | None = None) -> DataFrame:
    """Left-join each fact to every history period valid at ``facts[ts]``.

    A period matches when the keys are equal and ``start <= ts <= end`` (NULL
    end = open, bounds inclusive). Overlapping periods give one output row per
    match; a fact without a match keeps one row with NULL period columns
    ``{prefix}start``, ``{prefix}end`` and ``{prefix}value``.
    ``history_is_small`` passes an already made size check.
    """
    hist = _prefixed(history, key, start, end, value, prefix)
    small = history_is_small
    if small is None:
        _, small = broadcast_if_small(hist, plan.broadcast_max_rows)
    cond = valid_at(F.col(ts), F.col(f"{prefix}start"), F.col(f"{prefix}end"))
    out = _attach(facts, [(hist, f"{prefix}key", cond)], key, plan, salt_from, small)
    return out.drop(f"{prefix}key")


def history_with_fallback(facts: DataFrame, history: DataFrame, *, key: str, ts: str,
                          start: str, end: str, value: str, out: str,
                          salt_from: list[str], plan: JoinPlan = JoinPlan(),
                          keep_diagnostics: bool = False,
                          history_is_small: bool | None = None) -> DataFrame:
    """Attach the value valid at ``ts``, falling back to the key's latest value.

    ``out`` is the matched period's value; when no period matches, or the
    matched period's value is NULL, it is the value of the key's period with
    the latest start (``latest_per_key``), and NULL for a key without history.
    This is not an as-of join: a fact dated before or between periods takes the
    latest value, not the preceding one. Overlapping periods repeat the fact.

    With ``keep_diagnostics`` the result also carries ``_period_value`` (the
    matched period's value), ``_period_start`` and ``_has_history`` (the key has any period).
    ``history_is_small`` passes an already made size check.
    """
    hist = _prefixed(history, key, start, end, value, "_h_")
    latest = (latest_per_key(history, key, start, value, "_l_start", "_l_value")
              .withColumnRenamed(key, "_l_key")
              .withColumn("_l_has", F.lit(True)))
    # The latest table never has more rows than the history, so one bound covers both.
    small = history_is_small
    if small is None:
        _, small = broadcast_if_small(hist, plan.broadcast_max_rows)
    cond = valid_at(F.col(ts), F.col("_h_start"), F.col("_h_end"))
    joined = _attach(facts, [(latest, "_l_key", None), (hist, "_h_key", cond)],
                     key, plan, salt_from, small)
    joined = joined.withColumn(out, F.coalesce(F.col("_h_value"), F.col("_l_value")))
    if keep_diagnostics:
        joined = (joined.withColumn("_period_value", F.col("_h_value"))
                        .withColumn("_period_start", F.col("_h_start"))
                        .withColumn("_period_matched", F.col("_h_key").isNotNull())
                        .withColumn("_has_history", F.coalesce(F.col("_l_has"), F.lit(False))))
    return joined.drop("_h_key", "_h_start", "_h_end", "_h_value",
                       "_l_key", "_l_start", "_l_value", "_l_has")
