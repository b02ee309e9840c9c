"""Measures of an order line and the validity rule of a history period.

All are plain Column expressions, so they stay inside whole-stage code
generation; money stays decimal and ratios are taken as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for an open end date: a NULL end of a validity period means
# "still valid", compared as 9999-12-31 00:00:00.
FAR_FUTURE = dt.datetime(9999, 12, 31)

# Key of the default store member that collects lines without a store.
ONLINE_STORE_ID = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(price: Column | str, qty: Column | str, discount: Column | str) -> Column:
    """Unit price x quantity x (1 - discount), exact decimal, unrounded."""
    return _col(price) * _col(qty) * (F.lit(1) - _col(discount))


def total_cost(cost: Column | str, qty: Column | str) -> Column:
    """Historical unit cost x quantity."""
    return _col(cost) * _col(qty)


def profit(revenue: Column | str, cost: Column | str) -> Column:
    """Revenue less cost; negative for a loss."""
    return _col(revenue) - _col(cost)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def gross_margin_pct(profit_col: Column | str, revenue_col: Column | str) -> Column:
    """Profit as a fraction of revenue; NULL for zero or unknown revenue."""
    return ratio(profit_col, revenue_col)


def default_member_key(key: Column | str, sentinel: int = ONLINE_STORE_ID) -> Column:
    """Send a missing dimension key to the default member."""
    return F.coalesce(_col(key), F.lit(sentinel).cast("bigint"))


def valid_at(ts: Column | str, start: Column | str, end: Column | str) -> Column:
    """start <= ts <= end, both bounds inclusive; a NULL end means still valid.

    A NULL start or NULL ts never matches. Timestamps are compared exactly, so
    a period ending at midnight excludes the rest of that day.
    """
    end_or_open = F.coalesce(_col(end), F.lit(FAR_FUTURE).cast("timestamp_ntz"))
    return (_col(ts) >= _col(start)) & (_col(ts) <= end_or_open)


def margin_aggs(revenue: str = "net_revenue", cost: str = "total_cost",
                profit_name: str = "profit") -> list[Column]:
    """Summed revenue, cost and profit of a group, skipping NULLs."""
    return [
        F.sum(revenue).alias("revenue"),
        F.sum(cost).alias("cost"),
        F.sum(profit_name).alias("profit"),
    ]
