"""Column expressions: the measures and date rules of the star schema."""

from marginlens.functions.measures import (
    FAR_FUTURE,
    ONLINE_STORE_ID,
    default_member_key,
    gross_margin_pct,
    margin_aggs,
    net_revenue,
    profit,
    ratio,
    total_cost,
    valid_at,
)

__all__ = [
    "FAR_FUTURE", "ONLINE_STORE_ID", "default_member_key", "gross_margin_pct", "margin_aggs",
    "net_revenue", "profit", "ratio", "total_cost", "valid_at",
]
