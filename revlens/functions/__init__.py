"""Column-level building blocks: line arithmetic, exact rounding and calendar parts."""

from revlens.functions.dates import calendar_parts, month_abbrev, period_label
from revlens.functions.money import (
    as_measure,
    div0,
    line_cost,
    line_revenue,
    measure_revenue,
    pct,
    pct0,
    ratio,
    round_amount,
    rounded_quotient,
)

__all__ = [
    "as_measure",
    "calendar_parts",
    "div0",
    "line_cost",
    "line_revenue",
    "measure_revenue",
    "month_abbrev",
    "pct",
    "pct0",
    "period_label",
    "ratio",
    "round_amount",
    "rounded_quotient",
]
