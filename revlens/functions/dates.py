"""Calendar attributes of a date as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_abbrev(d: Column | str) -> Column:
    """English three-letter month name, e.g. 'Jan'."""
    return F.date_format(_col(d), "MMM")


def period_label(d: Column | str) -> Column:
    """'Mon yyyy' label of a date's month, e.g. 'Jan 2023'."""
    return F.date_format(_col(d), "MMM yyyy")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """year, month, month_name and quarter of a date, in the fact's column order."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": month_abbrev(d),
        "quarter": F.quarter(d),
    }
