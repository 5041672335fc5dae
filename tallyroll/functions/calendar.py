"""Calendar labels used by the reports.

Grouping happens on compact date keys (``trunc`` to month or year); the text
labels are formatted after aggregation, so shuffles move 4-byte dates rather
than strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def year_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "year")


def quarter_start(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "quarter")


def year_month_label(c: Column) -> Column:
    """'2024-03'."""
    return F.date_format(c, "yyyy-MM")


def year_label(c: Column) -> Column:
    """'2024'."""
    return F.date_format(c, "yyyy")


def quarter_label(c: Column, sep: str = "-Q") -> Column:
    """'2024-Q1' by default; '2024Q1' with ``sep='Q'``."""
    return F.concat(F.date_format(c, "yyyy"), F.lit(sep), F.quarter(c).cast("string"))


def month_abbrev(c: Column) -> Column:
    """'Jan' .. 'Dec'."""
    return F.date_format(c, "MMM")


def weekday_name(c: Column) -> Column:
    """'Monday' .. 'Sunday'."""
    return F.date_format(c, "EEEE")
