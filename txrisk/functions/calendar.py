"""Temporal features derived from ``transaction_date`` and ``transaction_hour``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_unusual_hour() -> Column:
    """Return whether the transfer was made before 06:00, or at or after 23:00."""
    return F.expr("transaction_hour NOT BETWEEN 6 AND 22")


def wall_clock_epoch_hour() -> Column:
    """Return wall-clock hours since the Unix epoch, treating every day as 24 hours."""
    return F.expr("24L * unix_date(transaction_date) + transaction_hour")


def temporal_features() -> dict[str, Column]:
    """Return the day of week, cyclical encodings of hour and weekday, and three time flags.

    The sine/cosine encoding keeps 23:00 adjacent to 00:00.
    """
    hour_angle = "2 * pi() * transaction_hour / 24"
    day_angle = "2 * pi() * weekday(transaction_date) / 7"
    return {
        "hour_sin": F.expr(f"sin({hour_angle})"),
        "hour_cos": F.expr(f"cos({hour_angle})"),
        "day_of_week": F.weekday("transaction_date"),
        "dow_sin": F.expr(f"sin({day_angle})"),
        "dow_cos": F.expr(f"cos({day_angle})"),
        "is_weekend": F.expr("int(weekday(transaction_date) >= 5)"),
        "is_business_hours": F.expr("int(transaction_hour BETWEEN 9 AND 17)"),
        "is_unusual_hour": is_unusual_hour().cast("int"),
    }
