"""Offset/limit pagination ordered by a unique ID, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.operators.ordered import with_sequential_id
from txrisk.operators.quantiles import OrderStatistics

PAGE_SIZE = 500_000


def page(df: DataFrame, id_col: str, offset: int, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the rows of ``ORDER BY id_col LIMIT limit OFFSET offset``, or no rows past the end.

    The page is read with an ID range filter, so skipped rows are not collected in a single task.
    """
    if offset < 0 or limit < 0:
        raise InvalidInputError(
            f"Offset and limit must not be negative: {offset}, {limit}."
        )
    id_stats = OrderStatistics(df, F.col(id_col))
    first_pos = (None, offset)
    last_pos = (None, min(offset + limit, id_stats.sizes.get(None, 0)) - 1)
    if last_pos < first_pos:
        return df.limit(0)
    bounds = id_stats.values_at([first_pos, last_pos])
    return df.filter(
        F.col(id_col).between(bounds[first_pos], bounds[last_pos])
    ).orderBy(id_col)


def paginate(df: DataFrame, id_col: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Assign each row to a :func:`page`, adding ``page_offset``, ``row_in_page`` and ``page_rows``."""
    if limit < 1:
        raise InvalidInputError(f"A page must hold at least one row, not {limit}.")
    total_rows = df.count()
    offset_expr = f"skipped - skipped % {limit}"
    return with_sequential_id(df, "skipped", [id_col], 0, total_rows).selectExpr(
        f"{offset_expr} AS page_offset",
        f"skipped % {limit} + 1 AS row_in_page",
        f"least({limit}, {total_rows} - ({offset_expr})) AS page_rows",
        *df.columns,
    )
