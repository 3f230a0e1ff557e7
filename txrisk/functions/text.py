"""Strict parsing of CSV lines and their fields. Unparseable values become null.

Spark's CSV reader is unsuitable here: it assumes the same column order for all files, trims and
coerces values that should be reported as invalid, and does not expose a line's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.schemas import MONEY_TYPE

# The quantifiers are possessive so that a field of any length is matched without recursion.
CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'
CSV_QUOTE_PATTERN = r'^"|"("?)'

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# yyyy/MM/dd HH:mm or yyyy-MM-dd HH:mm:ss
SOURCE_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}(/\d\d/\d\d \d\d:\d\d|-\d\d-\d\d \d\d:\d\d:\d\d)\z"
)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. An unclosed quote extends to the line's end."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, CSV_QUOTE_PATTERN, "$1")
    ).otherwise(field)


def parse_time(text: Column) -> Column:
    """Parse either source timestamp format as ``timestamp_ntz``, returning null if invalid."""
    return F.when(
        text.rlike(SOURCE_TIMESTAMP_PATTERN), F.replace(text, F.lit("/"), F.lit("-"))
    ).try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal as ``MONEY_TYPE``, rounding half away from zero; null on overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast(MONEY_TYPE)


def parse_label(text: Column) -> Column:
    """Parse ``1`` as true and ``0`` as false, returning null for any other string."""
    return F.when(text.isin("0", "1"), text == "1")
