"""Parse raw CSV lines into typed rows, using each file's own header."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import text
from txrisk.functions.arrays import prevent_inlining
from txrisk.operators.skew import Lookup


@dataclass(frozen=True)
class FeedField:
    """A required feed column. ``fault`` is the rejection reason used when ``parse`` fails."""

    header: str
    column: str
    parse: Callable[[Column], Column] | None = None
    fault: str | None = None
    may_be_empty: bool = True

    @property
    def position(self) -> str:
        """Name of the column holding this field's 1-based position in a file (0 if missing)."""
        return f"{self.column}_position"


@dataclass(frozen=True)
class Feed:
    """The schema of one type of source file. Fields are validated in the order listed."""

    name: str
    fields: tuple[FeedField, ...]
    has_doubled_account: bool = False


TRANSACTIONS = Feed(
    "transactions",
    (
        FeedField(
            "Timestamp",
            "txn_timestamp",
            text.parse_time,
            "bad_timestamp",
            may_be_empty=False,
        ),
        FeedField("From Bank", "from_bank"),
        FeedField("From Account", "from_account"),
        FeedField("To Bank", "to_bank"),
        FeedField("To Account", "to_account"),
        FeedField(
            "Amount Received", "amount_received", text.parse_amount, "bad_amount"
        ),
        FeedField("Receiving Currency", "receiving_currency"),
        FeedField("Amount Paid", "amount_paid", text.parse_amount, "bad_amount"),
        FeedField("Payment Currency", "payment_currency"),
        FeedField("Payment Format", "payment_format"),
        FeedField(
            "Is Laundering",
            "is_laundering",
            text.parse_label,
            "bad_label",
            may_be_empty=False,
        ),
    ),
    has_doubled_account=True,
)
ACCOUNTS = Feed(
    "accounts",
    (
        FeedField("Bank Name", "bank_name"),
        FeedField("Bank ID", "bank_id"),
        FeedField("Account Number", "account_number"),
        FeedField("Entity ID", "entity_id"),
        FeedField("Entity Name", "entity_name"),
    ),
)


def inspect_files(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its header validation result, field positions and row count.

    The header is the lowest-numbered line. ``source_rows`` counts the non-blank lines after it
    without parsing them, so it can be used to reconcile a load.
    """
    line_stats_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_if(~text.is_blank(F.col("line_text"))).alias("filled_lines"),
    )
    headers_df = Lookup.computed(line_stats_df, ["file_name", "line_no"]).attach(
        lines_df, "line_no", "inner"
    )
    header_names = F.transform(text.split_fields(F.col("line_text")), text.unquote)
    headers_df = headers_df.withColumns(
        {"names": header_names, "header_repaired": F.lit(False)}
    )
    if feed.has_doubled_account:
        headers_df = _rename_duplicate_account_columns(headers_df)
    required_headers = F.lit([field.header for field in feed.fields])
    header_line_count = (~text.is_blank(F.col("line_text"))).cast("int")
    return headers_df.select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "header_repaired",
        F.array_join(F.array_except(required_headers, "names"), ",").alias(
            "missing_columns"
        ),
        (F.col("filled_lines") - header_line_count).alias("source_rows"),
        F.col("line_no").alias("header_line_no"),
        "last_line_no",
        F.size("names").alias("field_count"),
        *(
            F.expr(f"int(array_position(names, '{f.header}')) AS {f.position}")
            for f in feed.fields
        ),
    ).withColumn("accepted", F.col("missing_columns") == "")


def _rename_duplicate_account_columns(headers_df: DataFrame) -> DataFrame:
    """Rename the duplicate account headers to ``From Account`` and ``To Account``.

    Exports name the first ``Account`` and the second either ``Account`` or ``Account.1``.
    """
    sender_pos = "nullif(array_position(names, 'Account'), 0)"
    duplicate_offset = f"nullif(array_position(slice(names, int({sender_pos}) + 1, size(names)), 'Account'), 0)"
    receiver_pos = f"coalesce({sender_pos} + {duplicate_offset}, nullif(array_position(names, 'Account.1'), 0))"
    has_duplicate = "sender_at IS NOT NULL AND receiver_at IS NOT NULL"
    rename_expr = """transform(names, (name, i) -> CASE i + 1
        WHEN sender_at THEN 'From Account' WHEN receiver_at THEN 'To Account' ELSE name END)"""
    positions_df = headers_df.selectExpr(
        "*", f"{sender_pos} AS sender_at", f"{receiver_pos} AS receiver_at"
    )
    return positions_df.withColumns(
        {
            "header_repaired": F.expr(has_duplicate),
            "names": F.expr(f"if({has_duplicate}, {rename_expr}, names)"),
        }
    )


def parse_lines(lines_df: DataFrame, file_lookup: Lookup, feed: Feed) -> DataFrame:
    """Parse the data lines of accepted files into typed columns and a rejection ``reason``.

    ``file_lookup`` holds the output of :func:`inspect_files`. ``reason`` is null for valid lines
    and otherwise names the first failed check. Empty fields become null; other text is unchanged.
    """
    data_df = (
        file_lookup.attach(lines_df, "line_no", "inner")
        .filter("accepted AND line_no > header_line_no")
        .filter(~text.is_blank(F.col("line_text")))
        .withColumn("fields", prevent_inlining(text.split_fields(F.col("line_text"))))
    )
    raw_values = {
        field: F.nullif(
            text.unquote(F.expr(f"get(fields, {field.position} - 1)")), F.lit("")
        )
        for field in feed.fields
    }
    data_df = data_df.withColumns(
        {f"{field.column}_text": value for field, value in raw_values.items()}
    )

    parsed_values = {}
    reason = F.when(F.size("fields") != F.col("field_count"), "field_count")
    for field in feed.fields:
        raw_value = F.col(f"{field.column}_text")
        parsed_values[field.column] = (
            field.parse(raw_value) if field.parse else raw_value
        )
        if field.parse:
            must_parse = raw_value.isNotNull() if field.may_be_empty else F.lit(True)
            reason = reason.when(must_parse & F.col(field.column).isNull(), field.fault)
    return data_df.withColumns(parsed_values).withColumn(
        "reason", prevent_inlining(reason)
    )
