"""Read and write feature tables as Parquet or CSV, based on the file extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import InvalidInputError
from txrisk.schemas import (
    GOLD_FEATURES,
    LABEL,
    MODEL_FEATURES,
    SILVER_TRANSACTIONS,
    to_ddl,
)
from txrisk.sources import filesystem

FORMATS = ("parquet", "csv")
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# With a null sentinel that no file uses, unquoted empty fields read as null and quoted ones as "".
CSV_READ_OPTIONS = {"mode": "FAILFAST", "nullValue": "\0"}

# IDs, names and raw timestamps describe a transfer but must not be used for training.
NON_FEATURES = [
    name for name in SILVER_TRANSACTIONS if name not in [*MODEL_FEATURES, LABEL]
]


def infer_format(path: str) -> str:
    """Infer the file format from the extension of ``path``."""
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension not in FORMATS:
        raise InvalidInputError(
            f"A feature table's path must end in .parquet or .csv: {path}"
        )
    return extension


def write_features(features_df: DataFrame, path: str) -> None:
    """Write a feature table to a new ``path``, casting known columns to their gold types."""
    file_format = infer_format(path)
    options = CSV_OPTIONS if file_format == "csv" else {}
    _cast_to_gold_types(features_df).write.format(file_format).options(**options).save(
        path
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV feature table, using the gold schema types for known columns.

    Other CSV columns are read as doubles. A large CSV file is read in parallel splits unless a
    quoted field contains a newline, which makes record boundaries within a split ambiguous.
    """
    file_format = infer_format(path)
    filesystem.require_exists(spark, path, "feature table")
    if file_format == "parquet":
        return _cast_to_gold_types(spark.read.parquet(filesystem.literal(path)))
    lines_df = spark.read.text(filesystem.literal(path))
    is_multiline = not lines_df.filter("""regexp_count(value, '"') % 2 = 1""").isEmpty()
    reader = spark.read.options(
        **CSV_OPTIONS, **CSV_READ_OPTIONS, multiLine=is_multiline
    )
    column_names = reader.csv(filesystem.literal(path)).columns
    schema = to_ddl({name: GOLD_FEATURES.get(name, "double") for name in column_names})
    return reader.schema(schema).csv(filesystem.literal(path))


def select_training_columns(features_df: DataFrame) -> DataFrame:
    """Drop non-feature columns, keeping the label and the training features."""
    return features_df.drop(*NON_FEATURES)


def _cast_to_gold_types(features_df: DataFrame) -> DataFrame:
    return features_df.selectExpr(
        *(
            f"CAST(`{name}` AS {GOLD_FEATURES.get(name, sql_type)}) AS `{name}`"
            for name, sql_type in features_df.dtypes
        )
    )
