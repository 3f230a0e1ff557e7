"""Tests for the full pipeline and routine refresh through the Python API and the CLI."""

import os

import pytest
from pyspark.sql import functions as F
from tests.support import assert_matches_sql, column, killed_after_writing
from txrisk import cli
from txrisk.models.classifiers import LOGISTIC_REGRESSION
from txrisk.plans import chains
from txrisk.queries import cleaning_sql, ingestion_sql
from txrisk.queries.ingestion import restore_files
from txrisk.schemas import CLEANED_FIELDS
from txrisk.sources.extracts import read_extract
from txrisk.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def chain(spark, small_dir):
    """Crash the full pipeline mid-run, then return the warehouse and the stages of two reruns."""
    warehouse = Warehouse.temporary(spark)
    extracts = ["transaction_csv", "account_csv"]
    feeds = [restore_files(warehouse, small_dir, extract) for extract in extracts]
    rates_df = read_extract(spark, small_dir, "exchange_rates")

    def run_pipeline():
        return chains.run_full_pipeline(
            warehouse, "day-1", *feeds, rates_df, [LOGISTIC_REGRESSION]
        )

    with killed_after_writing(warehouse.gold):
        run_pipeline()
    return warehouse, run_pipeline(), run_pipeline()


@pytest.fixture
def built(chain):
    return chain[0]


def test_every_distinct_valid_line_gets_one_prediction(built, small_dir):
    scored_df = built.predictions.read().join(built.silver.read([0]), "transaction_id")
    expected_sql = f"""WITH {ingestion_sql.TRANSFER_LINE_CTES}, raw_transactions AS (
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, * FROM judged
        WHERE reason IS NULL) {cleaning_sql.NUMBERED_TRANSFERS}"""
    assert_matches_sql(
        scored_df.select("transaction_id", *CLEANED_FIELDS), expected_sql, small_dir
    )
    mean_scores = dict(
        scored_df.groupBy("is_laundering").agg(F.avg("fraud_probability")).collect()
    )
    assert mean_scores[True] > mean_scores[False]
    assert scored_df.filter("fraud_prediction <> (fraud_probability >= 0.5)").isEmpty()


@pytest.mark.parametrize(
    "command, shown",
    [
        ("batches", "stored_rows"),
        ("runs", "train_models"),
        ("compare", "pr_auc"),
        ("trainings", "serving_model"),
        ("report", "weighted_avg"),
        ("page", "transaction_id"),
        ("importances", "logistic_regression"),
        ("monitor", "multi-model-v1"),
    ],
)
def test_report_commands_print_expected_output(built, capsys, command, shown):
    assert cli.main([command, built.root]) == 0
    assert shown in capsys.readouterr().out


def test_stream_volume_reads_warehouse_silver_table(built):
    assert cli.main(["stream-volume", built.root]) == 0
    transaction_count = built.daily_volume.read().agg(F.sum("transactions")).first()[0]
    assert transaction_count == built.silver.read().count()


def test_report_writes_full_result_to_parquet(spark, built, tmp_path):
    output_path = os.path.join(tmp_path, "page")
    assert (
        cli.main(
            ["page", built.root, "--offset=5", "--limit=150", "--output", output_path]
        )
        == 0
    )
    assert column(spark.read.parquet(output_path), "transaction_id") == list(
        range(6, 156)
    )


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    output_path = os.path.join(tmp_path, "senders")
    assert (
        cli.main(["query", "cleaning.top_senders", small_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 20


def test_expected_failures_exit_with_error_message(warehouse, capsys):
    assert cli.main(["build-gold", warehouse.root]) == 1
    assert cli.main(["query", "nothing.known", warehouse.root]) == 1
    stderr = capsys.readouterr().err
    assert "There is no table at" in stderr and "There is no query" in stderr
