"""Command-line interface: ``python -m txrisk <command>``. Every command supports ``--help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import InvalidInputError, TxRiskError
from txrisk.functions.risk import DEFAULT_THRESHOLD
from txrisk.models import registry, validation
from txrisk.models.classifiers import TRAINERS
from txrisk.models.linear import LinearModel
from txrisk.models.scorer import Scorer
from txrisk.operators import pages
from txrisk.operators.runs import get_current_runs, list_stored_batches
from txrisk.plans import (
    chains,
    gold,
    ingest,
    maintenance,
    monitoring,
    scoring,
    silver,
    snapshots,
    training,
)
from txrisk.plans.audit import Run, audited
from txrisk.schemas import PREDICTION_LOG, SCORE_REQUESTS, SCORING_MODEL
from txrisk.session import build_session
from txrisk.sources.feature_files import read_features
from txrisk.sources.rates import read_rates
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse
from txrisk.streaming import aggregates
from txrisk.streaming import ingest as streaming_ingest
from txrisk.streaming import scoring as streaming_scoring

Arguments = argparse.Namespace
Handler = Callable[[Warehouse, Arguments], object]

MAX_DISPLAY_ROWS = 100
RECIPE_BY_NAME = {trainer.name: trainer for trainer in TRAINERS}

OPTIONS = {
    "folder": {"help": "folder of delivered CSV files"},
    "batch": {"help": "batch_id, as the command batches lists it"},
    "transactions": {"help": "folder of delivered transfer files"},
    "accounts": {"help": "folder of delivered account registers"},
    "requests": {"help": "Parquet table of scoring requests"},
    "log": {"help": "Parquet table of logged scores"},
    "--name": {
        "required": True,
        "help": "name of this run; repeat it to resume after a stop",
    },
    "--rates": {
        "help": "Parquet table of currency and usd_rate (default: built-in rates)"
    },
    "--model": {
        "help": "Parquet table of a logistic model (default: the published model)"
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "decision threshold",
    },
    "--recipes": {
        "nargs": "+",
        "choices": RECIPE_BY_NAME,
        "default": list(RECIPE_BY_NAME),
    },
    "--features": {
        "help": "a .parquet or .csv feature table (default: the gold table)"
    },
    "--batches": {
        "nargs": "+",
        "help": "delete these batches instead of the partial ones",
    },
    "--all": {"action": "store_true", "help": "delete every batch"},
    "--top": {"type": int, "default": 20, "help": "number of features, 1 to 100"},
    "--offset": {"type": int, "default": 0, "help": "rows to skip"},
    "--limit": {"type": int, "default": pages.PAGE_SIZE, "help": "rows of the page"},
    "--model-name": {"help": "one of the training's models (default: the best)"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its start)"
    },
    "--interval": {"help": "keep running, e.g. '1 minute' (default: catch up and end)"},
}
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it, with the given keys from ``OPTIONS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


def _load_rates(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return read_rates(warehouse.spark, args.rates)


def _load_model(warehouse: Warehouse, args: Arguments) -> Scorer:
    if args.model is None:
        return registry.serving_model(warehouse)
    return LinearModel.from_table(
        Table(warehouse.spark, args.model, SCORING_MODEL).read()
    )


@command("transactions", "accounts", "--name", "--rates", "--recipes")
def run_all(warehouse: Warehouse, args: Arguments) -> object:
    """Run every stage from CSV files to predictions."""
    trainers = [RECIPE_BY_NAME[name] for name in args.recipes]
    inputs = args.transactions, args.accounts, _load_rates(warehouse, args)
    return chains.run_full_pipeline(warehouse, args.name, *inputs, trainers)


@command("--rates", "--model", "--threshold")
def refresh(warehouse: Warehouse, args: Arguments) -> object:
    """Merge new bronze batches, rebuild gold and score the new transfers."""
    rates_df = _load_rates(warehouse, args)
    model = _load_model(warehouse, args)
    with audited(warehouse, "refresh", run := Run()):
        run.rows_processed = chains.refresh_and_score(
            warehouse, rates_df, model, args.threshold
        )
    return run


@command("folder")
def load_transactions(warehouse: Warehouse, args: Arguments) -> object:
    """Load new transfer files into bronze."""
    return ingest.load_transactions(warehouse, args.folder)


@command("folder")
def load_accounts(warehouse: Warehouse, args: Arguments) -> object:
    """Load new account files into bronze."""
    return ingest.load_accounts(warehouse, args.folder)


@command("folder")
def recreate_accounts(warehouse: Warehouse, args: Arguments) -> object:
    """Drop and reload the bronze accounts table."""
    return maintenance.recreate_accounts(warehouse, args.folder)


@command("--output")
def batches(warehouse: Warehouse, _: Arguments) -> object:
    """List the bronze transfer batches, newest first."""
    return list_stored_batches(warehouse.raw_transactions.read()).orderBy(
        "loaded_at", ascending=False
    )


@command("--batches", "--all", "--output")
def purge(warehouse: Warehouse, args: Arguments) -> object:
    """Delete partial, specified or all bronze transfer batches."""
    if args.batches:
        return maintenance.purge_batches_by_id(warehouse, args.batches)
    return (
        maintenance.purge_all(warehouse)
        if args.all
        else maintenance.purge_partial_batches(warehouse)
    )


@command("batch", "folder")
def reload(warehouse: Warehouse, args: Arguments) -> object:
    """Delete one bronze transfer batch and reload its source file."""
    _, load_result = maintenance.purge_and_reload(warehouse, [args.batch], args.folder)
    return load_result


@command("--rates")
def propagate_purge(warehouse: Warehouse, args: Arguments) -> object:
    """Delete purged batches' transfers from silver and restore the duplicates they superseded."""
    with audited(warehouse, "propagate_purge", run := Run()):
        run.rows_processed = silver.propagate_purge(
            warehouse, _load_rates(warehouse, args)
        )
    return run


@command("--output")
def runs(warehouse: Warehouse, _: Arguments) -> object:
    """List the audited runs, newest first."""
    return get_current_runs(warehouse.run_events.read()).orderBy(
        "run_id", ascending=False
    )


@command("--rates")
def build_silver(warehouse: Warehouse, args: Arguments) -> object:
    """Rebuild the silver tables by cleaning all bronze data."""
    with audited(warehouse, "clean_transactions", run := Run()):
        result = silver.rebuild_from_bronze(warehouse, _load_rates(warehouse, args))
        run.rows_processed, run.rows_failed = result.raw_rows, result.failed_rows
    return result


@command("--rates")
def merge_batches(warehouse: Warehouse, args: Arguments) -> object:
    """Merge the new bronze batches into silver."""
    with audited(warehouse, "merge_new_batches", run := Run()):
        run.rows_processed = silver.merge_new_batches(
            warehouse, _load_rates(warehouse, args)
        )
    return run


@command("--offset", "--limit", "--output")
def page(warehouse: Warehouse, args: Arguments) -> object:
    """List one page of silver rows, ordered by transaction ID."""
    return pages.page(
        warehouse.silver.read(), "transaction_id", args.offset, args.limit
    )


@command()
def build_gold(warehouse: Warehouse, _: Arguments) -> object:
    """Compute model features for all silver transfers."""
    with audited(warehouse, "build_features", run := Run()):
        run.rows_processed = gold.build_gold(warehouse)
    return run


@command()
def update_features(warehouse: Warehouse, _: Arguments) -> object:
    """Update profiles, velocity features, edges and ranks from new silver loads."""
    with audited(warehouse, "update_features", run := Run()):
        gold.update_features(warehouse)
    return run


@command()
def refresh_snapshot(warehouse: Warehouse, _: Arguments) -> object:
    """Store the ranks, high-value threshold and amount counts that the scoring stream reads."""
    with audited(warehouse, "refresh_snapshot", run := Run()):
        snapshots.refresh_snapshot(warehouse)
    return run


@command("--recipes", "--threshold", "--features")
def train(warehouse: Warehouse, args: Arguments) -> object:
    """Train the classifiers and publish the best model."""
    trainers = [RECIPE_BY_NAME[name] for name in args.recipes]
    features_df = args.features and read_features(warehouse.spark, args.features)
    with audited(warehouse, "train_models", Run()):
        return training.train_and_select(
            warehouse, trainers, args.threshold, features_df
        )


@command("--output")
def refit(warehouse: Warehouse, _: Arguments) -> object:
    """Fit the logistic model on all labelled transfers and store it as a table."""
    training.refit_scoring_model(warehouse)
    return warehouse.scoring_model.read()


@command("--output")
def cross_validate(warehouse: Warehouse, _: Arguments) -> object:
    """Evaluate the logistic model with five-fold cross-validation."""
    return validation.cross_validate(warehouse.gold.read())


@command("--output")
def compare(warehouse: Warehouse, _: Arguments) -> object:
    """Compare test metrics for the published model and the other models in its training run."""
    saved_training, _ = registry.published(warehouse)
    return monitoring.summarise_documents(warehouse.spark, saved_training.folder())


@command("--output")
def trainings(warehouse: Warehouse, _: Arguments) -> object:
    """List the models from all training runs with their settings and metrics, newest first."""
    return (
        registry.read_training_log(warehouse)
        .drop("parameters")
        .orderBy("training_no", ascending=False)
    )


@command("--model-name", "--output")
def report(warehouse: Warehouse, args: Arguments) -> object:
    """Show the saved classification report and curves for a model in the published training run."""
    saved_training, _ = registry.published(warehouse)
    return monitoring.model_report(
        warehouse.spark, saved_training.folder(), args.model_name
    )


@command("--top", "--output")
def importances(warehouse: Warehouse, args: Arguments) -> object:
    """List the published model's top features by importance."""
    saved_training, _ = registry.published(warehouse)
    return saved_training.top_features(args.top)


@command("--model", "--threshold")
def score(warehouse: Warehouse, args: Arguments) -> object:
    """Score every gold row and write the results to the predictions table."""
    with audited(warehouse, "score_transactions", run := Run()):
        run.rows_processed = scoring.score_gold(
            warehouse, _load_model(warehouse, args), args.threshold
        )
    return run


@command("requests", "--model", "--output")
def answer(warehouse: Warehouse, args: Arguments) -> object:
    """Process the scoring requests that have no response yet."""
    requests_df = Table(warehouse.spark, args.requests, SCORE_REQUESTS).read()
    scoring.answer_requests(warehouse, requests_df, _load_model(warehouse, args))
    return warehouse.responses.read()


@command("--output")
def monitor(warehouse: Warehouse, _: Arguments) -> object:
    """Update the performance history, the drift table and the dashboard documents."""
    with audited(warehouse, "monitor", Run()):
        return monitoring.update_all(warehouse)


@command("folder", "--interval")
def stream_load(warehouse: Warehouse, args: Arguments) -> None:
    """Load transfer files into bronze as they land."""
    streaming_ingest.start_ingestion_stream(
        warehouse, args.folder, args.interval
    ).awaitTermination()


@command("--rates", "--interval")
def stream_clean(warehouse: Warehouse, args: Arguments) -> None:
    """Clean new bronze rows and stream them into silver."""
    inputs = warehouse.raw_transactions, _load_rates(warehouse, args)
    streaming_ingest.start_cleaning_stream(
        warehouse, *inputs, args.interval
    ).awaitTermination()


@command("--rates", "--threshold", "--interval")
def stream_score(warehouse: Warehouse, args: Arguments) -> None:
    """Clean and score new bronze rows with current profiles, ranks and the published model."""
    inputs = warehouse.raw_transactions, _load_rates(warehouse, args), args.threshold
    streaming_scoring.start_live_scoring(
        warehouse, *inputs, args.interval
    ).awaitTermination()


@command("requests", "--model", "--interval")
def stream_answer(warehouse: Warehouse, args: Arguments) -> None:
    """Process scoring requests as they arrive."""
    inputs = Table(warehouse.spark, args.requests, SCORE_REQUESTS), _load_model(
        warehouse, args
    )
    streaming_scoring.start_answering(
        warehouse, *inputs, args.interval
    ).awaitTermination()


@command("--interval")
def stream_velocity(warehouse: Warehouse, args: Arguments) -> None:
    """Compute velocity features for new silver transfers."""
    aggregates.start_velocity_stream(
        warehouse, warehouse.silver, args.interval
    ).awaitTermination()


@command("--interval")
def stream_volume(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally update each sender's daily volume from silver."""
    aggregates.start_daily_volume_stream(
        warehouse, warehouse.silver, args.interval
    ).awaitTermination()


@command("log", "--interval")
def stream_alerts(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally update each sender's daily alert counts from a prediction log."""
    inputs = Table(warehouse.spark, args.log, PREDICTION_LOG), warehouse.silver.read()
    aggregates.start_alert_counts_stream(
        warehouse, *inputs, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    module_name, _, function_name = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"txrisk.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise InvalidInputError(
            f"There is no query {args.name} in txrisk.queries."
        ) from None
    return query(spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Transaction-risk analytics."
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of exported tables."
    )
    query_parser.add_argument(
        "name", help="module and function, such as cleaning.top_senders"
    )
    query_parser.add_argument("data_dir", help="folder of <table>.parquet files")
    query_parser.add_argument("--output", **OPTIONS["--output"])
    return parser


def _output_result(result: object, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
        print(
            f"At most {MAX_DISPLAY_ROWS} rows are shown; --output writes all of them."
        )
    elif isinstance(result, list):
        print("\n".join(map(str, result)) or "Nothing to do.")
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    spark = build_session(f"txrisk {args.command}")
    try:
        if args.command == "query":
            _output_result(_run_query(spark, args), args.output)
        else:
            handler, _ = COMMANDS[args.command]
            _output_result(handler(Warehouse(spark, args.warehouse), args), args.output)
    except TxRiskError as error:
        print(f"txrisk: {error}", file=sys.stderr)
        return 1
    return 0
