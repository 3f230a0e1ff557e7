"""Scheduler entry points: the full pipeline and the incremental refresh between full runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.risk import DEFAULT_THRESHOLD, validate_threshold
from txrisk.models.classifiers import TRAINERS, Recipe
from txrisk.models.registry import serving_model
from txrisk.models.scorer import Scorer
from txrisk.operators.runs import SUCCESS
from txrisk.plans import gold, ingest, scoring, silver, training
from txrisk.plans.audit import Run, audited
from txrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# (rows_processed, rows_failed) for a stage; the processed count includes failed rows.
RowCounts = tuple[int, int]


def run_full_pipeline(
    warehouse: Warehouse,
    run_name: str,
    transactions_dir: str,
    accounts_dir: str,
    rates_df: DataFrame,
    trainers: Sequence[Recipe] = TRAINERS,
) -> list[str]:
    """Ingest both feeds, rebuild silver and gold, train, and score all transfers with the best model.

    Each stage reads the persisted output of earlier stages and is logged under ``run_name`` (e.g.
    the business date). Rerunning with the same name resumes from the first stage that has not
    succeeded. Returns the names of the stages run by this call.
    """

    def ingest_accounts() -> RowCounts:
        return _sum_row_counts(ingest.load_accounts(warehouse, accounts_dir))

    def ingest_transactions() -> RowCounts:
        return _sum_row_counts(ingest.load_transactions(warehouse, transactions_dir))

    def clean_transactions() -> RowCounts:
        report = silver.rebuild_from_bronze(warehouse, rates_df)
        return report.raw_rows, report.failed_rows

    def build_features() -> RowCounts:
        return gold.build_gold(warehouse), 0

    def train_models() -> RowCounts:
        model_entry = training.train_and_select(warehouse, trainers)[0]
        return model_entry["train_rows"] + model_entry["test_rows"], 0

    def score_transactions() -> RowCounts:
        return (
            scoring.score_gold(warehouse, serving_model(warehouse), round_first=True),
            0,
        )

    stages = [
        ingest_accounts,
        ingest_transactions,
        clean_transactions,
        build_features,
        train_models,
        score_transactions,
    ]
    warehouse.create_tables()
    completed_stages = _get_completed_stages(warehouse, run_name)
    pending_stages = list(
        dropwhile(lambda stage: stage.__name__ in completed_stages, stages)
    )
    for stage in pending_stages:
        log.info("Starting stage %s of %s", stage.__name__, run_name)
        with audited(warehouse, stage.__name__, run := Run(batch_id=run_name)):
            run.rows_processed, run.rows_failed = stage()
    return [stage.__name__ for stage in pending_stages]


def refresh_and_score(
    warehouse: Warehouse,
    rates_df: DataFrame,
    model: Scorer,
    threshold: float = DEFAULT_THRESHOLD,
) -> int:
    """Merge new bronze batches into silver, rebuild gold and score the new transfers.

    Pending work is derived from table state, so the job is idempotent: safe to retry after an
    interruption and a no-op once complete. Returns the number of transfers scored.
    """
    validate_threshold(threshold)
    silver.merge_new_batches(warehouse, rates_df)
    unscored_df, _ = scoring.unscored(warehouse, warehouse.silver.create(), model)
    if unscored_df.isEmpty():
        return 0
    gold.build_gold(warehouse)
    return scoring.score_new_transfers(warehouse, model, threshold)


def _sum_row_counts(runs: Sequence[Run]) -> RowCounts:
    return sum(run.rows_processed for run in runs), sum(run.rows_failed for run in runs)


def _get_completed_stages(warehouse: Warehouse, run_name: str) -> set[str]:
    events_df = warehouse.run_events.read()
    succeeded_df = events_df.filter(
        (F.col("batch_id") == run_name) & (F.col("run_status") == SUCCESS)
    )
    return set(succeeded_df.agg(F.collect_set("job_name")).first()[0])
