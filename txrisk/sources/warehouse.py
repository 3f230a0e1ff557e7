"""Locations and partitioning of the tables in the bronze, silver, gold and audit layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from txrisk import schemas
from txrisk.runtime import create_scratch_dir
from txrisk.sources import filesystem
from txrisk.sources.tables import MergeOnReadTable, Partitioning, Table

# Silver is appended to in numbered loads. A full build or an imported history is load 0.
BASE_LOAD = 0
IDS_PER_PARTITION = 100_000_000

BY_BATCH = Partitioning("batch", "string", filesystem.safe_name_sql("batch_id"))
BY_VERSION = Partitioning(
    "version", "string", filesystem.safe_name_sql("model_version")
)
BY_LOAD = Partitioning("load_no", "bigint")
BY_DELIVERY = Partitioning("delivery_no", "bigint")
BY_JOB = Partitioning("job_name", "string")
BY_INCREMENT = Partitioning("increment", "bigint", schemas.LAST_INCREMENT)
BY_SENDER = Partitioning("bucket", "bigint", "pmod(xxhash64(from_account), 16)")
# Partition sequential run ids in ranges of one million, and nanosecond timestamp ids by day.
BY_RUN = Partitioning(
    "id_range", "bigint", "run_id div if(run_id < 1e18, 1000000, 86400000000000)"
)
# For tables where every update affects the whole table, which is overwritten as one partition.
SINGLE_PARTITION = Partitioning("part", "bigint", "0")

LOAD_FIELD = {"load_no": "bigint"}
DELIVERY_FIELD = {"delivery_no": "bigint"}
INCREMENT_FIELD = {schemas.LAST_INCREMENT: "bigint"}
COMPUTED_AT_FIELD = {"computed_at": "timestamp_ntz"}
SENDER_TIME_FIELDS = {**schemas.SENDER_DAY, "transaction_hour": "int"}


def partition_by_week(date_column: str) -> Partitioning:
    """Partition by the week of ``date_column``, using its Monday as the partition value."""
    return Partitioning("week", "date", f"trunc({date_column}, 'week')")


def partition_by_id_range(id_column: str) -> Partitioning:
    """Partition by ranges of a sequential id, so that recent rows are co-located."""
    return Partitioning("id_range", "bigint", f"{id_column} div {IDS_PER_PARTITION}")


class Warehouse:
    """All tables, models and stream checkpoints under one ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._declare_bronze()
        self._declare_silver()
        self._declare_features()
        self._declare_scores()
        self._declare_monitoring()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new scratch directory."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def folder(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return filesystem.join(self.root, *parts)

    def create_tables(self) -> None:
        """Create any missing tables of the pipeline from file ingestion to predictions."""
        bronze_tables = [self.raw_transactions, self.raw_accounts]
        for table in [
            *bronze_tables,
            self.silver,
            self.gold,
            self.predictions,
            self.run_events,
        ]:
            table.create()

    def running_features(self) -> list[Table]:
        """Return the tables that are only valid while their source silver loads are unchanged."""
        return [
            self.feature_log,
            self.profiles,
            self.counterparties,
            self.edges,
            self.velocity,
        ]

    def _journal(
        self, name: str, columns: schemas.Columns, keys: Sequence[str]
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, self.folder(name), columns | INCREMENT_FIELD, BY_INCREMENT, keys
        )

    def _table(
        self,
        name: str,
        columns: schemas.Columns,
        partitioning: Partitioning | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.folder(name), columns, partitioning, tuple(keys))

    def _declare_bronze(self) -> None:
        quarantine_columns = {
            **schemas.RAW_LINES,
            "reason": "string",
            **schemas.INGESTION_METADATA,
        }
        self.raw_transactions = self._table(
            "bronze/raw_transactions", schemas.RAW_TRANSACTIONS, BY_BATCH
        )
        self.raw_accounts = self._table(
            "bronze/raw_accounts", schemas.RAW_ACCOUNTS, BY_BATCH
        )
        self.transaction_quarantine = self._table(
            "bronze/transaction_quarantine", quarantine_columns, BY_BATCH
        )
        self.account_quarantine = self._table(
            "bronze/account_quarantine", quarantine_columns, BY_BATCH
        )

    def _declare_silver(self) -> None:
        self.silver = self._table(
            "silver/processed_transactions", schemas.SILVER_TRANSACTIONS, BY_LOAD
        )
        self.unconvertible = self._table(
            "silver/unconvertible_transactions",
            {
                "raw_id": "bigint",
                "txn_timestamp": "timestamp_ntz",
                **schemas.CLEANED_FIELDS,
            },
            SINGLE_PARTITION,
        )
        self.load_dates = self._table(
            "silver/load_dates", LOAD_FIELD | {"days": "array<int>"}
        )
        self.accounts = self._table(
            "silver/processed_accounts",
            schemas.PROCESSED_ACCOUNTS,
            SINGLE_PARTITION,
            ["account_id"],
        )
        self.distinct_transactions = self._table(
            "silver/distinct_transactions",
            schemas.RAW_TRANSACTIONS | DELIVERY_FIELD,
            BY_DELIVERY,
        )

    def _declare_features(self) -> None:
        sender_key = ["from_account"]
        sender_day_key = list(schemas.SENDER_DAY)
        by_week = partition_by_week("transaction_date")
        velocity_columns = {**SENDER_TIME_FIELDS, **schemas.VELOCITY_FEATURES}
        self.gold = self._table("gold/features", schemas.GOLD_FEATURES, BY_LOAD)
        self.profiles = self._journal(
            "gold/account_profiles",
            {
                **schemas.ACCOUNT_PROFILES,
                **schemas.SENDER_TOTALS,
                "first_load": "bigint",
            },
            sender_key,
        )
        self.counterparties = self._table(
            "gold/counterparties", schemas.ACCOUNT_PAIR | LOAD_FIELD, BY_LOAD
        )
        self.edges = self._table("gold/edges", schemas.EDGES | LOAD_FIELD, BY_LOAD)
        self.ranks = self._table(
            "gold/account_ranks",
            schemas.ACCOUNT_RANKS | {"is_new": "boolean"},
            SINGLE_PARTITION,
        )
        self.velocity = self._table(
            "gold/velocity",
            {
                **LOAD_FIELD,
                "row_id": "bigint",
                **velocity_columns,
                "changed_by_load": "bigint",
            },
            by_week,
            ["load_no", "row_id"],
        )
        self.arrival_velocity = self._table(
            "gold/arrival_velocity",
            {
                "transaction_id": "bigint",
                **velocity_columns,
                "is_late": "boolean",
                **DELIVERY_FIELD,
            },
            BY_DELIVERY,
        )
        self.sender_clocks = self._journal(
            "gold/sender_clocks",
            {"from_account": "string", "last_hour": "bigint"},
            sender_key,
        )
        self.sender_days = self._table(
            "gold/sender_days",
            schemas.SENDER_DAY | {"day_count": "bigint"},
            by_week,
            sender_day_key,
        )
        self.daily_volume = self._table(
            "gold/daily_volume",
            schemas.DAILY_VOLUME | INCREMENT_FIELD,
            by_week,
            sender_day_key,
        )

    def _declare_scores(self) -> None:
        request_columns = {
            name: sql_type
            for name, sql_type in schemas.SCORE_REQUESTS.items()
            if name != "payload"
        }
        self.scoring_model = self._table("gold/scoring_model", schemas.SCORING_MODEL)
        self.model_runs = self._table("gold/model_runs", schemas.MODEL_RUNS)
        self.published_models = self._table(
            "gold/published_models",
            {
                "publication_id": "bigint",
                "training_id": "bigint",
                "model_name": "string",
            },
        )
        self.predictions = self._table(
            "gold/predictions", schemas.PREDICTIONS, BY_VERSION
        )
        self.latest_predictions = self._table(
            "gold/latest_predictions",
            schemas.PREDICTIONS,
            partition_by_id_range("transaction_id"),
            ["model_version", "transaction_id"],
        )
        self.rejected_predictions = self._table(
            "gold/rejected_predictions",
            schemas.PREDICTION_LOG | {"reason": "string"},
            partition_by_id_range("prediction_id"),
            ["prediction_id"],
        )
        self.arrival_predictions = self._table(
            "gold/arrival_predictions",
            {"raw_id": "bigint", "transaction_id": "bigint", "model_version": "string"}
            | schemas.DECISION
            | LOAD_FIELD,
            BY_LOAD,
        )
        self.valid_requests = self._table(
            "gold/valid_requests",
            request_columns | dict.fromkeys(schemas.MODEL_FEATURES, "double"),
        )
        self.rejected_requests = self._table(
            "gold/rejected_requests",
            schemas.SCORE_REQUESTS | {"broken_fields": "string"},
        )
        self.responses = self._table(
            "gold/responses", schemas.SCORE_RESPONSES | DELIVERY_FIELD, BY_DELIVERY
        )
        self.request_quarantine = self._table(
            "gold/request_quarantine",
            {**self.rejected_requests.columns, **DELIVERY_FIELD},
            BY_DELIVERY,
        )

    def _declare_monitoring(self) -> None:
        self.performance_history = self._table(
            "gold/performance_history",
            schemas.PERFORMANCE_HISTORY | COMPUTED_AT_FIELD,
            SINGLE_PARTITION,
            ["model_version", "evaluation_date"],
        )
        self.feature_drift = self._table(
            "gold/feature_drift",
            schemas.FEATURE_DRIFT | COMPUTED_AT_FIELD,
            SINGLE_PARTITION,
            ["feature_name", "evaluation_date"],
        )
        by_week = partition_by_week("alert_date")
        self.alerts = self._table(
            "gold/alerts", schemas.ALERTS, by_week, ["transaction_id", "alert_date"]
        )
        self.alert_counts = self._table(
            "gold/alert_counts", schemas.ALERT_COUNTS, by_week
        )
        file_columns = dict.fromkeys(
            ["file_name", "file_path", "file_version"], "string"
        )
        self.run_events = self._table(
            "audit/run_events", schemas.RUN_EVENTS | file_columns, BY_JOB
        )
        self.run_audit = self._table(
            "audit/runs", schemas.RUN_AUDIT, BY_RUN, ["run_id"]
        )
        log_columns = {
            "job_name": "string",
            "input": "string",
            "merged_at": "timestamp_ntz",
        }
        self.merge_log = self._table("audit/merged_inputs", log_columns, BY_JOB)
        self.feature_log = self._table("audit/followed_loads", log_columns, BY_JOB)
