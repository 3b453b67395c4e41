"""The layout of an output folder.

- `exports/`: files for the tenants, one folder each;
- `tables/`: Parquet tables that later runs read and update;
- `reports/`: CSV reports of what each run skipped;
- `runs/`: start and completion markers for resumable runs;
- `streams/`: the checkpoints and tables of each stream.
"""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.tenant_ids import tenant_bucket
from tillcast.functions.timeparts import daypart_index
from tillcast.operators.model_audit import MODEL_KEY
from tillcast.sources import schemas
from tillcast.sources.bills_table import BillsTable
from tillcast.sources.deliveries import DeliveryStore
from tillcast.sources.model_store import ModelStore
from tillcast.sources.runs import generate_timestamped_name, resumable_run
from tillcast.sources.tenant_folders import TenantCsv, TenantTable, create_csv_writer
from tillcast.sources.upsert_table import UpsertTable
from tillcast.workspace import generate_scratch_path

logger = logging.getLogger(__name__)


class Outputs:
    """All job outputs. `folder` defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or generate_scratch_path(spark, "output")).rstrip("/")
        logger.info("Output folder: %s", self.folder)

        daypart_order = daypart_index(col("daypart"))
        self.daily_sales = self._csv("daily_sales", schemas.DAILY_SALES, "date")
        self.sales_features = self._csv(
            "sales_features", schemas.SALES_FEATURES, "date"
        )
        self.sales_forecast = self._csv(
            "sales_forecast", schemas.SALES_FORECAST, "date"
        )
        self.staffing_plan = self._csv(
            "staffing_plan", schemas.STAFFING_PLAN, "date", daypart_order
        )
        self.deliveries = DeliveryStore(spark, self.export_path("tenants"))

        tables_dir = f"{self.folder}/tables"
        self.models = ModelStore(spark, f"{tables_dir}/models")
        self.merged_bills = BillsTable(spark, f"{tables_dir}/merged_bills")
        self.landed_bills = TenantTable(
            spark, f"{tables_dir}/landed_bills", schemas.BILLS
        )
        self.exported_bills = TenantTable(
            spark, f"{tables_dir}/exported_bills", schemas.EXPORTED_BILLS
        )
        self.all_bills = TenantTable(
            spark, f"{tables_dir}/all_bills", schemas.CONSOLIDATED_BILLS
        )

        def make_table(name: str, schema: schemas.Schema, *keys: str) -> UpsertTable:
            return UpsertTable(spark, f"{tables_dir}/{name}", schema, keys)

        def make_bucketed_table(
            name: str, schema: schemas.Schema, *keys: str
        ) -> UpsertTable:
            return UpsertTable(
                spark, f"{tables_dir}/{name}", schema, keys, tenant_bucket()
            )

        self.daily_totals = make_bucketed_table(
            "daily_totals", schemas.DAILY_TOTALS, *schemas.DAY
        )
        self.feature_rows = make_bucketed_table(
            "feature_rows", schemas.SALES_FEATURES, *schemas.DAY
        )
        self.shift_counts = make_bucketed_table(
            "shift_counts", schemas.SHIFT_COUNTS, *schemas.SHIFT
        )
        self.issued = make_bucketed_table(
            "issued_predictions", schemas.ISSUED_FORECASTS, *schemas.FORECAST_ISSUE_KEY
        )
        self.issue_scores = make_bucketed_table(
            "prediction_scores",
            schemas.ISSUED_FORECAST_SCORES,
            *schemas.FORECAST_ISSUE_KEY,
        )
        self.rejected = make_table(
            "rejected_lines", schemas.REJECTED_LINES, "file_name", "line_id"
        )
        self.replanned = make_table(
            "replanned_tenants", {"client_id": "string"}, "client_id"
        )
        self.sketches = make_table(
            "monthly_sketches", schemas.MONTHLY_SKETCHES, "client_id", "month"
        )
        self.shared_models = make_table("shared_models", schemas.SHARED_MODELS, "task")
        self.networks = make_table("networks", schemas.NETWORKS, "task")
        self.training_metrics = make_table(
            "training_metrics", schemas.TRAINING_METRICS, *MODEL_KEY
        )
        self.retraining_log = make_table(
            "retraining_log", schemas.RETRAINING_LOG, "run_id", *MODEL_KEY
        )
        self.run_log = make_table(
            "planning_log", schemas.PLANNING_LOG, "run_id", "client_id", "job"
        )

    def study_models(self, name: str) -> ModelStore:
        """Return an isolated model store for a study, never used to serve forecasts or plans."""
        return ModelStore(self.spark, f"{self.folder}/tables/studies/{name}")

    def run(
        self, job: str, tenants: Sequence[str] | None, run_id: str | None = None
    ) -> AbstractContextManager[str]:
        """Return a context manager that yields `run_id` if given, or starts or resumes a run."""
        if run_id:
            return nullcontext(run_id)
        return resumable_run(self.spark, f"{self.folder}/runs/{job}", tenants)

    def export_path(self, name: str) -> str:
        """Return the path of a folder under `exports/`."""
        return f"{self.folder}/exports/{name}"

    def stream_path(self, name: str) -> str:
        """Return the path of a folder under `streams/`."""
        return f"{self.folder}/streams/{name}"

    def report(self, name: str, df: DataFrame) -> None:
        """Write a CSV report to a new timestamped folder, preserving earlier reports."""
        path = f"{self.folder}/reports/{name}/{generate_timestamped_name()}"
        create_csv_writer(df).save(path)
        logger.info("Report: %s", path)

    def _csv(
        self, name: str, schema: schemas.Schema, *sort_cols: Column | str
    ) -> TenantCsv:
        return TenantCsv(self.spark, self.export_path(name), schema, sort_cols)
