"""Resumable nightly pipelines for sales and demand training, forecasting and staff planning."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.models.estimators import EstimatorFactory
from tillcast.models.scoring import DEMAND, SALES, demand_scorer, sales_scorer
from tillcast.operators.activity import to_bill_activity, filter_operating_hours
from tillcast.operators.demand import aggregate_shift_demand
from tillcast.operators.forecast import latest_origins
from tillcast.operators.model_audit import MODEL_KEY, explode_tasks
from tillcast.operators.predictions import both_predictions, listed_predictions
from tillcast.operators.relational import filter_by_tenants
from tillcast.operators.roster import DONE, SKIPPED, job_outcomes
from tillcast.operators.sales import daily_totals
from tillcast.operators.staff import aggregate_sales_and_staff, summarize_workforce
from tillcast.plans import steps
from tillcast.sources.database import Database
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.sources.tenant_folders import TenantCsv
from tillcast.workspace import materialize

logger = logging.getLogger(__name__)

_EXTRACT = "bills_extract"


def planning_run(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    estimator: EstimatorFactory | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Train and deliver both models, forecast sales and plan staff for all selected tenants.

    After each job, every tenant's outcome is logged: `done`, with the row count read back from its
    output, or `skipped` for insufficient history or a failed regressor. Without a `run_id`, the
    last unfinished run is resumed regardless of its date, skipping work that is already logged.
    If `database` is given, the first job extracts the bills from it. Returns the run log.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    with outputs.run("planning_run", inputs.source.tenants, run_id) as active_run_id:
        run = _PlanningRun(
            inputs,
            outputs,
            active_run_id,
            estimator,
            database,
            extracts=database is not None,
        )
        run.complete_all()
    return run.outcomes()


def source_to_plan_run(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    estimator: EstimatorFactory | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the full pipeline, writing models, reports, forecast and plan to each tenant's folder.

    Bills are first extracted from `database`, or from the source files if it is omitted. Later
    steps read only the landed copy. The forecast and plan use the delivered model files, which
    validates those files. A restart resumes the last unfinished run. Returns this run's outputs
    per selected tenant and task, read back from the tenant's folder.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    with outputs.run("source_to_plan_run", inputs.source.tenants) as active_run_id:
        run = _DeliveryRun(
            inputs, outputs, active_run_id, estimator, database, extracts=True
        )
        run.complete_all()
        return materialize(run.delivered())


@dataclass
class _PlanningRun:
    """State of one run: its log and the lazily aggregated history shared by its jobs.

    Each job takes its pending tenants and returns their outcomes. If this run cannot train a
    tenant's model, it does not fall back to an older one.
    """

    inputs: Inputs
    outputs: Outputs
    run_id: str
    estimator: EstimatorFactory | None
    database: Database | None
    extracts: bool

    @cached_property
    def tenants(self) -> DataFrame:
        extracted_tenants = self.logged(_EXTRACT).select("client_id")
        is_resumed = self.extracts and not extracted_tenants.isEmpty()
        return materialize(extracted_tenants if is_resumed else self.inputs.selected)

    @cached_property
    def history(self) -> DataFrame:
        if not self.extracts:
            return materialize(aggregate_sales_and_staff(self.inputs.activity))
        bills = self.inputs.prepare(
            self.outputs.landed_bills.read(self.inputs.source.tenants)
        )
        return materialize(aggregate_sales_and_staff(to_bill_activity(bills)))

    @cached_property
    def daily(self) -> DataFrame:
        return materialize(daily_totals(self.history))

    @cached_property
    def demand(self) -> DataFrame:
        return materialize(aggregate_shift_demand(self.history))

    def models(self, task: str) -> DataFrame:
        return self.outputs.models.published_by(self.run_id, task)

    def export(self, task: str) -> TenantCsv:
        return (
            self.outputs.sales_forecast if task == SALES else self.outputs.staffing_plan
        )

    def outcomes(self) -> DataFrame:
        run_log = (
            self.outputs.run_log.read()
            .filter(col("run_id") == self.run_id)
            .drop("run_id")
        )
        return self.inputs.restrict(run_log)

    def logged(self, job: str) -> DataFrame:
        return self.outcomes().filter(col("job") == job)

    def complete_all(self) -> None:
        if self.extracts:
            self.complete(_EXTRACT, self.extract)
        self.complete("sales_training", self.train_sales)
        self.complete("sales_forecast", self.forecast_sales)
        self.complete("demand_training", self.train_demand)
        self.complete("staffing_plan", self.plan_staff)

    def complete(self, job_name: str, job: Callable[[DataFrame], DataFrame]) -> None:
        pending = materialize(
            self.tenants.join(self.logged(job_name), "client_id", "left_anti")
        )
        if pending.isEmpty():
            logger.info("Run %s has nothing left to do for %s", self.run_id, job_name)
            return
        run_metadata = {"run_id": lit(self.run_id), "job": lit(job_name)}
        self.outputs.run_log.upsert(job(pending).withColumns(run_metadata))

    def extract(self, tenants: DataFrame) -> DataFrame:
        landed_bills = self.outputs.landed_bills
        missing = tenants.limit(0)
        if self.database is None:
            steps.land_bills(self.inputs.bills, tenants, self.outputs)
        else:
            tenants_with_table = steps.land_tables(self.database, tenants, self.outputs)
            missing = tenants.join(tenants_with_table, "client_id", "left_anti")
            landed_bills.replace(missing.limit(0), emptied=missing)
            self.outputs.report("missing_tables", missing)
        counts = (
            landed_bills.read(self.inputs.source.tenants).groupBy("client_id").count()
        )
        statuses = tenants.join(
            missing.withColumn("status", lit(SKIPPED)), "client_id", "left"
        )
        outcomes = statuses.join(
            counts.withColumnRenamed("count", "output_rows"), "client_id", "left"
        )
        return (
            outcomes.select("client_id", "status", "output_rows").fillna(DONE).fillna(0)
        )

    def train_sales(self, tenants: DataFrame) -> DataFrame:
        daily = filter_by_tenants(self.daily, tenants)
        steps.train_sales(
            daily, tenants, self.outputs, self.estimator, run_id=self.run_id
        )
        return job_outcomes(
            tenants, daily, self.outputs.models.published_by(self.run_id, SALES)
        )

    def forecast_sales(self, tenants: DataFrame) -> DataFrame:
        scorer = sales_scorer(self.models(SALES), self.estimator is not None)
        origins = scorer.attach(latest_origins(filter_by_tenants(self.daily, tenants)))
        predictions = steps.issue_forecast(origins, scorer, self.export(SALES))
        return job_outcomes(
            tenants, self.daily, self.export(SALES).read_of(predictions)
        )

    def train_demand(self, tenants: DataFrame) -> DataFrame:
        demand = filter_by_tenants(self.demand, tenants)
        steps.train_demand(demand, tenants, self.outputs, self.estimator, self.run_id)
        return job_outcomes(
            tenants, demand, self.outputs.models.published_by(self.run_id, DEMAND)
        )

    def plan_staff(self, tenants: DataFrame) -> DataFrame:
        scorer = demand_scorer(self.models(DEMAND))
        workforces = filter_by_tenants(
            summarize_workforce(filter_operating_hours(self.history)), tenants
        )
        workforces_with_model = materialize(scorer.attach(workforces))
        steps.issue_plan(workforces_with_model, scorer.prediction, self.export(DEMAND))
        return job_outcomes(
            tenants, self.demand, self.export(DEMAND).read_of(workforces_with_model)
        )


class _DeliveryRun(_PlanningRun):
    """A run that scores with the model files in each tenant's folder and writes results there."""

    def models(self, task: str | None = None) -> DataFrame:
        delivered_models = self.outputs.deliveries.models_of(self.tenants, task)
        return delivered_models.filter(col("run_id") == self.run_id)

    def export(self, task: str) -> TenantCsv:
        return (
            self.outputs.deliveries.forecast
            if task == SALES
            else self.outputs.deliveries.plan
        )

    def delivered(self) -> DataFrame:
        forecast, plan = (
            self.export(task).read_of(self.logged(job).filter(col("status") == DONE))
            for task, job in ((SALES, "sales_forecast"), (DEMAND, "staffing_plan"))
        )
        model_reports = self.models().join(
            self.outputs.deliveries.reports(self.tenants), MODEL_KEY
        )
        return (
            self.logged(_EXTRACT)
            .select("client_id", explode_tasks(), col("output_rows").alias("bill_rows"))
            .join(
                model_reports.select(*MODEL_KEY, "train_rows", "mae", "report"),
                MODEL_KEY,
                "left",
            )
            .join(
                listed_predictions(both_predictions(forecast, plan)), MODEL_KEY, "left"
            )
            .fillna({"output_rows": 0})
        )
