"""Jobs that aggregate demand by daypart, train demand models and build staffing plans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.staffing import MIN_STAFF
from tillcast.models.estimators import EstimatorFactory
from tillcast.models.scoring import DEMAND, demand_scorer
from tillcast.operators import demand, staff, staffing
from tillcast.operators.activity import SHIFT_KEYS, filter_operating_hours
from tillcast.operators.forecast import forecast_sales
from tillcast.operators.holdout import HOLDOUT_DATES, HORIZON_DAYS, split_holdout
from tillcast.operators.relational import filter_by_tenants
from tillcast.operators.roster import NO_DEMAND, roster, served, skipped
from tillcast.operators.sales import daily_totals
from tillcast.plans import steps
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.workspace import materialize, meanwhile


def demand_training(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    estimator: EstimatorFactory | None = None,
) -> DataFrame:
    """Train, evaluate and publish a demand model for each selected tenant with at least 8 dates.

    Delivers each tenant's model and six-line accuracy report, and reports skipped tenants.
    Returns the holdout week with the published model's predictions and six evaluation metrics.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    history = filter_by_tenants(inputs.demand, inputs.selected)
    return steps.train_demand(history, inputs.selected, outputs, estimator)


def staffing_plan(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    buffer: float = 1.0,
    min_staff: int = MIN_STAFF,
) -> DataFrame:
    """Plan next week's staffing per daypart with each selected tenant's published model.

    Predicted bills are divided by the daypart's typical bills per employee, multiplied by
    `buffer`, rounded up, and clamped between `min_staff` and the tenant's headcount. The result is
    null for a daypart that no known employee has worked. Exports a CSV file per tenant and reports
    tenants skipped for having no demand or no usable model.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    scorer = inputs.demand_scorer
    workforces = staff.summarize_workforce(inputs.employee_shifts)
    tenants = materialize(roster(inputs.selected, workforces, NO_DEMAND, scorer.models))
    with meanwhile(
        spark, partial(outputs.report, "staffing_plan_skipped", skipped(tenants))
    ):
        plan = steps.issue_plan(
            served(tenants),
            scorer.prediction,
            outputs.staffing_plan,
            horizon,
            buffer,
            min_staff,
        )
    return plan.select(*staffing.PLAN_COLUMNS)


def staffing_train_and_plan(
    spark: SparkSession,
    source: Source | str,
    output_dir: str | None = None,
    *,
    estimator: EstimatorFactory | None = None,
    holdout: int = HOLDOUT_DATES,
    horizon: int = HORIZON_DAYS,
    buffer: float = 1.0,
    min_staff: int = MIN_STAFF,
) -> DataFrame:
    """Train and publish each selected tenant's demand model, then reload it and plan staffing.

    As in `demand_training`, the last `holdout` dates are held out. Pass 0 to train on all history.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    shifts = materialize(inputs.employee_shifts)
    examples = split_holdout(
        filter_by_tenants(demand.aggregate_shift_demand(shifts), inputs.selected),
        holdout,
    )
    scorer = demand_scorer(steps.publish_models(DEMAND, examples, outputs, estimator))
    workforces = materialize(scorer.attach(staff.summarize_workforce(shifts)))
    return steps.issue_plan(
        workforces, scorer.prediction, outputs.staffing_plan, horizon, buffer, min_staff
    )


def staffing_plan_buffered(
    spark: SparkSession, source: Source | str, *, buffer: float = 1.1
) -> DataFrame:
    """Compare next week's plan with and without a safety buffer, showing headcount shortfalls."""
    inputs = Inputs(spark, source)
    return staffing.compare_buffer(
        _build_staffing_plan(inputs, inputs.employee_shifts), buffer
    )


def staffing_plan_hourly(spark: SparkSession, source: Source | str) -> DataFrame:
    """Break down next week's plan by hour, so start times can be staggered around peak demand."""
    inputs = Inputs(spark, source)
    shifts = materialize(staffing.shifts_by_hour(inputs.activity))
    return staffing.spread_over_hours(_build_staffing_plan(inputs, shifts), shifts)


def staffing_plan_closed_shifts(
    spark: SparkSession, source: Source | str, *, weeks: int = 8
) -> DataFrame:
    """List planned shifts for which the tenant had no activity in the last `weeks` weeks."""
    inputs = Inputs(spark, source)
    shifts = materialize(inputs.employee_shifts)
    plan = _build_staffing_plan(inputs, shifts)
    return staffing.shifts_likely_closed(
        plan, demand.aggregate_shift_demand(shifts), weeks
    )


def staffing_plan_recent_staff(
    spark: SparkSession, source: Source | str, *, days: int = 90
) -> DataFrame:
    """Replan with headcount and productivity from the last `days` days to account for turnover."""
    inputs = Inputs(spark, source)
    shifts = materialize(inputs.employee_shifts)
    scorer = inputs.pin_to_selected(inputs.demand_scorer)
    return staffing.compare_recent_workforce(shifts, scorer, days)


def weekly_outlook(spark: SparkSession, source: Source | str) -> DataFrame:
    """Combine each selected tenant's sales forecast and staffing plan by day."""
    inputs = Inputs(spark, source)
    history = materialize(staff.aggregate_sales_and_staff(inputs.activity))
    daily = filter_by_tenants(daily_totals(history), inputs.selected)
    forecast = forecast_sales(daily, inputs.sales_scorer)
    return staffing.daily_outlook(
        forecast, _build_staffing_plan(inputs, filter_operating_hours(history))
    )


def daypart_demand(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count bills per tenant, day and daypart to build the demand history used for staffing."""
    return Inputs(spark, source).demand


def demand_training_set(spark: SparkSession, source: Source | str) -> DataFrame:
    """Vectorize demand using each tenant's daypart vocabulary, with the last week held out."""
    examples = demand.encode_demand(split_holdout(Inputs(spark, source).demand))
    return examples.select(
        *SHIFT_KEYS, "vocabulary", "features", "total_bills", "split"
    )


def future_demand_grid(spark: SparkSession, source: Source | str) -> DataFrame:
    """Build each tenant's model-agnostic daypart grid for next week, encoded like its history."""
    return demand.encode_future_shifts(Inputs(spark, source).activity)


def hourly_demand_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute each tenant's typical bill count by weekday and hour to find daypart peaks."""
    return demand.aggregate_hourly_demand(Inputs(spark, source).activity)


def employee_shift_bills(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the distinct bills that each employee opened in each shift."""
    return staff.filter_known_employees(Inputs(spark, source).employee_shifts).drop(
        "total_bills"
    )


def daypart_productivity(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute bills per employee shift for each tenant and daypart."""
    return staff.compute_productivity(Inputs(spark, source).employee_shifts)


def staff_headcount(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count distinct employees who ever opened a bill in operating hours. This caps the plan."""
    return staff.compute_headcount(Inputs(spark, source).activity)


def employee_productivity_ranking(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Rank employees by bills per shift and compare them with the plan's assumed productivity."""
    totals = staff.aggregate_employee_totals(Inputs(spark, source).employee_shifts)
    return staff.rank_employees(materialize(totals))


def shift_staffing_gaps(spark: SparkSession, source: Source | str) -> DataFrame:
    """Apply the staffing rule to actual demand in past shifts to find over- and understaffing."""
    return staffing.staffing_gaps(materialize(Inputs(spark, source).employee_shifts))


def _build_staffing_plan(inputs: Inputs, shifts: DataFrame) -> DataFrame:
    scorer = inputs.demand_scorer
    workforces = scorer.attach(
        filter_by_tenants(staff.summarize_workforce(shifts), inputs.selected)
    )
    return staffing.plan_shifts(workforces, scorer.prediction)
