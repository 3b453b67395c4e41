"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.tables import make_timestamp_str, registry
from tillcast import Source
from tillcast.cli import get_jobs
from tillcast.operators import relational
from tillcast.plans import accuracy, model_upkeep, staffing
from tillcast.sources.inputs import Inputs
from tillcast.sources.outputs import Outputs


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parse_plan_nodes(plan: str) -> list[str]:
    return [line.lstrip(" :+-") for line in plan.splitlines()]


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate query planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_job_plans(spark, job_name: str, *job_args: str) -> list[str]:
    """Run a job and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        result_df = get_jobs()[job_name](spark, *job_args)
    return [*plans, get_executed_plan(result_df)]


@pytest.mark.parametrize(
    "name",
    [
        "sales_training",
        "sales_forecast",
        "demand_training",
        "staffing_plan",
        "staffing_train_and_plan",
        "model_store_audit",
        "metrics_report",
        "employee_productivity_ranking",
        "weekly_outlook",
        "staffing_plan_hourly",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_bills_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, awkward, name
):
    nodes = [
        node
        for plan in collect_job_plans(spark, name, awkward)
        for node in parse_plan_nodes(plan)
    ]
    assert not any(
        re.match("Broadcast|Cartesian|Exchange SinglePartition", n) for n in nodes
    )
    [scan_index] = [
        i for i, node in enumerate(nodes) if re.match("FileScan.*bill_open_date", node)
    ]
    consumer = next(
        n
        for n in reversed(nodes[:scan_index])
        if not n.startswith(("Filter", "Project"))
    )
    assert re.match(r"HashAggregate.*partial_", consumer)


def test_planning_and_linear_forecasts_use_no_python_udfs(spark, awkward):
    for job in (staffing.weekly_outlook, accuracy.sales_forecast_backtest):
        assert not re.search("Python|Pandas", get_executed_plan(job(spark, awkward)))


def test_scans_prune_columns_and_push_down_tenant_filter(spark, awkward):
    plan = get_executed_plan(Inputs(spark, Source(awkward, ["busy"])).daily)
    assert re.search(
        r"FileScan parquet \[client_id#\d+,bill_total#\d+,bill_open\w+#\d+\]", plan
    )
    assert "EqualTo(client_id,busy)" in plan
    assert plan.split("FileScan")[0].count("RLIKE") == 1


def test_single_model_lookup_reads_one_partition(spark, awkward, out):
    model_upkeep.model_publish(spark, awkward, out)
    store = Outputs(spark, out).models
    [path] = store.read("sales", ["007"]).inputFiles()
    assert "/part=sales-" in path and len(store.read().inputFiles()) > 20
    assert [row[:2] for row in store.read("sales", ["007"]).collect()] == [
        ("007", "sales")
    ]


@pytest.mark.parametrize(("how", "rows"), [("left_semi", 60), ("left_anti", 55)])
def test_large_tenant_list_uses_salted_join_instead_of_broadcast(
    spark, awkward, monkeypatch, how, rows
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    bills_df = Inputs(spark, Source(awkward, ["007", "flat"])).bills
    filtered_df = relational.filter_by_tenants_salted(
        bills_df, spark.sql("SELECT '007' AS client_id"), how
    )
    assert "salt" in get_executed_plan(
        filtered_df
    ) and "Broadcast" not in get_executed_plan(filtered_df)
    assert (filtered_df.columns, filtered_df.count()) == (bills_df.columns, rows)
