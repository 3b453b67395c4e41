"""Tests for nightly runs and stale model retraining, uninterrupted and resumed after failure."""

from contextlib import suppress
from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import registry, make_seasonal_bills, write_tables
from tests.written import read_csv_rows, list_data_files, stopped_at
from tillcast import Source
from tillcast.models.estimators import NearestNeighbours
from tillcast.plans import sales, sql, staffing, steps
from tillcast.plans.model_upkeep import stale_model_retraining
from tillcast.plans.planning import planning_run, source_to_plan_run
from tillcast.sources import schemas, upsert_table
from tillcast.sources.outputs import Outputs


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    bills = (
        make_seasonal_bills("long", 50)
        + make_seasonal_bills("middling", 40)
        + make_seasonal_bills("new", 3)
    )
    return write_tables(tmp_path_factory.mktemp("nightly"), bills=bills)


def test_repeatedly_interrupted_run_matches_uninterrupted_run(spark, source, tmp_path):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "broken")
    expected_df = planning_run(spark, source, baseline_dir)
    for failing_call in (2, 4, 3):
        with stopped_at(upsert_table, "create_marker", failing_call):
            planning_run(spark, source, resumed_dir)
    with stopped_at(steps, "issue_plan", call=1):
        planning_run(spark, source, resumed_dir)

    completed_files = list_data_files(f"{resumed_dir}/exports")
    assert_same_rows(planning_run(spark, source, resumed_dir), expected_df)
    assert completed_files < list_data_files(f"{resumed_dir}/exports")
    assert read_csv_rows(f"{resumed_dir}/exports") == read_csv_rows(
        f"{baseline_dir}/exports"
    )
    assert len(list_data_files(f"{resumed_dir}/exports/tenants")) == 8
    assert_same_rows(
        *(
            Outputs(spark, out).training_metrics.read()
            for out in (resumed_dir, baseline_dir)
        )
    )


def test_same_run_id_adds_tenants_and_new_run_id_recomputes(spark, source, out):
    assert (
        planning_run(spark, Source(source, ["long"]), out, run_id="first").count() == 4
    )
    completed_files = list_data_files(f"{out}/exports")
    all_tenants_df = planning_run(spark, source, out, run_id="first")
    assert_matches_sql(all_tenants_df, sql.render_statement("planning_run"), source)
    assert completed_files < list_data_files(f"{out}/exports")

    tenant_source = Source(source, ["long"])
    second_run_df = planning_run(
        spark, tenant_source, out, run_id="second", estimator=NearestNeighbours
    )
    assert_same_rows(second_run_df, all_tenants_df.filter("client_id = 'long'"))
    assert not completed_files & list_data_files(f"{out}/exports")


def test_resumes_only_incomplete_run_with_same_tenants(spark, out):
    def start_run(tenants=None, interrupt=False) -> str:
        with suppress(InterruptedError), Outputs(spark, out).run(
            "nightly", tenants
        ) as run_id:
            if interrupt:
                raise InterruptedError
        return run_id

    interrupted_run_id = start_run(interrupt=True)
    assert start_run(["a"]) != interrupted_run_id
    assert start_run(interrupt=True) == start_run() == interrupted_run_id != start_run()


def test_resumed_source_to_plan_run_reuses_extract_and_matches_standalone_jobs(
    spark, source, tables, out
):
    with stopped_at(steps, "issue_forecast", call=1):
        source_to_plan_run(spark, source, out)
    rows = {row[:2]: row for row in source_to_plan_run(spark, tables(), out).collect()}

    sales_rows = [rows[tenant, "sales"] for tenant in ("long", "middling", "new")]
    assert [(row.train_rows, row.output_rows) for row in sales_rows] == [
        (14, 7),
        (4, 0),
        (None, 0),
    ]
    assert rows["new", "demand"][2:] == (
        len(make_seasonal_bills("new", 3)),
        None,
        None,
        None,
        0,
        None,
        None,
    )
    forecast = sales.sales_train_and_forecast(spark, source).orderBy("date").collect()
    assert rows["long", "sales"][-2:] == (
        forecast[0].date,
        [day.predicted_sales for day in forecast],
    )
    plan = staffing.staffing_train_and_plan(spark, Source(source, ["long"])).collect()
    plan.sort(key=lambda row: (row.date, "BLD".index(row.daypart[0])))
    assert rows["long", "demand"].predictions == [row.predicted_bills for row in plan]
    assert rows["long", "demand"].report[0] == f"MAE: {rows['long', 'demand'].mae:.2f}"
    assert len(list_data_files(f"{out}/exports/tenants/tenant=long")) == 6

    short_history_source = tables(
        bills=make_seasonal_bills("long", 2),
        tenant_configs=registry("long", "middling"),
    )
    new_run_df = (
        source_to_plan_run(spark, short_history_source, out).drop("task").distinct()
    )
    empty_result = (None, None, None, 0, None, None)
    assert_same_rows(
        new_run_df,
        [
            ("long", len(make_seasonal_bills("long", 2)), *empty_result),
            ("middling", 0, *empty_result),
        ],
    )


def test_retraining_resumes_and_preserves_other_models(spark, awkward, out):
    with stopped_at(steps, "publish_models", call=2):
        stale_model_retraining(spark, awkward, out)
    store = Outputs(spark, out).models
    sales_models = store.read().filter("task = 'sales'").collect()

    with patch.object(type(store), "publish_uploads", side_effect=AssertionError):
        actions_df = stale_model_retraining(spark, awkward, out)
    assert_matches_sql(
        actions_df, sql.render_statement("stale_model_retraining"), awkward
    )
    assert_same_rows(store.read().filter("task = 'sales'"), sales_models)

    retrained_keys = {
        row[:2] for row in actions_df.collect() if row.action == "retrained"
    }
    uploads = run_sql(sql.render_statement("model_publish"), awkward)[1]
    unchanged_df = store.read().filter("run_id IS NULL").select(*schemas.UPLOADS)
    assert_same_rows(
        unchanged_df, [row[:-1] for row in uploads if row[:2] not in retrained_keys]
    )
