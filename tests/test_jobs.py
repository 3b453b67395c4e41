"""Tests for batch job outputs, reruns and runs filtered to specific tenants."""

import json
import math
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    make_timestamp_str,
    make_bill,
    make_daily_bills,
    registry,
    make_valid_uploads,
    make_seasonal_bills,
    make_upload,
)
from tests.written import read_csv_rows, list_data_files
from tillcast import Source
from tillcast.cli import get_jobs
from tillcast.functions.features import SALES_FEATURES
from tillcast.plans import accuracy, model_upkeep, sales, sql, staffing
from tillcast.sources.outputs import Outputs
from tillcast.sources.schemas import SchemaError


def read_skip_reasons(output_dir: str, job_name: str) -> dict[str, str]:
    return {
        row["client_id"]: row["reason"]
        for row in read_csv_rows(f"{output_dir}/reports/{job_name}_skipped")
    }


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("bill_total"), "bill_total is missing"),
        (
            lambda table: table.set_column(1, "bill_id", pa.array(["1"])),
            "bill_id is string",
        ),
    ],
)
def test_invalid_input_schema_fails_before_writing(spark, tables, out, damage, message):
    source = tables(bills=[make_bill("a", 1, make_timestamp_str(0))])
    pq.write_table(
        damage(pq.read_table(f"{source}/bills.parquet")), f"{source}/bills.parquet"
    )
    with pytest.raises(SchemaError, match=message):
        staffing.staffing_plan(spark, source, out)
    assert not Path(out).exists()


def test_plan_is_exported_in_daypart_order_and_skips_are_reported(spark, awkward, out):
    plan_df = staffing.staffing_plan(spark, awkward, out)
    assert_same_rows(Outputs(spark, out).staffing_plan.read(), plan_df)

    rows = read_csv_rows(f"{out}/exports/staffing_plan/tenant=007")
    assert [row["daypart"] for row in rows] == ["Breakfast", "Lunch", "Dinner"] * 7
    assert [row["date"] for row in rows] == sorted(row["date"] for row in rows)
    assert [row["required_staff"] for row in rows[:3]] == ["", "1", ""]
    reasons = read_skip_reasons(out, "staffing_plan")
    assert (reasons["night"], reasons["days44"]) == ("no_demand", "no_usable_model")
    assert not reasons.keys() & {"busy", "excluded"}


def test_plan_applies_horizon_min_staff_and_buffer(spark, awkward):
    plan_df = staffing.staffing_plan(
        spark, Source(awkward, ["busy"]), horizon=2, min_staff=3
    )
    assert [row.required_staff >= 3 for row in plan_df.collect()] == [True] * 6
    buffered_df = staffing.staffing_plan(spark, awkward, buffer=1.1).drop(
        "predicted_bills"
    )
    expected_df = staffing.staffing_plan_buffered(spark, awkward).drop(
        "required_staff", "over_headcount"
    )
    assert_same_rows(buffered_df, expected_df)


def test_single_tenant_forecast_rerun_overwrites_only_its_file(spark, awkward, out):
    all_tenants_df = sales.sales_forecast(spark, awkward, out)
    reasons = read_skip_reasons(out, "sales_forecast")
    assert (reasons["days42"], reasons["days44"]) == (
        "short_history",
        "no_usable_model",
    )

    files_before = list_data_files(f"{out}/exports")
    sales.sales_forecast(spark, Source(awkward, tenants=["busy", "excluded"]), out)
    [replaced_file] = files_before - list_data_files(f"{out}/exports")
    assert "/tenant=busy/" in replaced_file
    assert_same_rows(Outputs(spark, out).sales_forecast.read(), all_tenants_df)
    dates = [
        row["date"]
        for row in read_csv_rows(f"{out}/exports/sales_forecast/tenant=busy")
    ]
    assert dates == sorted(set(dates))


def test_exports_round_trip_edge_case_tenant_ids_and_amounts(spark, awkward, out):
    outputs = Outputs(spark, out)
    daily_sales_df = sales.daily_sales(spark, awkward, out)
    assert_same_rows(
        outputs.daily_sales.read().to(daily_sales_df.schema),
        daily_sales_df,
        tolerance=0,
    )
    features_df = sales.sales_features(spark, awkward, out)
    assert_same_rows(outputs.sales_features.read(), features_df, tolerance=0)

    [first, *_] = read_csv_rows(f"{out}/exports/daily_sales/tenant=giant")
    assert first["total_sales"] == "119999999999999999.88"
    [first, second, *_] = read_csv_rows(f"{out}/exports/sales_features/tenant=giant")
    assert (first["lag_1"], second["lag_1"]) == ("", "120000000000000000.0")


def test_export_rerun_removes_tenant_with_no_bills(spark, tables, out):
    sales.sales_features(
        spark,
        tables(bills=make_seasonal_bills("stays", 3) + make_seasonal_bills("goes", 3)),
        out,
    )
    features_df = sales.sales_features(
        spark, tables(bills=make_seasonal_bills("stays", 2)), out
    )
    assert_same_rows(Outputs(spark, out).sales_features.read(), features_df)


def test_training_publishes_models_for_scoring_jobs(spark, tables, out):
    source = tables(
        bills=make_seasonal_bills("a", 50)
        + make_seasonal_bills("b", 45)
        + make_seasonal_bills("new", 5)
    )
    sales.sales_training(spark, source, out)
    staffing.demand_training(spark, source, out)
    outputs = Outputs(spark, out)
    scoring_source = Source(source, model_store=outputs.models.path)

    end_to_end_df = sales.sales_train_and_forecast(spark, source).drop("horizon")
    assert_same_rows(sales.sales_forecast(spark, scoring_source), end_to_end_df)
    grouped_contributions = sales.sales_forecast_contributions(
        spark, scoring_source
    ).groupBy("client_id", "date")
    next_day_df = grouped_contributions.sum("contribution")
    assert_same_rows(
        next_day_df, end_to_end_df.join(next_day_df, ["client_id", "date"], "left_semi")
    )
    end_to_end_df = staffing.staffing_train_and_plan(spark, source)
    plan_df = staffing.staffing_plan(spark, scoring_source)
    assert_same_rows(plan_df, end_to_end_df.select(plan_df.columns))

    assert read_skip_reasons(out, "sales_training") == {"new": "short_history"}
    assert read_skip_reasons(out, "demand_training") == {"new": "short_history"}
    assert len(read_csv_rows(f"{out}/exports/sales_features/tenant=new")) == 5
    stored_metrics_df = outputs.training_metrics.read().filter(
        "feature_mode = 'includes_label'"
    )
    computed_metrics_df = accuracy.sales_model_metrics(spark, scoring_source).drop(
        "test_rows"
    )
    assert_same_rows(
        stored_metrics_df.select(computed_metrics_df.columns), computed_metrics_df
    )

    assert_same_rows(
        outputs.deliveries.models().drop("train_rows", "mae"), outputs.models.read()
    )
    for metrics in outputs.training_metrics.read().collect():
        report_dir = f"{out}/exports/tenants/tenant={metrics.client_id}/task={metrics.task}/item=report"
        [lines] = (
            Path(path).read_text().splitlines() for path in list_data_files(report_dir)
        )
        assert (len(lines), lines[0]) == (6, f"MAE: {metrics.mae:.2f}")

    models_before = {row[:2]: row for row in outputs.models.read().collect()}
    assert models_before["a", "sales"].features == list(SALES_FEATURES)
    assert models_before["a", "demand"].dayparts == ["Breakfast", "Dinner", "Lunch"]
    sales.sales_training(spark, Source(source, ["a"]), out, past_only=True)
    models_after = {row[:2]: row for row in outputs.models.read().collect()}
    assert [
        key for key in models_before if models_before[key] != models_after[key]
    ] == [("a", "sales")]


def test_zero_holdout_includes_last_week_in_training(spark, tables):
    bills = make_daily_bills("jumped", [10] * 50 + [90] * 7) + make_daily_bills(
        "new", [10]
    )
    source = tables(bills=bills)
    assert sales.sales_train_and_forecast(spark, source).first().predicted_sales == 10
    assert (
        sales.sales_train_and_forecast(spark, source, holdout=0).first().predicted_sales
        > 50
    )
    assert staffing.staffing_train_and_plan(spark, source, holdout=0).count() == 2 * 21


def test_missing_model_store_raises(spark, awkward, out):
    with pytest.raises(FileNotFoundError):
        sales.sales_forecast(spark, Source(awkward, model_store=out))


def test_accuracy_reports_list_formatted_metrics_in_order(spark, awkward, out):
    report_df = accuracy.metrics_report(spark, awkward, out)
    assert_matches_sql(
        report_df.drop("report_line"), sql.render_statement("reported_figures"), awkward
    )

    rows = report_df.orderBy("line_no").collect()
    for row in rows:
        label, value_str = row.report_line.split(": ")
        assert label == row.label
        if row.metric_value is None:
            assert value_str == "nan"
        else:
            expected_value = row.metric_value * (100 if value_str.endswith("%") else 1)
            assert value_str.endswith("%") == (label == "MAPE")
            assert float(value_str.rstrip("%")) == pytest.approx(
                expected_value, rel=1e-12, abs=0.005001
            )
    [path] = list_data_files(
        f"{out}/exports/tenants/tenant=busy/task=sales/item=report"
    )
    expected_lines = [row.report_line for row in rows if row[:2] == ("busy", "sales")]
    assert Path(path).read_text(encoding="utf-8").splitlines() == expected_lines


def test_model_exports_are_partitioned_by_task(spark, tables, out):
    source = tables(
        bills=make_daily_bills("a", [1]), model_uploads=make_valid_uploads("a")
    )
    model_upkeep.model_export(spark, source, out)
    [path] = list_data_files(f"{out}/exports/tenants/tenant=a/task=demand/item=model")
    terms = json.loads(Path(path).read_text(encoding="utf-8"))["terms"]
    assert terms[0] == {"feature": "daypart_Lunch", "weight": 2.113}


def test_export_rerun_removes_ineligible_models(spark, tables, out):
    input_tables = {
        "tenant_configs": registry("a", "b", "007"),
        "model_uploads": make_valid_uploads("a", "b", "007"),
    }
    model_upkeep.model_export(spark, tables(**input_tables), out)
    input_tables["model_uploads"].append(
        make_upload(99, "a", "sales", math.nan, [], on_day=41)
    )
    updated_source = tables(
        **input_tables, tenant_exclusions=[{"client_id": "b"}, {"client_id": "007"}]
    )

    exported_df = model_upkeep.model_export(
        spark, Source(updated_source, ["a", "007"]), out
    )
    assert_same_rows(exported_df.select("client_id", "task"), [("a", "demand")])
    non_empty_files = [
        path
        for path in list_data_files(f"{out}/exports")
        if Path(path).read_text().strip()
    ]
    assert sorted(path.split("/")[-4] for path in non_empty_files) == [
        "tenant=a",
        "tenant=b",
        "tenant=b",
    ]
