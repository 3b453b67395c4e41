"""Tests that tasks read and write tenant files directly and match the Spark writer's output."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import registry, make_valid_uploads, make_seasonal_bills
from tests.written import whole_tree_visits, list_data_files
from tillcast.plans import accuracy, model_upkeep, planning, sales, sql, staffing
from tillcast.sources import tenant_folders
from tillcast.sources.schemas import to_ddl
from tillcast.sources.tenant_folders import TenantCsv

SCHEMA = {"client_id": "string", "note": "string", "amount": "double"}
# Synthetic rows: IDs and notes that need quoting, and numbers that default to scientific notation.
ROWS = [
    ("007", "", 1e-7),
    ("007", None, 2e21),
    ('a,"b"\nc', " é ", None),
    ("../up", "x", -0.5),
]


def mock_remote_store():
    return patch.object(tenant_folders, "mounted_path", return_value=None)


def read_file_contents(directory: str) -> dict[Path, bytes]:
    paths = map(Path, list_data_files(directory))
    return {path.parent.relative_to(directory): path.read_bytes() for path in paths}


def test_csv_files_are_identical_on_mounted_and_remote_storage(spark, out):
    df = spark.createDataFrame(ROWS, to_ddl(SCHEMA))
    mounted_csv, remote_csv = (
        TenantCsv(spark, f"{out}/{name}", SCHEMA, ["amount"]) for name in "mr"
    )
    mounted_csv.replace(df)
    with mock_remote_store():
        remote_csv.replace(df)
        assert_same_rows(remote_csv.read_of(df), ROWS, tolerance=0)
    assert read_file_contents(mounted_csv.path) == read_file_contents(remote_csv.path)
    assert_same_rows(mounted_csv.read_of(df), ROWS, tolerance=0)
    assert_same_rows(
        mounted_csv.read_of(df.filter("client_id = '007'")), ROWS[:2], tolerance=0
    )


def test_initial_planning_run_writes_directly_from_tasks(spark, tables, out):
    source = tables(bills=make_seasonal_bills("long", 45))
    with whole_tree_visits(f"{out}/exports") as traversals:
        outcomes_df = planning.planning_run(spark, source, out)
    assert_matches_sql(outcomes_df, sql.render_statement("planning_run"), source)
    assert (traversals, len(list_data_files(f"{out}/exports"))) == ([], 8)


def test_deliveries_are_read_without_full_directory_listing(spark, tables, out):
    with whole_tree_visits(f"{out}/exports") as traversals:
        rows = planning.source_to_plan_run(
            spark, tables(bills=make_seasonal_bills("long", 45)), out
        ).collect()
    counts_by_task = {row.task: (len(row.report), row.output_rows) for row in rows}
    assert (traversals, counts_by_task) == ([], {"sales": (6, 7), "demand": (6, 21)})


def test_initial_model_export_does_not_overwrite_or_list_directories(
    spark, tables, out
):
    source = tables(
        tenant_configs=registry("a", "b"), model_uploads=make_valid_uploads("a", "b")
    )
    with whole_tree_visits(f"{out}/exports") as traversals:
        exported_count = model_upkeep.model_export(spark, source, out).count()
    assert (traversals, exported_count, len(list_data_files(f"{out}/exports"))) == (
        [],
        4,
        4,
    )


def test_demand_training_writes_directly_from_tasks(spark, tables, out):
    source = tables(bills=make_seasonal_bills("long", 45))
    with whole_tree_visits(f"{out}/exports") as traversals:
        staffing.demand_training(spark, source, out)
    assert (traversals, len(list_data_files(f"{out}/exports"))) == ([], 2)


def test_sales_train_and_forecast_writes_directly_from_tasks(spark, tables, out):
    source = tables(bills=make_seasonal_bills("long", 45))
    with whole_tree_visits(f"{out}/exports") as traversals:
        sales.sales_train_and_forecast(spark, source, out)
    assert (traversals, len(list_data_files(f"{out}/exports"))) == ([], 1)


def test_sales_training_writes_directly_from_tasks(spark, tables, out):
    source = tables(bills=make_seasonal_bills("long", 45))
    with whole_tree_visits(f"{out}/exports") as traversals:
        sales.sales_training(spark, source, out)
    assert (traversals, len(list_data_files(f"{out}/exports"))) == ([], 4)


def test_metrics_report_writes_directly_from_tasks(spark, tables, out):
    source = tables(
        bills=make_seasonal_bills("long", 45), model_uploads=make_valid_uploads("long")
    )
    with whole_tree_visits(f"{out}/exports") as traversals:
        accuracy.metrics_report(spark, source, out)
    assert (traversals, len(list_data_files(f"{out}/exports"))) == ([], 2)
