"""Tests for shuffle volume when a large table is joined with changes too large to broadcast."""

import uuid

import pytest

from tests.tables import (
    make_timestamp_str,
    make_bill,
    make_change,
    registry,
    make_valid_uploads,
)
from tillcast.operators import changes, staff
from tillcast.plans import accuracy, quality, sales, staffing
from tillcast.sources import upsert_table

NUM_BILLS = 20_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_PENDING_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def source(tables):
    bills = [
        make_bill("a", bill_id, make_timestamp_str(bill_id // 400))
        for bill_id in range(NUM_BILLS)
    ]
    return tables(
        bills=[*bills, bills[7]],
        bill_changes=[
            make_change(
                n, 0, "update", make_bill("a", n * 999, make_timestamp_str(3), "0.50")
            )
            for n in range(20)
        ],
        tenant_configs=registry("a"),
        model_uploads=make_valid_uploads("a"),
    )


@pytest.fixture
def long_histories(tables):
    """Create source tables where each of a tenant's bills falls on a separate day and shift."""
    tenant_ids = [f"t{i}" for i in range(10)]
    return tables(
        bills=[
            make_bill(tenant_id, n, make_timestamp_str(n))
            for tenant_id in tenant_ids
            for n in range(NUM_BILLS // len(tenant_ids))
        ],
        tenant_configs=registry(*tenant_ids),
        model_uploads=make_valid_uploads(*tenant_ids),
    )


@pytest.fixture
def shifts(spark):
    count_exprs = (
        f"1L AS {name}" for name in ("bills_per_employee", "total_bills", "bill_rows")
    )
    key_exprs = (
        "string(id) AS client_id",
        "DATE'2024-01-01' AS date",
        "'Lunch' AS daypart",
    )
    return spark.range(NUM_BILLS).selectExpr(
        *key_exprs, "1L AS employee_id", *count_exprs
    )


@pytest.fixture
def days(spark):
    """Create 200 days of sales per tenant, starting on 2024-01-01."""
    key_exprs = (
        "string(id div 200) AS client_id",
        "DATE'2024-01-01' + int(id % 200) AS date",
    )
    return spark.range(NUM_BILLS).selectExpr(
        *key_exprs, "decimal(id) AS total_sales", "1L AS bill_rows"
    )


def count_shuffled_rows(spark, job, *job_args) -> int:
    """Run a job, collect its result and return the number of shuffle records written."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert job(*job_args).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_bitmap_merge_shuffles_only_affected_shifts(spark, shifts):
    existing_df = shifts.selectExpr(
        *staff.EMPLOYEE_SHIFT_KEY, "0L AS word", "1L AS bits"
    )
    incoming_df = existing_df.filter("client_id LIKE '%000'")
    assert (
        0
        < count_shuffled_rows(spark, staff.merge_words, existing_df, incoming_df)
        < 0.1 * NUM_BILLS
    )


def test_duplicate_detection_shuffles_keys_once_and_few_full_rows(spark, source):
    assert (
        0
        < count_shuffled_rows(spark, quality.repeated_bill_ids, spark, source)
        < 1.1 * NUM_BILLS
    )


def test_restating_features_shuffles_daily_sales_once(spark, days):
    changed_df = days.filter("date = '2024-07-01'")
    assert (
        0
        < count_shuffled_rows(spark, changes.restate_features, days, changed_df)
        < 1.2 * NUM_BILLS
    )


def test_restating_days_shuffles_only_changed_days(spark, days):
    deltas_df = days.filter("date = '2024-07-01'")
    assert (
        0
        < count_shuffled_rows(spark, changes.restate_days, days, deltas_df)
        < 0.1 * NUM_BILLS
    )


def test_demand_training_shuffles_only_held_out_shifts_for_scoring(
    spark, long_histories
):
    assert (
        0
        < count_shuffled_rows(spark, staffing.demand_training, spark, long_histories)
        < 2.5 * NUM_BILLS
    )


def test_sales_training_computes_train_test_split_once(spark, long_histories):
    assert (
        0
        < count_shuffled_rows(spark, sales.sales_training, spark, long_histories)
        < 5.5 * NUM_BILLS
    )


def test_train_and_forecast_shuffles_only_recent_days_for_forecast_origins(
    spark, long_histories
):
    job = sales.sales_train_and_forecast
    assert 0 < count_shuffled_rows(spark, job, spark, long_histories) < 3.5 * NUM_BILLS


def test_metrics_report_shuffles_stored_shifts_once_per_task(spark, long_histories):
    assert (
        0
        < count_shuffled_rows(spark, accuracy.metrics_report, spark, long_histories)
        < 3.5 * NUM_BILLS
    )
