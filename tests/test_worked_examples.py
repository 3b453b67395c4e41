"""Tests with hand-calculated results to catch bugs shared by a job and its reference SQL."""

import random
from collections import Counter

from tests.compare import assert_same_rows
from tests.tables import (
    make_timestamp_str,
    make_bill,
    make_date,
    make_config_rows,
    make_daily_bills,
    make_upload,
)
from tillcast.plans import accuracy, model_upkeep, quality, sales, staffing, tenants

# Day 0 is a Monday.
LAG_1_SALES_MODEL = make_upload(1, "a", "sales", 0.0, [("lag_1", 1.0)])
CONSTANT_DEMAND_MODEL = make_upload(2, "a", "demand", 6.0, [])


def make_shift_bills(day_number: int, hour: int, *employee_ids: int) -> list[dict]:
    """Create one bill of 10.00 for each entry in `employee_ids`, including duplicates."""
    id_pairs = enumerate(employee_ids, 10_000 * day_number + 100 * hour)
    return [
        make_bill(
            "a", bill_id, make_timestamp_str(day_number, hour), employee=employee_id
        )
        for bill_id, employee_id in id_pairs
    ]


def test_config_with_top_level_null_is_flagged_as_bad_document(spark, tables):
    documents = [
        '{"clientID":"x"},null',
        'null,{"clientID":"x"}',
        "null",
        '{"clientID":"y"}',
    ]
    source = tables(tenant_configs=make_config_rows(*documents))
    statuses_df = (
        tenants.tenant_registry_scan(spark, source)
        .orderBy("config_id")
        .select("status")
    )
    assert [row.status for row in statuses_df.collect()] == ["bad_document"] * 3 + [
        "ok"
    ]
    assert [
        row.client_id for row in tenants.tenant_selection(spark, source).collect()
    ] == ["y"]


def test_every_planned_shift_is_allocated_to_hours(spark, tables):
    # Productivity is two bills per employee shift, so six bills require three employees.
    bills = (
        make_shift_bills(0, 12, 1, 1, 2)
        + make_shift_bills(0, 14, 2)
        + make_shift_bills(1, 14, 1, 1, 3, 3)
    )
    source = tables(bills=bills, model_uploads=[CONSTANT_DEMAND_MODEL])
    rows = staffing.staffing_plan_hourly(spark, source).collect()

    def get_hourly_plan(day: int, daypart: str) -> list[tuple]:
        return sorted(row[3:] for row in rows if row[1:3] == (make_date(day), daypart))

    assert get_hourly_plan(7, "Lunch") == [(12, 4.5, 3), (14, 1.5, 1)]
    assert get_hourly_plan(8, "Lunch") == [(14, 6.0, 3)]
    assert get_hourly_plan(2, "Lunch") == [(12, 2.25, 2), (14, 3.75, 3)]
    assert get_hourly_plan(2, "Dinner") == [
        (hour, 0.75, None) for hour in range(16, 24)
    ]


def test_hourly_plan_aggregates_to_shift_plan(spark, awkward):
    grouped_by_shift = staffing.staffing_plan_hourly(spark, awkward).groupBy(
        "client_id", "date", "daypart"
    )
    totals_df = grouped_by_shift.agg(
        {"predicted_bills": "sum", "required_staff": "max"}
    )
    totals_df = totals_df.select(
        *totals_df.columns[:3], "sum(predicted_bills)", "max(required_staff)"
    )
    assert_same_rows(totals_df, staffing.staffing_plan(spark, awkward))


def test_shift_is_flagged_as_closed_after_eight_inactive_weeks(spark, tables):
    # The plan covers days 63 to 69. Last open: Monday 56 days earlier, Tuesday 63, Wednesday never.
    bills = [
        row for day in (1, 7, 59, 60, 61, 62) for row in make_shift_bills(day, 12, 1)
    ]
    closed_df = staffing.staffing_plan_closed_shifts(
        spark, tables(bills=bills, model_uploads=[CONSTANT_DEMAND_MODEL])
    )
    assert_same_rows(
        closed_df,
        [
            ("a", make_date(64), "Lunch", 1, make_date(1)),
            ("a", make_date(65), "Lunch", 1, None),
        ],
    )


def test_recent_staff_uses_ninety_day_lookback(spark, tables):
    # Overall, six employees averaged 1.5 bills per shift; from day 11 on, two averaged 2.5.
    bills = (
        make_shift_bills(10, 12, 1, 2, 3, 4)
        + make_shift_bills(11, 12, 5, 5)
        + make_shift_bills(100, 12, 6, 6, 6)
    )
    plans_df = staffing.staffing_plan_recent_staff(
        spark, tables(bills=bills, model_uploads=[CONSTANT_DEMAND_MODEL])
    )
    assert Counter(row[2:] for row in plans_df.collect()) == {
        ("Lunch", 6, 4, 2, 2): 7,
        ("Breakfast", 6, None, 2, None): 7,
        ("Dinner", 6, None, 2, None): 7,
    }


def test_staffing_backtest_does_not_leak_holdout_week(spark, tables):
    # Before the holdout week, four employees handled two bills each. In it, one handled five a day.
    holdout_bills = [
        row for day in range(1, 8) for row in make_shift_bills(day, 12, 9, 9, 9, 9, 9)
    ]
    source = tables(
        bills=make_shift_bills(0, 12, 1, 1, 2, 2, 3, 3, 4, 4) + holdout_bills,
        model_uploads=[CONSTANT_DEMAND_MODEL],
    )
    expected = [("a", make_date(day), "Lunch", 5, 6.0, 3, 1, -2) for day in range(1, 8)]
    assert_same_rows(accuracy.staffing_plan_backtest(spark, source), expected)


def test_naive_forecast_error_equals_horizon_on_linear_trend(spark, tables):
    # Daily sales rise from 1 to 50, and the first forecast origin is the 43rd day.
    source = tables(
        bills=make_daily_bills("a", range(1, 51)), model_uploads=[LAG_1_SALES_MODEL]
    )
    expected = [
        ("a", h, 8 - h, (93 + h) / 2, (93 - h) / 2, float(h), float(h))
        for h in range(1, 8)
    ]
    assert_same_rows(accuracy.sales_forecast_backtest(spark, source), expected)


def test_about_ten_percent_of_past_errors_fall_outside_each_interval_bound(
    spark, tables
):
    totals = random.Random(0).sample(range(1000, 9000), 160)
    source = tables(
        bills=make_daily_bills("a", totals), model_uploads=[LAG_1_SALES_MODEL]
    )
    rows = sales.sales_forecast_intervals(spark, source).collect()
    assert sorted(row.date for row in rows) == [
        make_date(day) for day in range(160, 167)
    ]
    for row in rows:
        errors = [
            actual - predicted
            for predicted, actual in zip(totals[42:], totals[42 + row.horizon :])
        ]
        assert (row.predicted_sales, row.past_errors) == (totals[-1], len(errors))
        fraction_below = sum(
            totals[-1] + error < row.lower_sales for error in errors
        ) / len(errors)
        fraction_above = sum(
            totals[-1] + error > row.upper_sales for error in errors
        ) / len(errors)
        assert 0.05 <= fraction_below <= 0.15 and 0.05 <= fraction_above <= 0.15


def test_model_versions_rank_by_error_with_higher_id_as_tiebreaker(spark, tables):
    model_specs = {1: (13.0, 1), 2: (9.0, 2), 3: (11.0, 3), 4: (30.0, 4)}
    uploads = [
        make_upload(upload_id, "a", "sales", intercept, [], upload_day)
        for upload_id, (intercept, upload_day) in model_specs.items()
    ]
    source = tables(bills=make_daily_bills("a", [10] * 40), model_uploads=uploads)
    ranking_df = accuracy.model_version_ranking(spark, source).drop("client_id", "task")
    expected = [
        (3, 1.0, False, 1),
        (2, 1.0, False, 2),
        (1, 3.0, False, 3),
        (4, 20.0, True, 4),
    ]
    assert_same_rows(ranking_df, expected)


def test_audit_reports_model_status_and_counts_dates_since_upload(spark, tables):
    bills = (
        make_daily_bills("a", [1] * 5)
        + make_shift_bills(5, 3, 1)
        + make_daily_bills("b", [1] * 2)
    )
    uploads = [
        make_upload(1, "a", "sales", 1.0, [], on_day=2),
        make_upload(2, "a", "demand", 1.0, [("lag_1", 1.0)], on_day=2),
        make_upload(4, "b", "sales", 1.0, [], on_day=0),
        make_upload(3, "b", "sales", None, [], on_day=1),
    ]
    assert_same_rows(
        model_upkeep.model_store_audit(
            spark, tables(bills=bills, model_uploads=uploads)
        ),
        [
            ("a", "sales", 1, "ok", 3),
            ("a", "demand", 2, "wrong_task", 2),
            ("b", "sales", 3, "broken", 0),
            ("b", "demand", None, "missing", 2),
        ],
    )


def test_outliers_differ_from_median_by_more_than_factor_of_three(spark, tables):
    source = tables(
        bills=make_daily_bills("a", [30, 900, *[30] * 28, 90, "90.01", 10, "9.99"])
    )
    expected = [
        ("a", make_date(31), 90.01, 30.0, "high"),
        ("a", make_date(33), 9.99, 30.0, "low"),
    ]
    assert_same_rows(quality.sales_outlier_days(spark, source), expected)


def test_off_hours_bill_advances_forecast_dates_but_not_staffing_plan(spark, tables):
    bills = make_daily_bills("a", [50] * 43) + [
        make_bill("a", 99, make_timestamp_str(43, 2), "8.00", employee=2)
    ]
    source = tables(
        bills=bills, model_uploads=[LAG_1_SALES_MODEL, CONSTANT_DEMAND_MODEL]
    )
    expected = [
        ("a", make_date(43), None, 18.0, 1, None),
        *(("a", make_date(day), 8.0, 18.0, 1, 8.0) for day in range(44, 50)),
        ("a", make_date(50), 8.0, None, None, None),
    ]
    assert_same_rows(staffing.weekly_outlook(spark, source), expected)


def test_rerun_excludes_month_with_no_remaining_bills(spark, tables, out):
    quality.approx_active_staff(
        spark,
        tables(bills=make_shift_bills(0, 12, 1) + make_shift_bills(40, 12, 2)),
        out,
    )
    refreshed_df = quality.approx_active_staff(
        spark, tables(bills=make_shift_bills(40, 12, 1, 2)), out
    )
    assert_same_rows(refreshed_df, [("a", "2024-02", 2, 2, 2), ("a", "all", 2, 2, 2)])
