"""Tests that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import lit, year

from tests.compare import assert_same_rows, run_sql
from tillcast.operators.sketches import (
    QUANTILES,
    estimate_periods,
    estimate_productivity,
)
from tillcast.plans import quality, sql
from tillcast.sources.inputs import Inputs
from tillcast.sources.outputs import Outputs


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_exact_results(statement_name: str, source_dir: str) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:]
        for row in run_sql(sql.render_statement(statement_name), source_dir)[1]
    }


def assert_close(estimates_df, expected: dict[tuple, tuple]) -> None:
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.05)


def test_approx_staff_and_bill_counts_by_month_year_and_overall(spark, folder, out):
    monthly_and_overall_df = quality.approx_active_staff(spark, folder, out)
    yearly_df = estimate_periods(
        Outputs(spark, out).sketches.read(), year("month").cast("string")
    )
    assert_close(
        monthly_and_overall_df.unionByName(yearly_df),
        compute_exact_results("exact_active_staff", folder),
    )


def test_approx_productivity_is_within_tolerance(spark, folder):
    expected = compute_exact_results("daypart_productivity", folder)
    assert_close(quality.approx_daypart_productivity(spark, folder), expected)


def test_approx_productivity_is_unaffected_by_duplicates_and_partitioning(
    spark, medium
):
    activity_df = Inputs(spark, medium).activity.withColumn(
        "client_id", lit("everyone")
    )
    duplicated_df = activity_df.union(activity_df).repartition(7)
    assert_same_rows(
        estimate_productivity(duplicated_df),
        estimate_productivity(activity_df),
        tolerance=0,
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    amounts_by_group = compute_exact_results("sorted_bill_amounts", folder)
    rows = quality.approx_bill_total_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        [amounts] = amounts_by_group[row[:2]]
        assert row.bill_rows == len(amounts)
        for name, probability in QUANTILES.items():
            assert (
                bisect_left(amounts, row[name])
                <= (probability + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (probability - 0.005) * len(amounts) - 1
            )
