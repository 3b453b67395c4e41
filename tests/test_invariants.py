"""Tests for result invariance to row order, other tenants' data and duplicate rows."""

import random
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.tables import make_date, make_valid_uploads, make_seasonal_bills
from tillcast.plans import quality, sales, staffing


@pytest.fixture
def bills():
    return make_seasonal_bills("own", 70)


def inflate_bills_from(first_day: int, bills: list[dict]) -> list[dict]:
    """Return `bills` plus a copy, with an inflated total, of each bill from `first_day` onward."""
    later_bills = [
        row for row in bills if row["bill_open_date_time"] >= str(make_date(first_day))
    ]
    return bills + [{**row, "bill_total": Decimal("999.00")} for row in later_bills]


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_training,
        sales.sales_train_and_forecast,
        staffing.demand_training,
        staffing.staffing_plan,
    ],
)
def test_results_are_independent_of_row_order_and_other_tenants(
    spark, tables, bills, job
):
    multi_tenant_bills = (
        bills + make_seasonal_bills("OWN", 90) + make_seasonal_bills("own_2", 50)
    )
    random.Random(0).shuffle(multi_tenant_bills)
    single_tenant_df = job(
        spark, tables(bills=bills, model_uploads=make_valid_uploads("own"))
    )
    multi_tenant_df = job(
        spark,
        tables(
            bills=multi_tenant_bills, model_uploads=make_valid_uploads("own", "OWN")
        ),
    )
    assert not single_tenant_df.isEmpty()
    assert_same_rows(
        multi_tenant_df.filter("client_id = 'own'"), single_tenant_df, tolerance=0
    )


def test_productivity_and_headcount_ignore_duplicate_rows(spark, tables, bills):
    sources = tables(bills=bills), tables(bills=bills + bills[::2] * 3)
    for job in (
        staffing.daypart_productivity,
        staffing.staff_headcount,
        quality.approx_daypart_productivity,
    ):
        assert_same_rows(*(job(spark, source) for source in sources), tolerance=0)
