"""Tests for operators on small inputs with hand-computed expected results."""

import json
import random

import pytest
from pyspark.sql.functions import desc

from tests.compare import assert_same_rows
from tests.tables import (
    make_bill,
    make_date,
    make_config_rows,
    make_daily_bills,
    make_upload,
)
from tillcast.operators.relational import with_row_number
from tillcast.plans import sales, staffing, tenants


@pytest.fixture
def edge_cases(tables):
    return tables(
        bills=[
            make_bill("a", 1, "2024-01-01 05:59:59", "5.00", 1),
            make_bill("a", 2, "2024-01-01 06:00:00", "10.00", 1),
            make_bill("a", 3, "2024-01-01 10:59:59", "20.00", 1),
            make_bill("a", 4, "2024-01-01 11:00:00", "30.00", 2),
            make_bill("a", 4, "2024-01-01 11:00:00", "30.00", 2),
            make_bill("a", 5, "2024-01-01 15:59:59", "40.00", None),
            make_bill("a", 6, "2024-01-01 16:00:00", "-15.00", 1),
            make_bill("a", None, "2024-01-01 23:59:59", "50.00", 2),
            make_bill("a", 7, "2024-01-02 00:00:00", None, 3),
            make_bill("a", 8, "not-a-time", "99.00", 4),
            make_bill("a", 9, "2024-01-04 07:00:00", "12.50", 2),
            make_bill("b", 1, "2024-01-01 12:00:00", "7.00", 1),
        ]
    )


def test_daily_sales_include_overnight_bills_duplicates_and_refunds(spark, edge_cases):
    daily_sales_df = sales.daily_sales(spark, edge_cases).select(
        "client_id", "date", "total_sales"
    )
    expected = [
        ("a", make_date(0), 170.0),
        ("a", make_date(1), 0.0),
        ("a", make_date(3), 12.5),
        ("b", make_date(0), 7.0),
    ]
    assert_same_rows(daily_sales_df, expected)


def test_demand_productivity_and_headcount_use_different_counting_rules(
    spark, edge_cases
):
    demand_df = staffing.daypart_demand(spark, edge_cases).filter("client_id = 'a'")
    assert_same_rows(
        demand_df.select("daypart", "total_bills"),
        [("Breakfast", 2), ("Lunch", 3), ("Dinner", 1), ("Breakfast", 1)],
    )
    assert_same_rows(
        staffing.daypart_productivity(spark, edge_cases).filter("client_id = 'a'"),
        [("a", "Breakfast", 2, 1.5), ("a", "Lunch", 1, 1.0), ("a", "Dinner", 2, 0.5)],
    )
    assert_same_rows(
        staffing.staff_headcount(spark, edge_cases), [("a", 2, 3), ("b", 1, 1)]
    )


@pytest.mark.parametrize("step", [1, 3])
def test_features_use_row_based_windows_regardless_of_date_gaps(spark, tables, step):
    source = tables(bills=make_daily_bills("ramp", range(1, 61), step=step))
    rows = sales.sales_training_set(spark, source).orderBy("date").collect()
    assert [row.split for row in rows] == ["train"] * 24 + ["test"] * 7
    assert rows[0].features[2:] == pytest.approx([29, 23, 16, 27, 23.5, 15.5, 2.160247])
    assert rows[-1].features[2:] == pytest.approx(
        [59, 53, 46, 57, 53.5, 45.5, 2.160247]
    )


def test_rolling_mean_preserves_precision_with_large_offsetting_amounts(spark, tables):
    totals = [
        "0.10",
        "9999999999999999.99",
        "0.20",
        "-9999999999999999.99",
        "0.30",
        "0.05",
        "0.05",
    ]
    features_df = sales.sales_features(
        spark, tables(bills=make_daily_bills("typo", totals))
    )
    assert features_df.dropna(subset="rolling_mean_7").first().rolling_mean_7 == 0.1


def test_recursive_forecast_uses_previous_predictions(spark, tables):
    source = tables(
        bills=make_daily_bills("ramp", range(1, 61)),
        model_uploads=[make_upload(1, "ramp", "sales", 1.0, [("lag_1", 1.0)])],
    )
    expected = [("ramp", make_date(day), day + 1.0) for day in range(60, 70)]
    assert_same_rows(sales.sales_forecast(spark, source, horizon=10), expected)


def test_forecast_history_excludes_warm_up_period(spark, tables):
    bills = make_daily_bills("enough", range(1, 44)) + make_daily_bills(
        "short", range(1, 43)
    )
    [row] = sales.next_day_features(spark, tables(bills=bills)).collect()
    assert (row.client_id, row.history_rows, row.rolling_mean_30) == (
        "enough",
        14,
        36.5,
    )


def test_registry_scan_matches_strict_json_parser(spark, tables):
    # Fuzz the parser with randomly corrupted synthetic documents.
    valid_json = '{"copy": {"clientID": "x"}, "clientID": "a\\u0042_1", "tills": [1, 2.5e3, true]}'
    rng = random.Random(1)
    configs = [
        valid_json,
        valid_json + "]",
        valid_json + ",{}",
        valid_json + valid_json,
        valid_json + ',{"clientID":"z"}]',
        "null",
    ]
    configs += ['{"clientID": "a", "k": 1, "k": 2}', '{"k": NaN}', "{'clientID': 'a'}"]
    for _ in range(1500):
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *"{}[]\",:'\\ \n\t0e-/"])
        configs.append(
            valid_json[:offset]
            + replacement
            + valid_json[offset + rng.choice([0, 1, 3]) :]
        )

    def parse_strict(config_json: str) -> tuple[bool, str | None]:
        try:
            document = json.loads(config_json, parse_constant=int)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return False, None
        client_id = document.get("clientID")
        return True, client_id if isinstance(client_id, str) else None

    scan_df = tenants.tenant_registry_scan(
        spark, tables(tenant_configs=make_config_rows(*configs))
    )
    for row in scan_df.collect():
        config_json = configs[int(row.config_id[1:])]
        assert (row.status != "bad_document", row.client_id) == parse_strict(
            config_json
        ), config_json


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(900).selectExpr("id < 800 AS large", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(df, "place", ["large"], [desc("id")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 2
    assert_same_rows(
        numbered_df, [(n < 800, n, (800 if n < 800 else 900) - n) for n in range(900)]
    )
