"""Tests for business rules against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from tests.tables import INVALID_TIMESTAMPS
from tillcast.functions import timeparts
from tillcast.functions.metrics import error_metrics, report_line
from tillcast.functions.tenant_ids import require_safe_id, tenant_folder
from tillcast.functions.text import plain_number


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = spark.range(1).select(explode(lit(list(values))).alias("value"))
    return [row[0] for row in df.select(column_fn(col("value").cast(dtype))).collect()]


def evaluate_scalar(spark, column):
    return spark.range(1).select(column).first()[0]


def test_invalid_timestamps_parse_to_null(spark):
    for parse in (timeparts.open_time, timeparts.open_date):
        assert set(evaluate(spark, parse, INVALID_TIMESTAMPS)) == {None}


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31, 23, 59, 59)),
        min_size=20,
    ),
    st.sampled_from(" T"),
)
def test_valid_timestamps_round_trip(spark, timestamps, separator):
    iso_strings = [ts.isoformat(separator) for ts in timestamps]
    assert evaluate(spark, timeparts.open_time, iso_strings) == timestamps
    assert evaluate(spark, timeparts.clock_hour, iso_strings) == [
        ts.hour for ts in timestamps
    ]


def test_hour_in_session_timezone_dst_gap_is_preserved(spark):
    assert evaluate(spark, timeparts.open_time, ["2024-03-10 02:30:00"])[0].hour == 2


def test_daypart_boundaries(spark):
    hours = [0, 5, 6, 10, 11, 15, 16, 23, None]
    expected = (
        ["Other"] * 2 + ["Breakfast"] * 2 + ["Lunch"] * 2 + ["Dinner"] * 2 + ["Other"]
    )
    assert evaluate(spark, timeparts.daypart, hours, "int") == expected


def test_calendar_features_use_iso_weeks_starting_on_monday(spark):
    def build_feature_array(date_col):
        return array(*timeparts.calendar_features(date_col).values())

    dates = [date(2024, 12, 29), date(2024, 12, 30), date(2021, 1, 3)]
    assert evaluate(spark, build_feature_array, dates, "date") == [
        [6, 12, 29, 52],
        [0, 12, 30, 1],
        [6, 1, 3, 53],
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(10, 12), (20, 18), (30, 33), (40, 40)],
            {"mae": 1.75, "mse": 4.25, "rmse": 4.25**0.5, "r2": 0.966, "mape": 0.1},
        ),
        ([(5, 4)], {"r2": None, "confidence_score": None}),
        ([(0.1, 0.1)] * 3, {"r2": 1.0}),
        ([(0.1, 0.1), (0.1, 0.2)], {"r2": 0.0}),
        ([(1, 5), (3, 3)], {"r2": -7.0}),
        ([(0, 1)], {"mape": 2.0**52}),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = spark.createDataFrame(
        [(float(a), float(p)) for a, p in pairs], "a double, p double"
    )
    metrics = error_metrics(col("a"), col("p"))
    actual = df.agg(*(metrics[name].alias(name) for name in expected)).first().asDict()
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("metric", "value", "line"),
    [
        ("mse", 12345678901.234, "MSE: 12345678901.23"),
        ("mape", 0.07251, "MAPE: 7.25%"),
        ("confidence_score", None, "Confidence Score: nan"),
    ],
)
def test_report_line_formatting(spark, metric, value, line):
    assert (
        evaluate_scalar(spark, report_line(metric, lit(value).cast("double"))) == line
    )


def test_plain_number_is_lossless_without_scientific_notation(spark):
    values = [12345678.5, 1.2345678901234567e-9, -3e25, 0.1, 0.0]
    formatted = evaluate(spark, plain_number, values, "double")
    assert not any("E" in text for text in formatted)
    assert [float(text) for text in formatted] == values


def test_tenant_folder_names_are_unique_and_portable(spark):
    tenant_ids = [
        "plain_1",
        "007",
        "",
        "a/b",
        "a b",
        "é",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    folders = evaluate(spark, tenant_folder, tenant_ids)
    assert folders[:2] == tenant_ids[:2]
    assert all(folder.startswith("sha256-") for folder in folders[2:])
    assert len(set(folders)) == len(tenant_ids)


@pytest.mark.parametrize("tenant", ["", "a b", "a\n", 'a"; --', "../a", "é"])
def test_unsafe_tenant_ids_are_rejected(tenant):
    with pytest.raises(ValueError, match="Unsafe"):
        require_safe_id(tenant)
