"""Tests that streaming results match batch results despite out-of-order data and failures."""

import math
import random
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import collect_list

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import (
    make_timestamp_str,
    make_edge_case_tables,
    make_bill,
    registry,
    make_valid_uploads,
    make_upload,
    write_table,
)
from tests.written import stopped_at
from tillcast import streaming
from tillcast.operators.staff import aggregate_shift_staffing
from tillcast.plans import sql
from tillcast.sources import upsert_table
from tillcast.sources.inputs import Inputs, read_stream
from tillcast.sources.schemas import SchemaError
from tillcast.sources.upsert_table import UpsertTable


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a new input file and returns a one-file-per-batch stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_input_file(table: str, rows: list[dict]):
        write_table(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
        )
        return read_stream(spark, str(input_dir), table, files_per_batch=1)

    return add_input_file


@pytest.fixture
def rough_ride(deliver):
    """Provide a helper that runs a job on randomly ordered rows, injecting failures after one
    micro-batch's upsert and before another's. The last rows arrive after both failures.
    """

    def run_with_failures(job, table: str):
        rows = make_edge_case_tables()[table]
        random.Random(5).shuffle(rows)
        job(deliver(table, rows[0::4]))
        with stopped_at(UpsertTable, "upsert", call=1, finish_call=True):
            job(deliver(table, rows[1::4]))
        with stopped_at(UpsertTable, "upsert", call=1):
            job(deliver(table, rows[2::4]))
        return job(deliver(table, rows[3::4]))

    return run_with_failures


def test_daily_sales_match_batch(spark, awkward, rough_ride, out):
    daily_df = rough_ride(
        partial(streaming.stream_daily_sales, output_dir=out), "bills"
    )
    assert_same_rows(daily_df, Inputs(spark, awkward).daily.to(daily_df.schema))


@pytest.mark.parametrize("max_layers", [2, 16])
def test_demand_and_active_staff_match_batch(
    spark, awkward, rough_ride, out, monkeypatch, max_layers
):
    monkeypatch.setattr(upsert_table, "MAX_LAYERS", max_layers)
    shifts_df = rough_ride(
        partial(streaming.stream_daypart_demand, output_dir=out), "bills"
    )
    assert_same_rows(
        shifts_df, aggregate_shift_staffing(Inputs(spark, awkward).employee_shifts)
    )


def test_productivity_matches_batch(awkward, rough_ride, out):
    productivity_df = rough_ride(
        partial(streaming.stream_daypart_productivity, output_dir=out), "bills"
    )
    assert_matches_sql(
        productivity_df, sql.render_statement("daypart_productivity"), awkward
    )


def test_forecast_matches_batch(awkward, rough_ride, out):
    job = partial(streaming.stream_sales_forecast, source=awkward, output_dir=out)
    forecasts_df = rough_ride(job, "bills")
    assert_matches_sql(
        forecasts_df.drop("observed_dates"),
        sql.render_statement("sales_forecast"),
        awkward,
    )
    assert forecasts_df.filter("client_id = 'days43'").first().observed_dates == 43


def test_alerts_match_batch(awkward, rough_ride, out):
    job = partial(streaming.stream_demand_alerts, source=awkward, output_dir=out)
    predictions_sql = sql.prepend_dependencies("""
        -- uses: daypart_demand, demand_predictions, tenant_selection
        SELECT client_id, date, daypart, predicted_bills, total_bills
        FROM daypart_demand JOIN demand_predictions USING (client_id, day_of_week, daypart)
        JOIN tenant_selection USING (client_id) WHERE is_current
    """)
    expected = [
        (*shift_key, predicted_bills, threshold)
        for *shift_key, predicted_bills, total_bills in run_sql(
            predictions_sql, awkward
        )[1]
        if total_bills >= (threshold := max(math.ceil(2 * predicted_bills), 1))
    ]
    assert_same_rows(rough_ride(job, "bills"), expected)


def test_alert_is_emitted_in_micro_batch_that_reaches_threshold(tables, deliver, out):
    source = tables(
        tenant_configs=registry("a"),
        model_uploads=[make_upload(1, "a", "demand", 1.2, [])],
    )
    thresholds = []
    for num_bills in (2, 1, 5):
        stream_df = deliver(
            "bills", [make_bill("a", 1, make_timestamp_str(0))] * num_bills
        )
        alerts_df = streaming.stream_demand_alerts(stream_df, source, out)
        thresholds.append(alerts_df.agg(collect_list("threshold")).first()[0])
    assert thresholds == [[], [3], [3]]


@pytest.mark.parametrize(
    "name",
    [
        "daily_sales",
        "daypart_demand",
        "daypart_productivity",
        "demand_alerts",
        "sales_forecast",
    ],
)
def test_micro_batch_does_not_scan_older_history(tables, deliver, out, name):
    job = partial(getattr(streaming, f"stream_{name}"), output_dir=out)
    if name in ("demand_alerts", "sales_forecast"):
        job = partial(
            job,
            source=tables(
                tenant_configs=registry("a"), model_uploads=make_valid_uploads("a")
            ),
        )
    job(
        deliver(
            "bills",
            [make_bill("a", day, make_timestamp_str(day, 7)) for day in range(370)],
        )
    )

    row_counts = []
    original_merged = UpsertTable._merged

    def record_row_count(table, partitions):
        row_counts.append(original_merged(table, partitions).count())
        return original_merged(table, partitions)

    with patch.object(UpsertTable, "_merged", record_row_count):
        job(deliver("bills", [make_bill("a", 370, make_timestamp_str(370, 7))]))
    *batch_read_counts, result_count = row_counts
    assert result_count > 0 and max(batch_read_counts, default=0) <= 30


def test_read_stream_allows_empty_directory_but_rejects_schema_mismatch(
    spark, tmp_path
):
    assert read_stream(spark, str(tmp_path), "bills").isStreaming
    write_table(tmp_path / "stray.parquet", "tenant_configs", registry("a"))
    with pytest.raises(SchemaError):
        read_stream(spark, str(tmp_path), "bills")


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "RocksDB"), ("HDFSBacked", "HDFSBacked")]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tables, deliver, out, chosen, used
):
    source = tables(
        tenant_configs=registry("a"),
        model_uploads=[make_upload(1, "a", "demand", 0.1, [])],
    )
    config_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    if configured_provider := chosen and original_provider.replace("RocksDB", chosen):
        spark.conf.set(config_key, configured_provider)
    try:
        stream_df = deliver("bills", [make_bill("a", 1, make_timestamp_str(0))])
        assert streaming.stream_demand_alerts(stream_df, source, out).count() == 1
        assert spark.conf.get(config_key, None) == configured_provider
    finally:
        spark.conf.set(config_key, original_provider)
    offset_log = Path(out, "streams/demand_alerts/checkpoint/offsets/0").read_text()
    assert f"{used}StateStoreProvider" in offset_log


def test_active_staff_are_packed_into_bitmaps_and_counted_once_after_restart(
    spark, deliver, out
):
    def process_batch(*employee_ids):
        bills = [
            make_bill("a", 1, make_timestamp_str(0), employee=employee_id)
            for employee_id in employee_ids
        ]
        return streaming.stream_daypart_demand(deliver("bills", bills), out)

    process_batch(*range(64), None)
    assert spark.read.parquet(f"{out}/streams/daypart_demand/on_duty/rows").count() == 1
    with stopped_at(UpsertTable, "upsert", call=2):
        process_batch(63, 64, -1, 2**63 - 1, -(2**63))
    shifts_df = process_batch(0, 64, -1, None)
    assert shifts_df.select("total_bills", "active_staff").collect() == [(74, 68)]
    assert not Path(out, "streams/daypart_demand/checkpoint/state").exists()
