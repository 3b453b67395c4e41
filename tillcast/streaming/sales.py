"""Streaming jobs that maintain daily sales and sales forecasts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.functions.money import TOTAL_TYPE, sum_money
from tillcast.functions.tenant_ids import tenant_bucket
from tillcast.operators.activity import DAY_KEYS, to_bill_activity
from tillcast.operators.forecast import extend_tails, forecast_origins, origins_of_tails
from tillcast.operators.sales import daily_totals
from tillcast.sources import schemas
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.batches import (
    month_partition,
    for_each_version,
    track_groups,
    upsert_once,
)

_RECENT_DAYS_SCHEMA = {
    **schemas.DAY,
    "total_sales": TOTAL_TYPE,
    "age": "int",
    "observed_dates": "bigint",
}
_FORECASTS_SCHEMA = {**schemas.SALES_FORECAST, "observed_dates": "bigint"}


def stream_daily_sales(
    bills: DataFrame, output_dir: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Incrementally update daily sales totals and bill counts for each tenant."""
    spark = bills.sparkSession
    stream_dir = Outputs(spark, output_dir).stream_path("daily_sales")
    daily_table = UpsertTable(
        spark, f"{stream_dir}/days", schemas.DAILY_TOTALS, DAY_KEYS, month_partition()
    )
    for_each_version(
        daily_totals(to_bill_activity(bills)),
        stream_dir,
        every,
        partial(upsert_once, daily_table),
    )
    return daily_table.read().withColumn(
        "total_sales", col("total_sales").cast("double")
    )


def stream_sales_forecast(
    bills: DataFrame,
    source: Source | str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Recompute a selected tenant's forecast whenever new or late bills change its history.

    Each micro-batch reads only its tenants' last 30 days, which is the forecast's lookback window.
    The registry and models are loaded from `source` once, when the stream starts.
    """
    spark = bills.sparkSession
    inputs = Inputs(spark, source)
    stream_dir = Outputs(spark, output_dir).stream_path("sales_forecast")
    scorer = inputs.pin_to_selected(inputs.sales_scorer)
    recent_days_table = UpsertTable(
        spark,
        f"{stream_dir}/tails",
        _RECENT_DAYS_SCHEMA,
        ["client_id"],
        tenant_bucket(),
    )
    forecasts_table = UpsertTable(
        spark,
        f"{stream_dir}/forecasts",
        _FORECASTS_SCHEMA,
        ["client_id"],
        tenant_bucket(),
    )

    def update_forecasts(batch_df: DataFrame, version: int) -> None:
        previous_df = recent_days_table.read(
            version - 1, recent_days_table.parts_of(batch_df)
        )
        upsert_once(recent_days_table, extend_tails(previous_df, batch_df), version)
        origins_df = origins_of_tails(recent_days_table.upserted_since(version - 1))
        upsert_once(
            forecasts_table,
            forecast_origins(scorer.attach(origins_df), scorer),
            version,
        )

    total_sales = sum_money("total_sales").alias("total_sales")
    changed_days_df = track_groups(
        to_bill_activity(inputs.prepare(bills)), DAY_KEYS, total_sales
    )
    for_each_version(changed_days_df, stream_dir, every, update_forecasts)
    return forecasts_table.read()
