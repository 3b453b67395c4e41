"""Streaming jobs that maintain demand and productivity metrics and alert on demand surges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.functions.tenant_ids import tenant_bucket
from tillcast.operators import staff
from tillcast.operators.activity import (
    SHIFT_KEYS,
    to_bill_activity,
    filter_operating_hours,
)
from tillcast.operators.demand import aggregate_shift_demand
from tillcast.operators.key_filter import prefilter_by_keys
from tillcast.operators.relational import add_increments
from tillcast.operators.staffing import demand_surges
from tillcast.sources import schemas
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.batches import (
    month_partition,
    for_each_version,
    build_member_bitmaps,
    merge_member_bitmaps,
    upsert_once,
)
from tillcast.workspace import materialized

_DAYPART_KEY_SCHEMA = {"client_id": "string", "daypart": "string"}
_SHIFTS_SCHEMA = {**schemas.SHIFT, "total_bills": "bigint", "active_staff": "bigint"}
_STAFF_BITMAP_SCHEMA = {**schemas.SHIFT, "word": "bigint", "bits": "bigint"}
_BILL_BITMAP_KEY_SCHEMA = {**schemas.SHIFT, "employee_id": "bigint", "word": "bigint"}
_WORKLOADS_SCHEMA = {
    **_DAYPART_KEY_SCHEMA,
    "employee_shifts": "bigint",
    "shift_bills": "bigint",
}
_ALERTS_SCHEMA = {**schemas.SHIFT, "predicted_bills": "double", "threshold": "bigint"}


def stream_daypart_demand(
    bills: DataFrame, output_dir: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Incrementally update the bill count and exact distinct employee count for each shift.

    Previously seen employee IDs are stored as bitmaps in a table partitioned by month.
    """
    spark = bills.sparkSession
    stream_dir = Outputs(spark, output_dir).stream_path("daypart_demand")
    shifts_table = UpsertTable(
        spark, f"{stream_dir}/shifts", _SHIFTS_SCHEMA, SHIFT_KEYS, month_partition()
    )
    bitmaps_table = UpsertTable(
        spark,
        f"{stream_dir}/on_duty",
        _STAFF_BITMAP_SCHEMA,
        [*SHIFT_KEYS, "word"],
        month_partition(),
    )
    activity_df = filter_operating_hours(to_bill_activity(bills)).select(
        *staff.EMPLOYEE_SHIFT_KEY, "total_bills"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return build_member_bitmaps(
            batch_df,
            SHIFT_KEYS,
            "employee_id",
            F.sum("total_bills").alias("total_bills"),
        )

    def update_demand(batch_df: DataFrame, version: int) -> None:
        months = shifts_table.parts_of(batch_df)
        stored_bitmaps_df = bitmaps_table.read(version - 1, months)
        previous_totals_df = shifts_table.read(version - 1, months)
        with materialized(
            merge_member_bitmaps(batch_df, stored_bitmaps_df, SHIFT_KEYS)
        ) as merged_df:
            upsert_once(
                bitmaps_table, merged_df.filter(col("new_members") > 0), version
            )
            increments_df = merged_df.select(
                *SHIFT_KEYS, "total_bills", col("new_members").alias("active_staff")
            )
            totals_df = add_increments(
                prefilter_by_keys(previous_totals_df, increments_df, SHIFT_KEYS),
                increments_df,
                SHIFT_KEYS,
            )
            upsert_once(shifts_table, totals_df, version)

    if shifts_table.version > bitmaps_table.version:
        raise RuntimeError(
            f"{stream_dir} has no record of who was on duty. Use a new output folder."
        )
    for_each_version(activity_df, stream_dir, every, update_demand, aggregate_batch)
    return shifts_table.read()


def stream_daypart_productivity(
    bills: DataFrame, output_dir: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Incrementally update the average number of bills per employee shift.

    Bills are deduplicated no matter how late a duplicate arrives. Previously seen bill IDs are
    stored as bitmaps in a table partitioned by month.
    """
    spark = bills.sparkSession
    stream_dir = Outputs(spark, output_dir).stream_path("daypart_productivity")
    bitmaps_table = UpsertTable(
        spark,
        f"{stream_dir}/seen",
        {**_BILL_BITMAP_KEY_SCHEMA, "bits": "bigint"},
        list(_BILL_BITMAP_KEY_SCHEMA),
        month_partition(),
    )
    workloads_table = UpsertTable(
        spark,
        f"{stream_dir}/workloads",
        _WORKLOADS_SCHEMA,
        [*_DAYPART_KEY_SCHEMA],
        tenant_bucket(),
    )
    activity_df = staff.filter_known_employees(
        filter_operating_hours(to_bill_activity(bills))
    )

    def update_workloads(batch_df: DataFrame, version: int) -> None:
        stored_bitmaps_df = bitmaps_table.read(
            version - 1, bitmaps_table.parts_of(batch_df)
        )
        with (
            materialized(staff.build_bill_bitmaps(batch_df)) as batch_bitmaps_df,
            materialized(
                staff.merge_words(stored_bitmaps_df, batch_bitmaps_df)
            ) as merged_df,
        ):
            upsert_once(
                bitmaps_table,
                merged_df.filter(~col("bits").eqNullSafe(col("earlier"))),
                version,
            )
            previous_totals_df = workloads_table.read(
                version - 1, workloads_table.parts_of(merged_df)
            )
            totals_df = add_increments(
                previous_totals_df,
                staff.compute_workload_increments(merged_df),
                list(_DAYPART_KEY_SCHEMA),
            )
            upsert_once(workloads_table, totals_df, version)

    for_each_version(
        activity_df.select(*staff.EMPLOYEE_SHIFT_KEY, "bill_id"),
        stream_dir,
        every,
        update_workloads,
    )
    avg_bills_per_staff = (col("shift_bills") / col("employee_shifts")).alias(
        "avg_bills_per_staff"
    )
    return workloads_table.read().select(
        *_DAYPART_KEY_SCHEMA, "employee_shifts", avg_bills_per_staff
    )


def stream_demand_alerts(
    bills: DataFrame,
    source: Source | str,
    output_dir: str | None = None,
    *,
    factor: float = 2.0,
    every: str | None = None,
) -> DataFrame:
    """Alert once per shift when a selected tenant's bill count reaches `factor` times the forecast.

    The registry and models are loaded from `source` once, when the stream starts.
    """
    spark = bills.sparkSession
    inputs = Inputs(spark, source)
    stream_dir = Outputs(spark, output_dir).stream_path("demand_alerts")
    scorer = inputs.pin_to_selected(inputs.demand_scorer)
    alerts_table = UpsertTable(
        spark, f"{stream_dir}/alerts", _ALERTS_SCHEMA, SHIFT_KEYS, month_partition()
    )

    def emit_alerts(changed_shifts_df: DataFrame, version: int) -> None:
        surges_df = demand_surges(changed_shifts_df, scorer, factor)
        existing_alerts_df = alerts_table.read(
            version - 1, alerts_table.parts_of(changed_shifts_df)
        )
        upsert_once(
            alerts_table,
            surges_df.join(existing_alerts_df, list(SHIFT_KEYS), "left_anti"),
            version,
        )

    demand_df = aggregate_shift_demand(to_bill_activity(inputs.prepare(bills)))
    for_each_version(demand_df, stream_dir, every, emit_alerts)
    return alerts_table.read()
