"""Streaming jobs that incrementally update tables from bills, change events or export lines.

Each job takes a streaming DataFrame (e.g. from `sources.inputs.read_stream`), processes all
available data and returns the table it maintains. Rerunning it with the same output directory
resumes from the checkpoint. Set `every` to a trigger interval such as "1 minute" to keep it running.
"""

from tillcast.streaming.ingest import stream_bill_exports_ingest, stream_bills_merge
from tillcast.streaming.sales import stream_daily_sales, stream_sales_forecast
from tillcast.streaming.staffing import (
    stream_daypart_demand,
    stream_daypart_productivity,
    stream_demand_alerts,
)

__all__ = [
    "stream_bill_exports_ingest",
    "stream_bills_merge",
    "stream_daily_sales",
    "stream_daypart_demand",
    "stream_daypart_productivity",
    "stream_demand_alerts",
    "stream_sales_forecast",
]
