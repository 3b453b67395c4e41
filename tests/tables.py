"""Builders for test input tables. All tenants, bills and malformed strings are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.operators.export_lines import HEADER
from tillcast.sources.schemas import INPUT_TABLES

START_DATE = date(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<struct<feature:string,weight:double>>": pa.list_(
        pa.struct([("feature", pa.string()), ("weight", pa.float64())])
    ),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-01-05",
    "2024-01-05 12:0",
    " 2024-01-05 12:00:00",
    "2024-01-05 12:00:00\n",
    "2024-01-05t12:00:00",
    "2024-01-05 12:00:00+02:00",
    "2024-01-05 12:00:00.",
    "2024-01-05 12:00:00.1234567",
    "2024-01-05 24:00:00",
    "2024-01-05 12:00:60",
    "2023-02-29 12:00:00",
    "2024-13-01 12:00:00",
    "0000-00-00 00:00:00",
    "1677-12-31 23:59:59",
    "2262-01-01 00:00:00",
    "２０２４-01-05 12:00:00",
    'clock "unset", sorry',
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables. The registry defaults to every tenant that has bills."""
    tenants = sorted({row["client_id"] for row in tables.get("bills", [])})
    tables.setdefault("tenant_configs", registry(*tenants))
    for table_name in INPUT_TABLES:
        write_table(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def make_date(day_offset: int) -> date:
    return START_DATE + timedelta(day_offset)


def make_timestamp_str(day_offset: int, hour: int = 12) -> str:
    return f"{make_date(day_offset)} {hour:02d}:30:00"


def make_bill(
    tenant, bill_id, opened_at, total="10.00", employee=1, business_day=START_DATE
) -> dict:
    return {
        "client_id": tenant,
        "bill_id": bill_id,
        "business_day": business_day,
        "bill_created_by": employee,
        "bill_total": None if total is None else Decimal(str(total)),
        "bill_open_date_time": opened_at,
        "date_key": business_day and int(f"{business_day:%Y%m%d}"),
    }


def make_daily_bills(tenant: str, totals, hour: int = 12, step: int = 1) -> list[dict]:
    return [
        make_bill(
            tenant,
            i,
            make_timestamp_str(i * step, hour),
            total,
            business_day=make_date(i * step),
        )
        for i, total in enumerate(totals)
    ]


def make_seasonal_bills(
    tenant: str, num_days: int, hours=(3, 8, 12, 13, 19, 20)
) -> list[dict]:
    """Build bills with weekly seasonality and noise on `num_days` dates, skipping closed days."""
    rng = random.Random(tenant)
    open_days = [day for day in range(2 * num_days) if day % 17 != 16][:num_days]
    bills = []
    for day in open_days:
        for hour in [hours[-1], *rng.choices(hours, k=3 + day % 7)]:
            total = f"{rng.uniform(8, 30):.2f}"
            employee = rng.randint(1, 4) + day // 50
            business_day = make_date(day - (hour < 4))
            bills.append(
                make_bill(
                    tenant,
                    len(bills),
                    make_timestamp_str(day, hour),
                    total,
                    employee,
                    business_day,
                )
            )
    return bills


def make_change(
    change_id: int, minute_offset: int, change_type: str, row: dict
) -> dict:
    changed_at = datetime(2024, 3, 10, 2, 0) + timedelta(minutes=minute_offset)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
        **row,
    }


def make_upload(upload_id, tenant, task, intercept, terms, on_day: int = 40) -> dict:
    return {
        "upload_id": upload_id,
        "client_id": tenant,
        "task": task,
        "uploaded_at": datetime.fromisoformat(make_timestamp_str(on_day)),
        "intercept": intercept,
        "terms": terms,
    }


def make_config_rows(*configs: str | None) -> list[dict]:
    return [
        {"config_id": f"c{i}", "config_json": config}
        for i, config in enumerate(configs)
    ]


def registry(*tenants: str) -> list[dict]:
    return make_config_rows(*(json.dumps({"clientID": tenant}) for tenant in tenants))


def make_export_lines(file_name: str, first_id: int, *lines: str | None) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "raw_line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


SALES_TERMS = [
    ("rolling_std_7", -0.11),
    ("lag_7", 0.21),
    ("day_of_week", 3.3),
    ("month", -0.7),
    ("lag_1", 0.12),
    ("lag_14", 0.13),
    ("rolling_mean_7", 0.17),
    ("rolling_mean_14", 0.09),
    ("rolling_mean_30", 0.14),
    ("lag_7", 0.05),
]
DEMAND_TERMS = [
    ("daypart_Lunch", 2.113),
    ("day_of_week", 0.371),
    ("daypart_Breakfast", -1.907),
]


def make_valid_uploads(*tenants: str) -> list[dict]:
    return [
        make_upload(2 * i + offset, tenant, task, 0.613, terms)
        for i, tenant in enumerate(tenants)
        for offset, (task, terms) in enumerate(
            [("sales", SALES_TERMS), ("demand", DEMAND_TERMS)]
        )
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables of edge-case rows, with tenants on both sides of every threshold."""
    bills = _make_edge_case_bills()
    tenants = sorted(
        {row["client_id"] for row in bills} - {"unregistered"} | {"no_bills"}
    )
    return {
        "bills": bills,
        "bill_changes": _make_edge_case_changes(),
        "bill_export_lines": _make_edge_case_lines(),
        "tenant_configs": make_config_rows(
            *(
                json.dumps({"clientID": tenant}, indent=1)
                for tenant in [*tenants, "busy"]
            ),
            None,
            '{"clientID": "unregistered"',
            '{"clientID": "unregistered"} and more',
            '[{"clientID": "unregistered"}]',
            '{"clientid": "unregistered", "owner": {"clientID": "unregistered"}}',
            '{"clientID": 7}',
            '{"clientID": null}',
        ),
        "tenant_exclusions": [
            {"client_id": tenant}
            for tenant in ("excluded", "excluded", "Busy", "busy ", None)
        ],
        "model_uploads": _make_edge_case_uploads([*tenants, "unregistered"]),
    }


def _make_edge_case_bills() -> list[dict]:
    busy_bills = make_seasonal_bills("busy", 110)
    max_amount = "9999999999999999.99"
    return [
        *busy_bills,
        *busy_bills[::40],
        *(
            {**row, "bill_created_by": 9, "bill_total": None}
            for row in busy_bills[::55]
        ),
        *(make_bill("busy", 5, timestamp) for timestamp in INVALID_TIMESTAMPS),
        make_bill("busy", None, make_timestamp_str(3), "-4.50", None, None),
        make_bill("busy", 2**63 - 1, "2024-03-10T02:30:00.5"),
        *(
            make_bill("busy", bill_id, make_timestamp_str(4))
            for bill_id in (-(2**63), -64, -1, 63, 2**40, 2**40 + 64)
        ),
        make_bill("busy", 9001, make_timestamp_str(16), None),
        make_bill("busy", 9002, make_timestamp_str(60), "5000.00"),
        *make_seasonal_bills("BUSY", 60),
        *(
            row
            for n in (1, 7, 8, 29, 30, 36, 37, 38, 42, 43, 44)
            for row in make_seasonal_bills(f"days{n}", n)
        ),
        *make_daily_bills("007", range(1, 61), step=2),
        *make_daily_bills("flat", ["19.99"] * 55),
        *make_daily_bills("zero", ["0.00"] * 45),
        *make_daily_bills("giant", [max_amount] * 9) * 12,
        *make_seasonal_bills("night", 45, hours=(0, 5)),
        *(
            {**row, "bill_created_by": None}
            for row in make_seasonal_bills("no_staff", 12)
        ),
        *({**row, "bill_id": None} for row in make_seasonal_bills("no_ids", 12)),
        *make_seasonal_bills("late_breakfast", 20, hours=(12, 19)),
        make_bill("late_breakfast", 900, make_timestamp_str(19, 7)),
        make_bill("unreadable", 1, "n/a"),
        *make_daily_bills("voided", ["5.00", "6.00"]),
        *(
            row
            for tenant in (
                "excluded",
                "unregistered",
                "o'neil's \"bar\", 1/2",
                "café ",
                "",
            )
            for row in make_seasonal_bills(tenant, 45)
        ),
    ]


def _make_edge_case_changes() -> list[dict]:
    null_key_change = make_change(
        8, 9, "insert", make_bill("busy", None, make_timestamp_str(70))
    )
    return [
        make_change(
            1, 5, "update", make_bill("busy", 0, make_timestamp_str(50), "77.00")
        ),
        make_change(
            2, 1, "update", make_bill("busy", 0, make_timestamp_str(51), "66.00")
        ),
        make_change(4, 7, "delete", make_bill("busy", 1, make_timestamp_str(0))),
        make_change(3, 7, "update", make_bill("busy", 1, make_timestamp_str(0))),
        make_change(5, 2, "delete", make_bill("busy", 2, make_timestamp_str(0))),
        make_change(
            6, 3, "insert", make_bill("busy", 2, make_timestamp_str(33), None, None)
        ),
        make_change(7, 3, "delete", make_bill("busy", 9001, make_timestamp_str(16))),
        null_key_change,
        make_change(9, 9, "insert", make_bill("busy", None, make_timestamp_str(70))),
        make_change(10, 9, "update", make_bill("busy", None, make_timestamp_str(70))),
        make_change(11, 9, "Delete", make_bill("BUSY", 3, make_timestamp_str(200, 8))),
        make_change(12, 9, "delete", make_bill("BUSY", 12345, make_timestamp_str(1))),
        make_change(13, 9, "update", make_bill("007", 10, "n/a")),
        make_change(14, 9, "insert", make_bill("newcomer", 1, make_timestamp_str(1))),
        make_change(15, 9, "insert", make_bill("no_bills", 1, make_timestamp_str(1))),
        make_change(16, 9, "delete", make_bill("voided", 0, make_timestamp_str(0))),
        make_change(17, 9, "delete", make_bill("voided", 1, make_timestamp_str(1))),
        null_key_change,
    ]


def _make_edge_case_uploads(tenants: list[str]) -> list[dict]:
    return [
        *make_valid_uploads(
            *(tenant for tenant in tenants if tenant not in ("days29", "days37"))
        ),
        make_upload(900, "busy", "sales", 1.0, [("lag_7", 1.0)], on_day=10),
        make_upload(901, "BUSY", "sales", -5.0, [], on_day=40),
        make_upload(902, "days44", "sales", 1.0, DEMAND_TERMS, on_day=41),
        make_upload(903, "days44", "demand", math.nan, DEMAND_TERMS, on_day=41),
        make_upload(904, "days38", "sales", 1.0, None, on_day=41),
        make_upload(905, "days38", "demand", 1.0, [None], on_day=41),
        make_upload(
            906, "days36", "demand", 1.0, [("day_of_week", math.inf)], on_day=41
        ),
        make_upload(907, "days42", "demand", None, [(None, 1.0)], on_day=41),
        make_upload(908, "busy", "Sales", 1.0, []),
        make_upload(909, "flat", "sales", 0.0, [("lag_1", 1.0)], on_day=41),
        make_upload(910, "no_ids", "demand", -3.0, [("day_of_week", 1.0)], on_day=41),
    ]


def _make_edge_case_lines() -> list[dict]:
    valid_line = "1,2024-01-05,2,12.5,2024-01-05T12:00:00.25,20240105"
    return [
        *make_export_lines(
            "007_bills.csv",
            1,
            HEADER,
            valid_line,
            valid_line,
            ",,,,,",
            "999999999999999999,2261-12-31,007,-9999999999999999.99,soon,999999999",
            HEADER,
            None,
            "",
            "1,2,3",
            valid_line + ",",
            valid_line + "\n",
            "1234567890123456789,,,,,",
            "١,,,,,",
            ",2023-02-29,,,,",
            ",1677-12-31,,,,",
            ",2024-1-5,,,,",
            ",,-2,,,",
            ",,,$5,,",
            ",,,1.234,,",
            ",,,NaN,,x",
            ",,,,, 1",
        ),
        *make_export_lines("busy_bills.csv", 100, valid_line, "NULL,,,,,"),
        *make_export_lines("busy_bills.csv.tmp", 200, HEADER, valid_line, None),
        *make_export_lines("_bills.csv", 300, valid_line),
    ]
