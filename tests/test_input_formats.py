"""Tests for non-Parquet input formats."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tillcast import Source
from tillcast.plans import staffing, tenants
from tillcast.sources.raw_files import read_export_files
from tillcast.sources.schemas import INPUT_TABLES


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_orc_and_parquet_inputs_produce_same_staffing_plan(spark, awkward, tmp_path):
    for table_name in INPUT_TABLES:
        spark.read.parquet(f"{awkward}/{table_name}.parquet").write.orc(
            f"{tmp_path}/{table_name}.orc"
        )
    orc_plan_df = staffing.staffing_plan(
        spark, Source(str(tmp_path), file_format="orc")
    )
    assert_same_rows(orc_plan_df, staffing.staffing_plan(spark, awkward))


@pytest.mark.usefixtures("small_splits")
def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    lines = [str(i) * (i % 4) for i in range(1, 500)]
    (tmp_path / "a_bills.csv").write_text("\n".join(lines))
    (tmp_path / "a+b (copy) 5%.csv").write_bytes(b"x\r\ny\r\n")
    expected = [(line_id, "a_bills.csv", line) for line_id, line in enumerate(lines, 1)]
    expected += [(1, "a+b (copy) 5%.csv", "x"), (2, "a+b (copy) 5%.csv", "y")]
    assert_same_rows(read_export_files(spark, str(tmp_path)), expected)


def test_registry_scan_supports_multiline_json(spark, tmp_path):
    (tmp_path / "a.json").write_text('{\n  "clientID": "a"\n}\n')
    (tmp_path / "cut.json").write_text('{\n  "clientID": "b"')
    scan_df = tenants.tenant_registry_scan(
        spark, Source("unused", registry_files=str(tmp_path))
    )
    assert_same_rows(
        scan_df, [("a.json", "a", "ok"), ("cut.json", None, "bad_document")]
    )
