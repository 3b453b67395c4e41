"""Tests for tenant-partitioned tables: initial write, overwrite and retry of a failed write."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.compare import assert_same_rows
from tests.written import list_data_files
from tillcast.sources.schemas import to_ddl
from tillcast.sources.tenant_folders import TenantCsv, TenantTable

SCHEMA = {"client_id": "string", "amount": "bigint"}


@pytest.mark.parametrize("kind", [TenantTable, TenantCsv])
def test_second_write_overwrites_only_affected_tenant_partitions(spark, out, kind):
    table = kind(spark, out, SCHEMA)
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], to_ddl(SCHEMA)))
    table.replace(spark.createDataFrame([("b", 3), ("c", 4)], to_ddl(SCHEMA)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", 4)])
    assert len(list_data_files(out)) == 3


def test_failed_initial_write_leaves_no_rows_and_can_be_retried(spark, out):
    table = TenantCsv(spark, out, SCHEMA)
    df = spark.createDataFrame([("a", 1), ("b", 2)], to_ddl(SCHEMA))
    failing_expr = when(col("amount") == 1, col("amount")).otherwise(
        raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(df.withColumn("amount", failing_expr))
    assert table.read().isEmpty()
    table.replace(df)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
