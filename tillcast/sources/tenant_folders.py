"""Datasets partitioned by tenant (`tenant=<id>`), with per-tenant partition overwrites."""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    to_csv,
)

from tillcast.functions.tenant_ids import tenant_folder
from tillcast.functions.text import plain_number
from tillcast.sources import mounted_files
from tillcast.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from tillcast.workspace import create_marker, exists, materialize, mounted_path

FOLDER = "tenant"
LISTING_TASKS = 128

_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unused null sentinel lets the reader distinguish quoted empty strings from empty fields.
_CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\0"}
_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'


class TenantTable:
    """A Parquet table for unbounded per-tenant data. Large tenants are written by multiple tasks.

    `within` maps sub-partition columns to fixed values, for datasets that share tenant partitions.
    """

    _FORMAT = "parquet"
    _READ_OPTIONS: ClassVar[dict[str, object]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        within: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.within = within or {}
        self._levels = dict.fromkeys([FOLDER, *self.within], "string")

    def read(self, tenants: Sequence[str] | None = None) -> DataFrame:
        """Read the table, pruning partitions to `tenants` if given."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        schema_ddl = to_ddl({**self.schema, **self._levels})
        with _limit_listing_parallelism(self.spark):
            df = self.spark.read.load(
                self.path, self._FORMAT, schema_ddl, **self._READ_OPTIONS
            )
        filtered_df = self._own(_filter_tenant_partitions(df, tenants))
        return filtered_df.filter(col("client_id").isNotNull()).drop(*self._levels)

    def replace(self, df: DataFrame, emptied: DataFrame | None = None) -> None:
        """Overwrite the partitions of the tenants in `df`, leaving other tenants unchanged.

        `emptied` lists tenants with no new rows, whose existing partitions are cleared.
        """
        if emptied is not None:
            emptied = self._stored().join(
                with_tenant_partition(emptied), FOLDER, "left_semi"
            )
        self._replace(df, emptied)

    def replace_all(self, df: DataFrame, among: Sequence[str] | None = None) -> None:
        """Replace the data of all tenants, or those in `among`, with `df`. Evaluates `df` twice."""
        retained_df = with_tenant_partition(df.select("client_id").distinct())
        self._replace(df, self._stored(among).join(retained_df, FOLDER, "left_anti"))

    def append(self, df: DataFrame) -> None:
        """Append rows to their tenant partitions."""
        writer = self._writer(with_tenant_partition(conform_to_schema(df, self.schema)))
        # With the default attempt ID, the commit would include files left behind by a killed run.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.save(self.path, self._FORMAT, mode="append", partitionBy=FOLDER)

    def _replace(self, df: DataFrame, placeholders_df: DataFrame | None) -> None:
        """Overwrite partitions with `df` and clear those in `placeholders_df`.

        Spark only overwrites partitions it writes to, so each cleared partition gets a placeholder
        row that `read` filters out.
        """
        df = with_tenant_partition(conform_to_schema(df, self.schema))
        if placeholders_df is not None:
            df = df.unionByName(placeholders_df, allowMissingColumns=True)
        df = df.withColumns(
            {column: lit(value) for column, value in self.within.items()}
        )
        self._store(df)

    def _store(self, df: DataFrame) -> None:
        root = mounted_path(self.spark, self.path)
        partition_cols = list(self._levels)
        sorted_df = df.hint("rebalance", FOLDER).sortWithinPartitions(*partition_cols)
        file_format = mounted_files.make_parquet_format()
        if not (
            root
            and mounted_files.create_dataset_atomically(
                sorted_df, root, partition_cols, file_format
            )
        ):
            self._overwrite(df)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).format(self._FORMAT).partitionBy(*self._levels)
        overwrite_partitions(self.spark, writer, self.path)

    def _stored(self, among: Sequence[str] | None = None) -> DataFrame:
        return self._own(
            list_partitions(self.spark, self.path, self._levels, among)
        ).select(FOLDER)

    def _own(self, df: DataFrame) -> DataFrame:
        for column, value in self.within.items():
            df = df.filter(col(column) == value)
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.hint("rebalance", FOLDER).write


class TenantCsv(TenantTable):
    """A table with one sorted CSV file per tenant, for data whose size is bounded by a date range.

    Each file has a header. Numbers are written without scientific notation, and nulls as empty
    fields.
    """

    _FORMAT = "csv"
    _READ_OPTIONS: ClassVar = {"header": True, "multiLine": True, **_CSV_READ_OPTIONS}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        order: Sequence[Column | str] = (),
        within: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, within)
        self.order = order

    def read_of(self, tenants: DataFrame) -> DataFrame:
        """Read only the partitions of `tenants`, which may hold any number of tenants."""
        subpartition_cols = (
            lit(value).alias(column) for column, value in self.within.items()
        )
        contents_df = read_text_files(
            with_tenant_partition(tenants).select(FOLDER, *subpartition_cols), self.path
        )
        records = regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 0)
        lines_df = self._own(contents_df).select(
            posexplode(records).alias("number", "line")
        )
        fields = from_csv("line", to_ddl(self.schema), _CSV_READ_OPTIONS)
        parsed_df = lines_df.filter(col("number") > 0).select(inline(array(fields)))
        return parsed_df.filter(col("client_id").isNotNull())

    def _store(self, df: DataFrame) -> None:
        sorted_df = _format_numbers(
            repartition_and_sort_by_tenant(df, [*self._levels, *self.order])
        )
        lines_df = sorted_df.select(
            *self._levels,
            to_csv(struct(*self.schema), _CSV_WRITE_OPTIONS).alias("value"),
        )
        file_format = mounted_files.make_text_format(".csv", ",".join(self.schema))
        if (
            remaining_df := write_new_partitions(df, lines_df, self.path, file_format)
        ) is not None:
            self._overwrite(remaining_df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_csv_writer(
            repartition_and_sort_by_tenant(df, [*self._levels, *self.order])
        )


def with_tenant_partition(df: DataFrame) -> DataFrame:
    """Add the tenant partition column. `client_id` stays in the files so that any ID round-trips."""
    return df.withColumn(FOLDER, tenant_folder(col("client_id")))


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a standard CSV writer with a header, no trimming and no scientific notation."""
    return (
        _format_numbers(df)
        .write.format("csv")
        .options(header=True, **_CSV_WRITE_OPTIONS)
    )


def write_new_partitions(
    df: DataFrame, lines: DataFrame, path: str, file_format: mounted_files.FileFormat
) -> DataFrame | None:
    """Write new partitions directly from tasks and return the unwritten rows of `df`, if any.

    `lines` is `df` serialized as text after `repartition_and_sort_by_tenant`, with the partition
    columns and a `value` column. Overwriting existing partitions and writing to remote storage are
    left to Spark's writers.
    """
    root = mounted_path(df.sparkSession, path)
    partition_cols = lines.drop("value").columns
    if root is None:
        return df
    if mounted_files.create_dataset_atomically(
        lines, root, partition_cols, file_format
    ):
        return None
    existing_df = materialize(
        mounted_files.write_missing_partitions(lines, root, partition_cols, file_format)
    )
    join_conditions = [
        col(f"row.{column}").eqNullSafe(col(f"taken.{column}"))
        for column in partition_cols
    ]
    remaining_df = df.alias("row").join(
        existing_df.alias("taken"), join_conditions, "left_semi"
    )
    return None if existing_df.isEmpty() else remaining_df


def read_text_files(partitions_df: DataFrame, path: str) -> DataFrame:
    """Read each file in the given partitions as one row, with its full text in `value`."""
    spark = partitions_df.sparkSession
    partition_cols = partitions_df.columns
    partition_schema = dict.fromkeys(partition_cols, "string")
    if not exists(spark, path):
        return create_empty_df(spark, {**partition_schema, "value": "string"})
    if root := mounted_path(spark, path):
        return mounted_files.read_partitions(
            _repartition_for_write(partitions_df).distinct(), root
        )
    files_df = spark.read.load(
        path, "binaryFile", f"{_BINARY_FILE_SCHEMA}, {to_ddl(partition_schema)}"
    )
    contents_df = files_df.select(
        *partition_cols, col("content").cast("string").alias("value")
    )
    return contents_df.join(partitions_df, partition_cols, "left_semi")


def list_partitions(
    spark: SparkSession, path: str, levels: Schema, among: Sequence[str] | None = None
) -> DataFrame:
    """List partitions that contain files, for all tenants or those in `among`. Opens no files."""
    if not exists(spark, path):
        return create_empty_df(spark, levels)
    files_df = spark.read.load(
        path, "binaryFile", f"{_BINARY_FILE_SCHEMA}, {to_ddl(levels)}"
    )
    return _filter_tenant_partitions(files_df, among).select(*levels).distinct()


def repartition_and_sort_by_tenant(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Repartition by tenant and sort each partition by `order`."""
    return _repartition_for_write(df).sortWithinPartitions(*order)


def overwrite_partitions(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Save with `writer`, overwriting only the partitions it writes to.

    Dynamic partition overwrite creates and renames every directory a second time, sequentially.
    The first write to a path has nothing to overwrite, so it appends to avoid that cost.
    """
    if _claim_first_write(spark, path):
        writer.save(path, mode="append")
    else:
        writer.save(path, mode="overwrite", partitionOverwriteMode="dynamic")


def _claim_first_write(spark: SparkSession, path: str) -> bool:
    """Try to claim a new path with a marker file. Only one concurrent writer gets True."""
    if exists(spark, path):
        return False
    try:
        create_marker(spark, f"{path}/_begun")
    except FileExistsError:
        return False
    return True


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism.

    By default Spark runs one task per directory, which costs more than the listing itself.
    """
    original_value = spark.conf.get(_LISTING_PARALLELISM_CONFIG_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_CONFIG_KEY, min(int(original_value), LISTING_TASKS)
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_CONFIG_KEY, original_value)


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by tenant into a fixed number of partitions.

    Per-file overhead outweighs data size here, so AQE should not coalesce the partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), FOLDER
    )


def _format_numbers(df: DataFrame) -> DataFrame:
    formatted_cols = {
        name: plain_number(col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(formatted_cols)


def _filter_tenant_partitions(
    df: DataFrame, tenants: Sequence[str] | None
) -> DataFrame:
    if tenants is None:
        return df
    return df.filter(
        col(FOLDER).isin([tenant_folder(lit(tenant_id)) for tenant_id in tenants])
    )
