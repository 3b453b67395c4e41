"""Job input configuration, and readers that enforce the declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.tenant_ids import require_safe_id
from tillcast.functions.timeparts import normalize_open_time, utc_wall_clock
from tillcast.models.scoring import DEMAND, SALES, Scorer, demand_scorer, sales_scorer
from tillcast.operators.activity import to_bill_activity
from tillcast.operators.demand import aggregate_shift_demand
from tillcast.operators.export_lines import extract_tenant_id
from tillcast.operators.registry import scan_registry, select_tenants
from tillcast.operators.relational import prevent_inlining, filter_by_tenants
from tillcast.operators.sales import daily_totals
from tillcast.operators.staff import employee_shifts
from tillcast.sources import schemas
from tillcast.sources.bills_table import BillsTable
from tillcast.sources.model_store import ModelStore, get_latest_uploads
from tillcast.sources.raw_files import read_export_files, read_registry_files
from tillcast.sources.tenant_folders import TenantTable
from tillcast.workspace import exists, materialize

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Source:
    """A job's input configuration. A plain folder path is accepted wherever a `Source` is.

    Attributes:
        folder: Holds each input table as a file or folder, `<table>.<file_format>`.
        tenants: Restricts the job to these tenants. Unsafe ids are rejected.
        bills: A landed, merged or consolidated table, to read instead of the folder's bills.
        model_store: A store written by a training job, to read instead of the folder's uploads.
        trust_estimators: Whether to unpickle that store's regressors, which can run arbitrary code.
        time_format: An additional format to accept for open times, such as `MM/dd/yyyy HH:mm`.
        file_format: The format of the tables; any self-describing format that Spark supports.
        export_files: A folder of tenants' CSV files, to read instead of `bill_export_lines`.
        registry_files: A folder of JSON documents, to read instead of `tenant_configs`.
        typed_times: Whether open times are timestamps. Timezone-aware values are read in UTC.
    """

    folder: str
    tenants: Sequence[str] | None = None
    bills: str | None = None
    model_store: str | None = None
    trust_estimators: bool = False
    time_format: str | None = None
    file_format: str = "parquet"
    export_files: str | None = None
    registry_files: str | None = None
    typed_times: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.tenants, str):
            raise TypeError("Pass tenants as a list of ids, also if there is only one.")
        for tenant in self.tenants or ():
            require_safe_id(tenant)


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str,
    typed_times: bool = False,
) -> DataFrame:
    """Read an input table, failing if a declared column is missing or has the wrong type."""
    schema = schemas.INPUT_TABLES[table]
    df = spark.read.load(path, file_format)
    if typed_times:
        df = _cast_open_times_to_string(df)
    schemas.validate_schema(df, schema, table)
    return df.select(*schema).withColumnsRenamed(schemas.SOURCE_NAMES)


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream an input table from a folder that receives new Parquet files.

    If the folder already contains files, their schema is validated as in `read_table`.
    """
    try:
        read_table(spark, path, table, "parquet")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schemas.to_ddl(schemas.INPUT_TABLES[table]))
    df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return df.withColumnsRenamed(schemas.SOURCE_NAMES)


def _cast_open_times_to_string(bills: DataFrame) -> DataFrame:
    """Cast timestamp open times to strings, so they follow the same parsing rules as raw ones."""
    col_name = "bill_open_date_time"
    wall_clock_by_type = {
        "timestamp_ntz": col(col_name),
        "timestamp": utc_wall_clock(col(col_name)),
    }
    wall_clock = wall_clock_by_type.get(dict(bills.dtypes).get(col_name))
    if wall_clock is None:
        return bills
    return bills.withColumn(col_name, prevent_inlining(wall_clock.cast("string")))


class Inputs:
    """The inputs of one run, loaded lazily and filtered to the run's tenants."""

    def __init__(self, spark: SparkSession, source: Source | str):
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(str(source))

    @cached_property
    def bills(self) -> DataFrame:
        """The bills, with `bill_created_by` renamed to `employee_id`."""
        path = self.source.bills
        if path is None:
            return self.prepare(self._read("bills"))
        merged_table = BillsTable(self.spark, self._existing(path))
        if merged_table.version:
            return self.prepare(merged_table.read())
        schema = schemas.TYPED_BILLS if self.source.typed_times else schemas.BILLS
        landed_df = TenantTable(self.spark, path, schema).read(self.source.tenants)
        return self.prepare(_cast_open_times_to_string(landed_df))

    @cached_property
    def activity(self) -> DataFrame:
        """The bills with a parseable open time, each assigned a date and daypart."""
        return to_bill_activity(self.bills)

    @cached_property
    def daily(self) -> DataFrame:
        """Total sales per tenant and date."""
        return daily_totals(self.activity)

    @cached_property
    def demand(self) -> DataFrame:
        """Bill counts per tenant, date and daypart."""
        return aggregate_shift_demand(self.activity)

    @cached_property
    def employee_shifts(self) -> DataFrame:
        """Bill counts per shift and employee."""
        return employee_shifts(self.activity)

    @cached_property
    def changes(self) -> DataFrame:
        """The CDC feed for bills."""
        return self.prepare(self._read("bill_changes"))

    @cached_property
    def export_lines(self) -> DataFrame:
        """The raw lines of the tenants' CSV exports."""
        path = self.source.export_files
        lines = (
            read_export_files(self.spark, path)
            if path
            else self._read("bill_export_lines")
        )
        return self.restrict(lines, extract_tenant_id())

    @cached_property
    def registry(self) -> DataFrame:
        """The tenant id and status of every registry document."""
        path = self.source.registry_files
        configs = (
            read_registry_files(self.spark, path)
            if path
            else self._read("tenant_configs")
        )
        return self.restrict(scan_registry(configs))

    @cached_property
    def exclusions(self) -> DataFrame:
        """The tenants that jobs must skip."""
        return self._read("tenant_exclusions")

    @cached_property
    def selected(self) -> DataFrame:
        """The tenants selected for processing."""
        return select_tenants(self.registry, self.exclusions)

    @cached_property
    def uploads(self) -> DataFrame:
        """The full history of model uploads."""
        return self.restrict(self._read("model_uploads"))

    @cached_property
    def models(self) -> DataFrame:
        """The current model for each tenant and task."""
        return self._models()

    @cached_property
    def sales_scorer(self) -> Scorer:
        """A scorer for the current sales models, excluding invalid ones."""
        return sales_scorer(self._models(SALES), self.source.trust_estimators)

    @cached_property
    def demand_scorer(self) -> Scorer:
        """A scorer for the current demand models, excluding invalid ones."""
        return demand_scorer(self._models(DEMAND))

    def pin_to_selected(self, scorer: Scorer) -> Scorer:
        """Return a scorer with the selected tenants' models materialized for repeated scoring."""
        return replace(
            scorer, models=materialize(filter_by_tenants(scorer.models, self.selected))
        )

    def for_all_tenants(self) -> "Inputs":
        """Return the same inputs without the tenant filter."""
        return Inputs(self.spark, replace(self.source, tenants=None))

    def prepare(self, bills: DataFrame) -> DataFrame:
        """Apply the source's tenant filter and time format to bills or bill changes."""
        bills = self.restrict(bills)
        time_format = self.source.time_format
        if time_format is None:
            return bills
        normalized_time = normalize_open_time(col("bill_open_date_time"), time_format)
        return bills.withColumn(
            "bill_open_date_time", prevent_inlining(normalized_time)
        )

    def restrict(self, df: DataFrame, tenant_col: Column | None = None) -> DataFrame:
        """Filter to the run's tenants, using a predicate that is pushed down to the scan."""
        if self.source.tenants is None:
            return df
        tenant_col = col("client_id") if tenant_col is None else tenant_col
        return df.filter(tenant_col.isin(list(self.source.tenants)))

    def _models(self, task: str | None = None) -> DataFrame:
        """Read the current models. `task` prunes a store's partitions but doesn't filter uploads."""
        if self.source.model_store is None:
            return schemas.conform_to_schema(
                get_latest_uploads(self.uploads), schemas.MODELS
            )
        store = ModelStore(self.spark, self._existing(self.source.model_store))
        return store.read(task, self.source.tenants)

    def _read(self, table: str) -> DataFrame:
        path = f"{self.source.folder}/{table}.{self.source.file_format}"
        return read_table(
            self.spark, path, table, self.source.file_format, self.source.typed_times
        )

    def _existing(self, path: str) -> str:
        if not exists(self.spark, path):
            raise FileNotFoundError(f"Nothing has been written to {path}.")
        return path
