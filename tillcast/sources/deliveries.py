"""Per-tenant exports of models, metric reports and predictions.

The layout is `tenant=<id>/task=<task>/item=<item>/`, with one file per partition. The items are
`model` (a JSON document), `report` (six lines of text), and `forecast` and `plan` (CSV files).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    create_map,
    explode,
    from_json,
    inline,
    lit,
    split,
    struct,
    to_json,
)

from tillcast.functions.metrics import METRICS, report_line
from tillcast.functions.timeparts import daypart_index
from tillcast.models.scoring import DEMAND, SALES, TASKS
from tillcast.sources import schemas
from tillcast.sources.mounted_files import make_text_format
from tillcast.sources.tenant_folders import (
    FOLDER,
    TenantCsv,
    repartition_and_sort_by_tenant,
    read_text_files,
    overwrite_partitions,
    list_partitions,
    with_tenant_partition,
    write_new_partitions,
)
from tillcast.workspace import exists

MODEL, REPORT = "model", "report"

_PARTITION_SCHEMA = {FOLDER: "string", "task": "string", "item": "string"}
_DOCUMENT_SCHEMA = {**schemas.MODELS, "train_rows": "bigint", "mae": "double"}
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class DeliveryStore:
    """Per-tenant export folders. Writing an item overwrites it for that tenant and task only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        shift_order = ["date", daypart_index(F.col("daypart"))]
        self.forecast = TenantCsv(
            spark,
            path,
            schemas.SALES_FORECAST,
            ["date"],
            {"task": SALES, "item": "forecast"},
        )
        self.plan = TenantCsv(
            spark,
            path,
            schemas.STAFFING_PLAN,
            shift_order,
            {"task": DEMAND, "item": "plan"},
        )

    def write(self, df: DataFrame, *items: str) -> None:
        """Write `MODEL` files, `REPORT` files or both, from one row per tenant and task."""
        serializers = {MODEL: _serialize_model, REPORT: _format_report}
        contents = create_map(
            *(col for item in items for col in (lit(item), serializers[item](df)))
        )
        self._replace(
            with_tenant_partition(df).select(
                "*", explode(contents).alias("item", "value")
            )
        )

    def withdraw_models(
        self, retained_models: DataFrame, tenants: Sequence[str] | None = None
    ) -> None:
        """Truncate the model files of the given tenants (default: all), except `retained_models`."""
        if not exists(self.spark, self.path):
            return
        stored_df = list_partitions(
            self.spark, self.path, _PARTITION_SCHEMA, tenants
        ).filter(F.col("item") == MODEL)
        stale_df = stored_df.join(
            with_tenant_partition(retained_models), [FOLDER, "task"], "left_anti"
        )
        self._replace(stale_df.withColumn("value", lit("")))

    def models(self) -> DataFrame:
        """Read the delivered models, with `train_rows` and `mae` for those trained by tillcast."""
        documents = self._read(MODEL, "json", _DOCUMENT_SCHEMA, **_JSON_OPTIONS)
        return documents.select(*_DOCUMENT_SCHEMA).filter(
            F.col("client_id").isNotNull()
        )

    def models_of(self, tenants: DataFrame, task: str | None = None) -> DataFrame:
        """Read the given tenants' `models` for one task or both, scanning only their partitions."""
        files_df = self._texts(MODEL, tenants, [task] if task else TASKS)
        fields = {
            name: data_type
            for name, data_type in _DOCUMENT_SCHEMA.items()
            if name != "task"
        }
        document = from_json("value", schemas.to_ddl(fields), _JSON_OPTIONS)
        documents = files_df.select("task", inline(array(document)))
        return documents.select(*_DOCUMENT_SCHEMA).filter(
            F.col("client_id").isNotNull()
        )

    def reports(self, tenants: DataFrame) -> DataFrame:
        """Read the given tenants' reports as a `report` array of lines per tenant and task."""
        files_df = self._texts(REPORT, tenants, TASKS)
        lines = array_remove(split("value", "\n"), "").alias("report")
        joined_df = files_df.join(
            with_tenant_partition(tenants.select("client_id")), FOLDER
        )
        return joined_df.select("client_id", "task", lines)

    def _replace(self, df: DataFrame) -> None:
        df = df.select(*_PARTITION_SCHEMA, "value")
        partition_cols = list(_PARTITION_SCHEMA)
        remaining_df = write_new_partitions(
            df,
            repartition_and_sort_by_tenant(df, partition_cols),
            self.path,
            make_text_format(".txt"),
        )
        if remaining_df is not None:
            writer = (
                repartition_and_sort_by_tenant(remaining_df, partition_cols)
                .write.format("text")
                .partitionBy(*partition_cols)
            )
            overwrite_partitions(self.spark, writer, self.path)

    def _texts(self, item: str, tenants: DataFrame, tasks: Sequence[str]) -> DataFrame:
        task = explode(lit(list(tasks))).alias("task")
        partitions_df = with_tenant_partition(tenants).select(
            FOLDER, task, lit(item).alias("item")
        )
        return read_text_files(partitions_df, self.path).filter(F.col("item") == item)

    def _read(
        self, item: str, file_format: str, schema: schemas.Schema, **options: object
    ) -> DataFrame:
        schema = {**schema, **_PARTITION_SCHEMA}
        if not exists(self.spark, self.path):
            return schemas.create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            self.path, file_format, schemas.to_ddl(schema), **options
        )
        if not df.inputFiles():
            return schemas.create_empty_df(self.spark, schema)
        return df.filter(F.col("item") == item)


def _serialize_model(models: DataFrame) -> Column:
    fields = [
        name for name in _DOCUMENT_SCHEMA if name in models.columns and name != "task"
    ]
    return to_json(struct(*fields), _JSON_OPTIONS)


def _format_report(metrics: DataFrame) -> Column:
    return concat_ws("\n", *(report_line(name, metrics[name]) for name in METRICS))
