"""Storage for the current model of each tenant and task."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, localtimestamp, when

from tillcast.functions.tenant_ids import get_tenant_buckets, tenant_bucket
from tillcast.models.scoring import TASKS
from tillcast.operators.model_audit import MODEL_KEY
from tillcast.operators.relational import get_latest_per_key, get_newer_records
from tillcast.sources import schemas
from tillcast.sources.upsert_table import UpsertTable

# Ordering columns that determine the latest upload for a tenant and task.
UPLOAD_ORDER = ("uploaded_at", "upload_id")

_UNKNOWN_TASK = "other"


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each tenant and task, whether or not it is valid."""
    return get_latest_per_key(uploads, MODEL_KEY, UPLOAD_ORDER)


class ModelStore:
    """Stores models as rows, partitioned by task and tenant bucket.

    Publishing atomically replaces only the given models. Loading one model reads one partition,
    and loading all of them avoids opening a file per tenant.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        task = when(col("task").isin(*TASKS), col("task")).otherwise(_UNKNOWN_TASK)
        partition_key = concat_ws("-", task, tenant_bucket())
        self._table = UpsertTable(spark, path, schemas.MODELS, MODEL_KEY, partition_key)

    def read(
        self, task: str | None = None, tenants: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current models, optionally filtered by task (one of `TASKS`) and tenants."""
        tasks = [task] if task else [*TASKS, _UNKNOWN_TASK]
        partitions = {
            f"{name}-{bucket}"
            for name in tasks
            for bucket in get_tenant_buckets(tenants)
        }
        models = self._table.read(parts=partitions)
        return (
            models
            if tenants is None
            else models.filter(col("client_id").isin(list(tenants)))
        )

    def publish(
        self, models: DataFrame, run_id: str | None = None, task: str | None = None
    ) -> DataFrame:
        """Upsert newly trained models, then read back the run's models, optionally for one task."""
        run_id = run_id or uuid.uuid4().hex
        audit_cols = {"uploaded_at": localtimestamp(), "run_id": lit(run_id)}
        self._table.upsert(models.withColumns(audit_cols))
        return self.published_by(run_id, task)

    def published_by(self, run_id: str, task: str | None = None) -> DataFrame:
        """Return the current models that were trained by the given run."""
        return self.read(task).filter(col("run_id") == run_id)

    def publish_uploads(self, uploads: DataFrame) -> None:
        """Upsert only uploads newer than the stored models, so they can arrive out of order."""
        version = self._table.version
        newer_uploads = get_newer_records(
            uploads, self._table.read(version), MODEL_KEY, UPLOAD_ORDER
        )
        self._table.upsert(newer_uploads, version + 1)
