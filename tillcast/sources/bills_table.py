"""A bills table maintained from a change data capture (CDC) feed."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, xxhash64

from tillcast.operators.changes import get_ignored_changes, get_latest_unapplied_changes
from tillcast.operators.key_filter import semi_join_by_keys
from tillcast.sources import schemas
from tillcast.sources.upsert_table import UpsertTable
from tillcast.workspace import create_marker, exists, materialized, read_marker

FIRST_VERSION = 1

BILLS_PER_BUCKET = 5_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 4096
# Low bits of the bill id dropped before hashing, so a tenant's consecutive ids share a bucket.
RUN_BITS = 12
# A snapshot is shuffled only if its files would otherwise have fewer bills than this.
MIN_BILLS_PER_FILE = 10_000

_BILL_KEY = ["client_id", "bill_id"]
_CHANGED_BILLS_SCHEMA = {**schemas.BILLS, **schemas.CHANGE_HEADER}


class BillsTable:
    """Stores each bill with its last applied change, and quarantines invalid changes.

    Voided bills also retain their last change, so merges are idempotent and order-independent.
    A merge reads only the affected buckets. It writes both the new rows and the rows they replace,
    which is enough to update downstream tables incrementally.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.quarantine = UpsertTable(
            spark,
            f"{path}/quarantine",
            {**_CHANGED_BILLS_SCHEMA, "reason": "string"},
            ["change_id"],
        )

    @property
    def version(self) -> int:
        """The table version: `FIRST_VERSION` after the initial load, incremented by each merge."""
        return self._bills.version if exists(self.spark, self._layout) else 0

    def start_from(self, load_snapshot: Callable[[], DataFrame]) -> None:
        """Initialize the table from a snapshot. If already initialized, the snapshot isn't read."""
        if self.version:
            return
        bills = load_snapshot()
        row_count = bills.count()
        if not exists(self.spark, self._layout):
            num_buckets = min(
                max(row_count // BILLS_PER_BUCKET, FEWEST_BUCKETS), MOST_BUCKETS
            )
            create_marker(self.spark, self._layout, str(num_buckets))
        num_files = bills.rdd.getNumPartitions() * self._buckets
        self._bills.upsert(
            bills, FIRST_VERSION, gather=row_count < num_files * MIN_BILLS_PER_FILE
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest unapplied changes, and quarantine those that don't identify a bill."""
        self.quarantine.upsert(get_ignored_changes(changes))
        version = self._bills.version
        stored_df = self._bills.read_with_deleted(
            version, self._bills.parts_of(changes)
        )
        applied_df = stored_df.filter(col("change_id").isNotNull())
        with materialized(
            get_latest_unapplied_changes(changes, applied_df)
        ) as updates_df:
            replaced_df = semi_join_by_keys(
                stored_df.filter(~col("deleted")), updates_df, _BILL_KEY
            )
            self._bills.upsert(updates_df, version + 1, replaced_df)

    def compact(self) -> None:
        """Compact all merges into a single snapshot."""
        self._bills.compact()

    def expired_paths(self, oldest_needed: int) -> list[str]:
        """Return the paths superseded by compaction, given the oldest version still in use."""
        return self._bills.expired_paths(oldest_needed)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the bills as of the given version, by default the latest."""
        return self._bills.read(as_of).select(*schemas.BILLS)

    def tenants_changed_between(self, old_version: int, new_version: int) -> DataFrame:
        """Return the tenants whose bills changed after `old_version` and up to `new_version`."""
        return (
            self._bills.upserted_since(old_version, new_version)
            .select("client_id")
            .distinct()
        )

    def changed_between(self, old_version: int, new_version: int) -> DataFrame:
        """Return the added (`sign` 1) and removed (`sign` -1) rows, with their merge `batch`."""
        added_df = self._bills.upserted_since(old_version, new_version).filter(
            ~col("deleted")
        )
        removed_df = self._bills.replaced_since(old_version, new_version)
        delta_df = added_df.withColumn("sign", lit(1)).unionByName(
            removed_df.withColumn("sign", lit(-1))
        )
        return delta_df.select(*schemas.BILLS, "batch", "sign")

    @property
    def _layout(self) -> str:
        return f"{self.path}/_buckets"

    @cached_property
    def _buckets(self) -> int:
        return int(read_marker(self.spark, self._layout))

    @cached_property
    def _bills(self) -> UpsertTable:
        range_key = coalesce(shiftright("bill_id", RUN_BITS), "date_key")
        bucket = pmod(xxhash64("client_id", range_key), lit(self._buckets))
        return UpsertTable(
            self.spark, f"{self.path}/bills", _CHANGED_BILLS_SCHEMA, _BILL_KEY, bucket
        )
