"""Merge-on-read upserts on plain Parquet, for clusters with no table format offering `MERGE INTO`.

Each partition consists of a base layer and delta layers, in which newer rows supersede older rows
with the same key. An upsert adds a layer to each affected partition and then creates the next
numbered commit, which lists all layers. As a result, a crash leaves either the old or the new state,
only one writer can create the next commit, and no file is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tillcast.operators.key_filter import split_by_keys
from tillcast.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from tillcast.workspace import create_marker, exists, list_names, read_marker

# A partition with more layers than this has its delta layers compacted.
MAX_LAYERS = 8
# Number of pending (delta layer) rows allowed at any table size. Readers broadcast their keys.
MAX_PENDING_ROWS = 500_000
# Large tables may have one pending row per this many base rows. Compaction cost then scales with
# the number of upserted rows, not with the number of upserts times the table size.
ROWS_PER_PENDING_ROW = 4
# Number of files a task keeps open when writing to many partitions, and the buffer size per file.
# The task only has to sort its rows if it writes to more partitions than that.
OPEN_FILES, BYTES_PER_OPEN_FILE = 32, 4 << 20

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Maps each partition to its layers, oldest first, as (batch ID, pending row count).
PartitionLayers = dict[str, list[tuple[str, int]]]


class ConflictError(RuntimeError):
    """Another writer committed the version first. Nothing changed, so the job is safe to retry."""


class _Commit(NamedTuple):
    number: int
    version: int
    batch: str | None
    touched: list[str]
    parts: PartitionLayers


class UpsertTable:
    """A keyed, versioned table. Versions start at 1.

    `part` is the partition expression. It must be the same for all rows with a given key and
    produce at most a few thousand short values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._part = part
        self._stored_schema = {**schema, "deleted": "boolean"}
        self._seen = _Commit(0, 0, None, [], {})

    @property
    def version(self) -> int:
        """The latest version, or 0 before the first upsert."""
        return self._latest().version

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {part for (part,) in df.select(self._part_name()).distinct().collect()}

    def read(
        self, as_of: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or version `as_of`, optionally only the given partitions."""
        return (
            self.read_with_deleted(as_of, parts).filter(~col("deleted")).drop("deleted")
        )

    def read_with_deleted(
        self, as_of: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include tombstones, flagged by the `deleted` column."""
        snapshot = self._as_of(as_of).parts
        selected_parts = snapshot.keys() if parts is None else snapshot.keys() & parts
        return self._merged({part: snapshot[part] for part in sorted(selected_parts)})

    def upserted_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return all rows upserted after `version`, including tombstones, with their `batch`."""
        commits = self._between(version, end_version)
        return self._scan(
            _build_partition_path(commit.batch, part)
            for commit in commits
            for part in commit.touched
        )

    def replaced_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return the replaced rows saved by upserts after `version`, with their `batch`."""
        batch_dirs = (
            f"batch={commit.batch}"
            for commit in self._between(version, end_version)
            if commit.touched
        )
        return self._scan(batch_dirs, "replaced")

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replaced_df: DataFrame | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Upsert `df`, replacing all stored rows with a matching key. Null keys never match.

        Rows where `deleted` is true are tombstones and only delete their key. A table derived from
        a stream or another table passes the source's position as `version` to track its progress.
        With `gather=False`, the shuffle is skipped and each task writes a file to every partition,
        which suits tables with few partitions.
        """
        base_commit = self._latest()
        if version is not None and version <= base_commit.version:
            raise ConflictError(
                f"Version {version} of {self.path} has been written already."
            )
        batch, affected_parts = self._write(df, base_commit, gather)
        if replaced_df is not None and affected_parts:
            conform_to_schema(replaced_df, self.schema).write.parquet(
                f"{self.path}/replaced/batch={batch}"
            )
        delta_paths = [
            _build_partition_path(batch, part)
            for part in affected_parts
            if part in base_commit.parts
        ]
        pending_counts = (
            dict(self._scan(delta_paths).groupBy("part").count().collect())
            if delta_paths
            else {}
        )
        updated_parts = base_commit.parts | {
            part: [
                *base_commit.parts.get(part, []),
                (batch, pending_counts.get(part, 0)),
            ]
            for part in affected_parts
        }
        parts = self._fold(
            updated_parts,
            _select_partitions_to_compact(
                updated_parts, self._allowance(updated_parts)
            ),
            base_commit,
        )
        self._commit(
            _Commit(
                base_commit.number + 1,
                version or base_commit.version + 1,
                batch,
                affected_parts,
                parts,
            )
        )

    def compact(self) -> None:
        """Compact all partitions with multiple layers, so that reading them needs no join."""
        base_commit = self._latest()
        if compaction_plan := {
            part: 0 for part, layers in base_commit.parts.items() if len(layers) > 1
        }:
            parts = self._fold(base_commit.parts, compaction_plan, base_commit)
            self._commit(
                _Commit(base_commit.number + 1, base_commit.version, None, [], parts)
            )

    def expired_paths(self, oldest_needed: int) -> list[str]:
        """List directories that are safe to delete if no version before `oldest_needed` is read."""
        oldest_commit = self._as_of(oldest_needed)
        expired = []
        for subdir in ("rows", "replaced"):
            batches = list_names(self.spark, f"{self.path}/{subdir}")
            for batch in takewhile(
                lambda name: name < f"batch={oldest_commit.number + 1:010d}", batches
            ):
                batch_dir = f"{self.path}/{subdir}/{batch}"
                expired += [
                    f"{batch_dir}/part={part}" for part in self._parts_in(batch_dir)
                ] or [batch_dir]
        return sorted(
            set(expired)
            - {
                f"{self.path}/rows/{layer_path}"
                for layer_path in _get_layer_paths(oldest_commit.parts)
            }
        )

    def _latest(self) -> _Commit:
        """Find the latest commit. Numbers are contiguous, so exponential search avoids a listing."""
        commit_number, step = self._seen.number, 1
        while step:
            found = exists(self.spark, self._marker(commit_number + step))
            commit_number, step = (
                (commit_number + step, step * 2)
                if found
                else (commit_number, step // 2)
            )
        self._seen = self._load(commit_number)
        return self._seen

    def _history(self) -> Iterable[_Commit]:
        return map(self._load, range(self._latest().number, -1, -1))

    def _as_of(self, version: int | None) -> _Commit:
        return next(
            commit
            for commit in self._history()
            if version is None or commit.version <= version
        )

    def _between(self, version: int, end_version: int | None) -> list[_Commit]:
        newer_commits = takewhile(
            lambda commit: commit.version > version, self._history()
        )
        return [
            commit
            for commit in newer_commits
            if end_version is None or commit.version <= end_version
        ]

    def _load(self, commit_number: int) -> _Commit:
        if commit_number == self._seen.number:
            return self._seen
        if not commit_number:
            return _Commit(0, 0, None, [], {})
        return _Commit(
            **json.loads(read_marker(self.spark, self._marker(commit_number)))
        )

    def _commit(self, commit: _Commit) -> None:
        try:
            create_marker(
                self.spark, self._marker(commit.number), json.dumps(commit._asdict())
            )
        except FileExistsError as error:
            raise ConflictError(
                f"Another writer has just changed {self.path}."
            ) from error
        self._seen = commit

    def _merged(self, parts: PartitionLayers) -> DataFrame:
        """Merge the layers of the given partitions, dropping rows superseded by a newer layer."""
        df = self._scan(_get_layer_paths(parts))
        delta_paths = _get_layer_paths(parts, lowest=1)
        if delta_paths:
            delta_keys_df = (
                self._scan(delta_paths).select(*self.keys, "batch").alias("new")
            )
            join_conditions = [
                col(f"old.{key}") == col(f"new.{key}") for key in self.keys
            ]
            join_conditions.append(col("old.batch") < col("new.batch"))
            if (
                pending_count := sum(map(_count_pending_rows, parts.values()))
            ) <= MAX_PENDING_ROWS:
                df = df.alias("old").join(
                    broadcast(delta_keys_df), join_conditions, "anti"
                )
            else:
                candidates_df, unmatched_df = split_by_keys(
                    df, delta_keys_df, self.keys, pending_count
                )
                df = (
                    candidates_df.alias("old")
                    .join(delta_keys_df, join_conditions, "anti")
                    .union(unmatched_df)
                )
        return df.select(*self._stored_schema)

    def _allowance(self, parts: PartitionLayers) -> int:
        """Return the pending row limit, counting base rows only when necessary."""
        if sum(map(_count_pending_rows, parts.values())) <= MAX_PENDING_ROWS:
            return MAX_PENDING_ROWS
        base_df = self._scan(
            _get_layer_paths({part: layers[:1] for part, layers in parts.items()})
        )
        return max(MAX_PENDING_ROWS, base_df.count() // ROWS_PER_PENDING_ROW)

    def _fold(
        self,
        parts: PartitionLayers,
        compaction_plan: dict[str, int],
        base_commit: _Commit,
    ) -> PartitionLayers:
        """Compact each partition in `compaction_plan`, starting at its given layer index."""
        if not compaction_plan:
            return parts
        layers_to_compact = {
            part: parts[part][start_layer:]
            for part, start_layer in compaction_plan.items()
        }
        batch, _ = self._write(self._merged(layers_to_compact), base_commit)
        return parts | {
            part: [
                *parts[part][:start_layer],
                (
                    batch,
                    _count_pending_rows(layers_to_compact[part]) if start_layer else 0,
                ),
            ]
            for part, start_layer in compaction_plan.items()
        }

    def _scan(self, relative_paths: Iterable[str], subdir: str = "rows") -> DataFrame:
        root = f"{self.path}/{subdir}"
        schema = {**self._stored_schema, "batch": "string", "part": "string"}
        if not (
            paths := [f"{root}/{relative_path}" for relative_path in relative_paths]
        ):
            return create_empty_df(self.spark, schema)
        try:
            return (
                self.spark.read.schema(to_ddl(schema))
                .option("basePath", root)
                .parquet(*paths)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise LookupError(
                f"Retention has removed this version of {self.path}."
            ) from error

    def _write(
        self, df: DataFrame, base_commit: _Commit, gather: bool = True
    ) -> tuple[str, list[str]]:
        """Write a batch and return its ID and partitions. Batch IDs sort in commit order."""
        batch = f"{base_commit.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        batch_dir = f"{self.path}/rows/batch={batch}"
        df = conform_to_schema(df, self._stored_schema).fillna({"deleted": False})
        df = df.withColumn("part", self._part_name())
        if gather:
            _write_parquet(
                df if self._part is None else df.hint("rebalance", "part"), batch_dir
            )
        else:
            with _enable_concurrent_writers(df.sparkSession):
                _write_parquet(
                    df, batch_dir, **{"parquet.block.size": BYTES_PER_OPEN_FILE}
                )
        return batch, self._parts_in(batch_dir)

    def _parts_in(self, batch_dir: str) -> list[str]:
        names = list_names(self.spark, batch_dir)
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _part_name(self) -> Column:
        return lit("all") if self._part is None else self._part.cast("string")

    def _marker(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:010d}"


def _write_parquet(df: DataFrame, path: str, **options: object) -> None:
    """Write partitioned Parquet with the v2 writer, which delta-encodes IDs and timestamps."""
    writer = df.write.partitionBy("part").option("parquet.writer.version", "v2")
    writer.options(**options).parquet(path, compression="zstd")


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers.

    By default each task sorts all its rows by partition, which spills on large inputs.
    """
    original_value = spark.conf.get(_MAX_WRITERS_CONFIG_KEY)
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, max(int(original_value), OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, original_value)


def _select_partitions_to_compact(
    parts: PartitionLayers, pending_row_limit: int
) -> dict[str, int]:
    """Map each partition that needs compaction to the index of its first layer to compact.

    Only the partitions with the most pending rows are fully rewritten.
    """
    compaction_plan = {}
    excess_rows = sum(map(_count_pending_rows, parts.values())) - pending_row_limit
    for part, layers in sorted(
        parts.items(), key=lambda item: -_count_pending_rows(item[1])
    ):
        if excess_rows > 0:
            compaction_plan[part], excess_rows = 0, excess_rows - _count_pending_rows(
                layers
            )
        elif len(layers) > MAX_LAYERS:
            compaction_plan[part] = 1
    return compaction_plan


def _count_pending_rows(layers: list[tuple[str, int]]) -> int:
    return sum(row_count for _, row_count in layers)


def _get_layer_paths(parts: PartitionLayers, lowest: int = 0) -> list[str]:
    return [
        _build_partition_path(batch, part)
        for part in parts
        for batch, _ in parts[part][lowest:]
    ]


def _build_partition_path(batch: str, part: str) -> str:
    return f"batch={batch}/part={part}"
