"""Read and write one file per partition on a filesystem mounted by all executors.

On such a filesystem, Hadoop may spawn a `chmod` process for every file and directory it creates,
and the job then moves and lists the directories sequentially. Here, partitions are distributed
across Spark tasks, which access them directly. Directory names match those of `partitionBy`, so
the output is compatible with Spark's readers.
"""

import os
import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_ROW_GROUP, _FILES_PER_BATCH = 32, 128
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "store_decimal_as_integer": True,
}
_ESCAPE_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileFormat(NamedTuple):
    """A file extension and a function that writes record batches to a path."""

    suffix: str
    write: Callable[[str, Iterator[pa.RecordBatch]], None]


def make_text_format(suffix: str, *header: str) -> FileFormat:
    """Return a text format that writes the `header` lines, then each row's `value` as a line."""

    def write(path: str, batches: Iterator[pa.RecordBatch]) -> None:
        values = (
            batch["value"].cast(pa.large_binary()).to_pylist() for batch in batches
        )
        lines = chain(map(str.encode, header), chain.from_iterable(values))
        with open(path, "wb") as file:
            file.writelines((line or b"") + b"\n" for line in lines)

    return FileFormat(suffix, write)


def make_parquet_format() -> FileFormat:
    """Return a Parquet format whose writer buffers only one row group at a time."""

    def write(path: str, batches: Iterator[pa.RecordBatch]) -> None:
        first_batch = next(batches)
        with pq.ParquetWriter(
            path, first_batch.schema, store_schema=False, **_PARQUET_OPTIONS
        ) as writer:
            for row_group in batched(
                chain([first_batch], batches), _BATCHES_PER_ROW_GROUP
            ):
                writer.write_table(pa.Table.from_batches(row_group))

    return FileFormat(".parquet", write)


def create_dataset_atomically(
    rows: DataFrame, root: str, partition_cols: Sequence[str], file_format: FileFormat
) -> bool:
    """Create the dataset at `root` atomically, or return False if it already exists."""
    if os.path.exists(root):
        return False
    staging_dir = os.path.join(os.path.dirname(root), f".{uuid.uuid4().hex}")
    os.makedirs(staging_dir)
    try:
        write_missing_partitions(
            rows, staging_dir, partition_cols, file_format
        ).write.save(format="noop", mode="append")
        os.rename(staging_dir, root)
    except OSError:
        if not os.path.exists(root):
            raise
        return False
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    return True


def write_missing_partitions(
    rows: DataFrame, root: str, partition_cols: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Write the missing partitions of `rows`, and return those skipped for already having data.

    Nothing is written until the result is evaluated. Each task's rows must be sorted by
    `partition_cols`. Files are written atomically, and a retried task reuses the same file names.
    """
    write_id = uuid.uuid4().hex

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{write_id}{file_format.suffix}"
        )
        for partition_spec, slices in groupby(
            _split_batches_by_partition(batches, partition_cols), itemgetter(0)
        ):
            partition_dir = _build_partition_path(root, partition_spec)
            if any(
                write_id not in existing_file
                for existing_file in _list_data_files(partition_dir)
            ):
                yield _to_string_batch([partition_spec])
                continue
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
            file_format.write(temp_path, map(itemgetter(1), slices))
            os.replace(temp_path, f"{partition_dir}/{file_name}")

    return rows.mapInArrow(write_partitions, _build_string_ddl(partition_cols))


def read_partitions(partitions_df: DataFrame, root: str) -> DataFrame:
    """Read each file's full text as `value`, from the partitions listed in `partitions_df`."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str]]:
        for partition_spec in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            partition_dir = _build_partition_path(root, partition_spec)
            for file_name in _list_data_files(partition_dir):
                with open(f"{partition_dir}/{file_name}", "rb") as file:
                    yield {
                        **partition_spec,
                        "value": file.read().decode(errors="replace"),
                    }

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_string_batch, batched(read_files(batches), _FILES_PER_BATCH))

    return partitions_df.mapInArrow(
        read_batches, _build_string_ddl([*partitions_df.columns, "value"])
    )


def _split_batches_by_partition(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[dict[str, str], pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (partition spec, data columns) pairs."""
    for batch in batches:
        keys, data = batch.select(partition_cols), batch.drop_columns(partition_cols)
        run_ends = (pc.run_end_encode(col).run_ends.to_pylist() for col in keys.columns)
        for start, stop in pairwise(sorted({0}.union(*run_ends))):
            yield keys.slice(start, 1).to_pylist()[0], data.slice(start, stop - start)


def _build_partition_path(root: str, partition_spec: Mapping[str, str | None]) -> str:
    def escape(value: str | None) -> str:
        return re.sub(
            _ESCAPE_CHARS_PATTERN,
            lambda match: f"%{ord(match[0]):02X}",
            value or _HIVE_DEFAULT_PARTITION,
        )

    return "/".join(
        [root, *(f"{col}={escape(value)}" for col, value in partition_spec.items())]
    )


def _list_data_files(folder: str) -> list[str]:
    try:
        return sorted(
            name for name in os.listdir(folder) if not name.startswith((".", "_"))
        )
    except FileNotFoundError:
        return []


def _to_string_batch(rows: Sequence[Mapping[str, str | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        list(rows), pa.schema(dict.fromkeys(rows[0], pa.string()))
    )


def _build_string_ddl(col_names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in col_names)
