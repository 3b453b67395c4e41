"""Test helpers for inspecting job output without Spark and injecting failures during writes."""

import csv
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter


def read_csv_rows(folder: str | Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files under `folder`, in file path order."""
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def list_data_files(folder: str | Path) -> set[str]:
    """Return the data file paths under `folder`. Spark gives rewritten files new names."""
    return {str(path) for path in Path(folder).rglob("part-*")}


@contextmanager
def stopped_at(owner, method: str, call: int, finish_call: bool = False):
    """Inject and expect a failure before a method's nth call, or after it if `finish_call`."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            if finish_call:
                original(*args, **kwargs)
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


@contextmanager
def whole_tree_visits(folder: str):
    """Record Spark calls that list (`load`) or commit (`save`) a directory tree under `folder`."""
    calls = []

    def spy_on(owner, method: str):
        original = getattr(owner, method)

        def record_call(self, path=None, *args, **kwargs):
            if str(path).startswith(folder):
                calls.append(method)
            return original(self, path, *args, **kwargs)

        return patch.object(owner, method, record_call)

    with spy_on(DataFrameReader, "load"), spy_on(DataFrameWriter, "save"):
        yield calls
