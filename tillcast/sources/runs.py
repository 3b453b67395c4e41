"""Track runs with marker files so that interrupted runs can be resumed."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillcast.workspace import create_marker, list_names

_FINISHED_MARKER = ".finished"


def generate_timestamped_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@contextmanager
def resumable_run(
    spark: SparkSession, folder: str, tenants: Sequence[str] | None
) -> Iterator[str]:
    """Yield the id of the last run for these tenants if it is unfinished, otherwise a new id.

    The run is marked as finished when the block exits without an exception.
    """
    scope = (
        "all"
        if tenants is None
        else hashlib.sha256(str(sorted(tenants)).encode()).hexdigest()
    )
    markers = list_names(spark, f"{folder}/{scope}")
    if markers and not markers[-1].endswith(_FINISHED_MARKER):
        run_id = markers[-1]
    else:
        run_id = generate_timestamped_name()
        create_marker(spark, f"{folder}/{scope}/{run_id}")
    yield run_id
    create_marker(spark, f"{folder}/{scope}/{run_id}{_FINISHED_MARKER}")
