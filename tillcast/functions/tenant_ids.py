"""Validation and bucketing of tenant ids used in table and folder names."""

import re
import zlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, crc32, lit, sha2, when

from tillcast.functions.text import is_full_match

SAFE_ID_PATTERN = "[A-Za-z0-9_]+"
SOURCE_TABLE_SUFFIX = "_bills"

# Number of tenant hash buckets in stored tables. Changing it requires rebuilding those tables.
TENANT_BUCKETS = 16

_FOLDER_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_]{0,199}"


def is_safe_id(client_id: Column) -> Column:
    """Check whether an id contains only ASCII letters, digits and underscores."""
    return is_full_match(client_id, SAFE_ID_PATTERN)


def require_safe_id(client_id: str) -> str:
    """Return the id, or raise `ValueError` if it is unsafe to use in a table or folder name."""
    if not re.fullmatch(SAFE_ID_PATTERN, client_id):
        raise ValueError(
            f"Unsafe tenant id {client_id!r}: use letters, digits and underscores."
        )
    return client_id


def tenant_bucket() -> Column:
    """Return the hash bucket for a row's `client_id`."""
    return crc32(col("client_id").cast("binary")) % TENANT_BUCKETS


def get_tenant_buckets(tenants: Sequence[str] | None) -> Collection[int]:
    """Return the buckets for the given tenants, or all buckets if `tenants` is None."""
    if tenants is None:
        return range(TENANT_BUCKETS)
    return {zlib.crc32(tenant.encode()) % TENANT_BUCKETS for tenant in tenants}


def tenant_folder(client_id: Column) -> Column:
    """Return a tenant's folder name: its id if that is a portable name, else a SHA-256 digest."""
    hashed_name = concat(lit("sha256-"), sha2(client_id, 256))
    return when(is_full_match(client_id, _FOLDER_NAME_PATTERN), client_id).otherwise(
        hashed_name
    )
