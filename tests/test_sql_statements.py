"""Tests for the reference SQL statements that job results are expected to match."""

import pytest
from tillcast.cli import get_jobs
from tillcast.plans import sql

JOBS_WITH_SQL = sorted(get_jobs().keys() & sql.names())


def test_statement_defines_ctes_in_dependency_order():
    statement = sql.render_statement("daypart_productivity")
    cte_positions = [
        statement.index(f"{name} AS (") for name in ("timed_bills", "operating_bills")
    ]
    assert cte_positions == sorted(cte_positions)
