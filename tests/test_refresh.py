"""Tests that stored tables converge regardless of change feed batching, replay or interruption."""

import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.tables import make_timestamp_str, make_edge_case_tables, make_change
from tillcast.plans import model_upkeep, sql


def shuffled_batches(rows: list[dict], seed: int) -> list[list[dict]]:
    shuffled_rows = random.Random(seed).sample(rows, len(rows))
    return [shuffled_rows[start::3] for start in (0, 1, 2, 0)]


def test_model_publish_is_independent_of_upload_order(spark, tables, awkward, out):
    for batch in shuffled_batches(make_edge_case_tables()["model_uploads"], seed=4):
        published_df = model_upkeep.model_publish(
            spark, tables(model_uploads=batch), out
        )
    assert_matches_sql(published_df, sql.render_statement("model_publish"), awkward)
