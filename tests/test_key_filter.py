"""Tests for the key filter, which avoids shuffling unchanged rows while keeping results exact."""

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tillcast.operators import key_filter


@pytest.mark.parametrize(("most_words", "most_candidates"), [(1, 5000), (1000, 650)])
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr(key_filter, "MOST_WORDS", most_words)
    df = spark.range(6000).select(when(col("id") < 5000, col("id") % 2500).alias("key"))
    keys_df = df.filter("key % 10 = 0 OR key IS NULL")
    candidates_df, unmatched_df = key_filter.split_by_keys(df, keys_df, ["key"], 500)
    assert 6000 - unmatched_df.count() == candidates_df.count() <= most_candidates
    assert_same_rows(
        key_filter.semi_join_by_keys(df, keys_df, ["key"]), keys_df.dropna()
    )
