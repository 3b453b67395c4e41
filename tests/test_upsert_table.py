"""Tests for UpsertTable, which backs the model store, merged bills and streaming outputs."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import coalesce, col, left, lit

from tests.compare import assert_same_rows
from tests.written import list_data_files, stopped_at
from tillcast.sources import upsert_table
from tillcast.sources.upsert_table import ConflictError, UpsertTable


@pytest.fixture
def opened(spark, out):
    """Provide a factory for fresh table instances, partitioned by the key's first letter."""
    partition_expr = coalesce(left("key", lit(1)), lit("none"))
    return lambda path=out: UpsertTable(
        spark, path, {"key": "string", "value": "int"}, ["key"], partition_expr
    )


@pytest.fixture
def table(opened):
    return opened()


@pytest.fixture
def rows(spark):
    def make_updates(*pairs):
        df = spark.createDataFrame(list(pairs), "key string, value int")
        return df.withColumn("deleted", col("value").isNull())

    return make_updates


def get_input_folders(df) -> set[str]:
    return {str(Path(path.removeprefix("file://")).parent) for path in df.inputFiles()}


def test_new_table_is_empty(table):
    assert (table.version, table.read().collect()) == (0, [])


def test_upsert_replaces_all_rows_for_key_and_never_matches_null_keys(table, rows):
    table.upsert(rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3), (None, 4)))
    table.upsert(rows(("a", 5), ("b", None), ("d", 6), (None, 7)))
    assert_same_rows(
        table.read(), [("a", 5), ("c", 3), ("c", 3), ("d", 6), (None, 4), (None, 7)]
    )
    assert table.read(as_of=1).count() == 6
    assert table.upserted_since(1).count() == 4
    assert_same_rows(
        table.read(parts=table.parts_of(rows(("cat", 0)))), [("c", 3), ("c", 3)]
    )


def test_uncommitted_upsert_is_not_visible(table, rows):
    table.upsert(rows(("a", 1)))
    with stopped_at(upsert_table, "create_marker", call=1):
        table.upsert(rows(("a", 2)))
    assert (table.version, table.read().collect()) == (1, [("a", 1)])


def test_concurrent_writers_cannot_commit_same_version(table, opened, rows):
    original_commit = table._commit

    def commit_after_concurrent_write(pending_commit):
        opened().upsert(rows(("b", 2)))
        original_commit(pending_commit)

    with (
        patch.object(table, "_commit", commit_after_concurrent_write),
        pytest.raises(ConflictError),
    ):
        table.upsert(rows(("a", 1)))
    with pytest.raises(ConflictError):
        table.upsert(rows(("a", 1)), version=1)
    table.upsert(rows(("a", 1)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.upserted_since(1).select("key"), [("a",)])


def test_small_upserts_are_compacted_without_rewriting_base_layer(
    table, rows, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_LAYERS", 3)
    table.upsert(rows(("a0", 0), ("a1", 0), ("b", 0)))
    base_dirs = get_input_folders(table.read())
    for i in range(2, 5):
        table.upsert(rows(("a", i), (f"a{i}", i), ("a1", None)))
    assert_same_rows(
        table.read(), [("a", 4), ("b", 0), *((f"a{n}", n) for n in (0, 2, 3, 4))]
    )
    assert (
        base_dirs < get_input_folders(table.read())
        and len(get_input_folders(table.read())) == 3
    )


def test_exceeding_max_pending_rows_rewrites_only_most_changed_partition(
    table, rows, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PENDING_ROWS", 1)
    table.upsert(rows(("a1", 0), ("a2", 0), ("b", 0), (None, 0)))
    base_dirs = get_input_folders(table.read())
    table.upsert(rows(("a1", 1), ("a3", 1), ("b", 1), (None, 1), (None, 1)))
    expected = [
        ("a1", 1),
        ("a2", 0),
        ("a3", 1),
        ("b", 1),
        (None, 0),
        (None, 1),
        (None, 1),
    ]
    assert_same_rows(table.read(), expected)
    assert [
        Path(path).name for path in base_dirs & get_input_folders(table.read())
    ] == ["part=b"]


def test_latest_commit_is_found_without_scanning_commit_log(opened, rows, out):
    opened().upsert(rows(("a", 1)))
    first_commit_json = Path(out, "_commits/0000000001").read_text()
    for version in range(2, 5001):
        commit_json = first_commit_json.replace(
            '"number": 1, "version": 1', f'"number": {version}, "version": {version}'
        )
        Path(out, f"_commits/{version:010d}").write_text(commit_json)
    table = opened()
    with (
        patch.object(upsert_table, "list_names", side_effect=AssertionError),
        patch.object(upsert_table, "exists", wraps=upsert_table.exists) as exists_spy,
        patch.object(
            upsert_table, "read_marker", wraps=upsert_table.read_marker
        ) as read_spy,
    ):
        assert table.version == 5000 and exists_spy.call_count < 40
        exists_spy.reset_mock()
        assert table.read().count() == 1
    assert (exists_spy.call_count, read_spy.call_count) == (1, 1)


def test_reading_expired_versions_raises_after_retention_cleanup(
    table, opened, rows, tmp_path
):
    for i in range(1, 4):
        table.upsert(rows((f"key{i}", i)))
    assert table.expired_paths(oldest_needed=3) == []
    table.compact()
    table.upsert(rows(("key4", 4)))
    expired_dirs = table.expired_paths(oldest_needed=3)
    data_dirs = {str(Path(path).parent) for path in list_data_files(table.path)}
    assert (
        set(expired_dirs) == data_dirs - get_input_folders(table.read())
        and len(expired_dirs) == 3
    )

    def ignore_expired(parent_dir, names):
        return [name for name in names if f"{parent_dir}/{name}" in expired_dirs]

    vacuumed_table = opened(
        str(shutil.copytree(table.path, tmp_path / "kept", ignore=ignore_expired))
    )
    assert_same_rows(vacuumed_table.read(), table.read())
    assert vacuumed_table.upserted_since(3).count() == 1
    for read_method in (vacuumed_table.read, vacuumed_table.upserted_since):
        with pytest.raises(LookupError):
            read_method(2)


def test_large_table_is_not_rewritten_when_small_fraction_changes(
    table, rows, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PENDING_ROWS", 1)
    initial_rows = [(f"a{i}", 0) for i in range(40)]
    table.upsert(rows(*initial_rows, (None, 0)))
    base_dirs = get_input_folders(table.read())
    table.upsert(rows(("a0", 1), ("a1", None), (None, 1)))
    table.upsert(rows(("a0", 2), ("ab", 2)))
    assert_same_rows(
        table.read(), [*initial_rows[2:], ("a0", 2), ("ab", 2), (None, 0), (None, 1)]
    )
    assert base_dirs < get_input_folders(table.read())
