"""Tests for each stage, the full pipeline and every query on empty tables. The secret is fake."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tillcast.llm import bpe, queries
from tillcast.llm.url_filter import filter_captures

BENCHMARK_ITEM = generate_text("item", 30)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_rows = [(n, generate_text(n, 150)) for n in range(40)]
    dropped_texts = [
        None,
        "ξένη γλώσσα " * 80,
        clean_rows[3][1],
        clean_rows[4][1].upper(),
        f"{generate_text(50, 99)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (*row, "aa")
        for row in [
            *clean_rows,
            (40, f"{generate_text(40, 150)} password=hunter2hunter2"),
        ]
    ]
    make_documents_df(spark, [*rows, *enumerate(dropped_texts, 50)]).write.parquet(
        f"{folder}/documents.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, folder)
    assert encoded_df.filter("NOT lossless OR n_tokens != size(ids)").isEmpty()
    expected = [*clean_rows, (40, f"{generate_text(40, 150)} password=[SECRET]")]
    decoded_df = bpe.decode(encoded_df, queries.default_tokenizer())
    assert_same_rows(decoded_df, [(doc_id, text.encode()) for doc_id, text in expected])


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [9000, 9001, 9002, 9003, 9004, 9006]),
        ("simhash_dedup", [9001, 9002, 9050]),
        ("decontamination", [None]),
        ("secret_scan", []),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, dropped):
    rows = [
        *make_edge_case_rows(),
        (None, BENCHMARK_ITEM),
        *((n, generate_text(n, n), "aa") for n in range(2, 40)),
    ]
    docs = make_documents_df(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
    all_ids = [
        *result_df.select("doc_id").collect(),
        *((doc_id,) for doc_id in dropped),
    ]
    assert_same_rows(all_ids, [row[:1] for row in rows])


def test_language_stage_filters_without_join_or_shuffle(spark, folder):
    docs = make_documents_df(spark, [(n, generate_text(n, 50), "aa") for n in range(9)])
    result_df = corpus_pipeline.identify_language(spark, docs, folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secret_findings,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.token_digests,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.language_predictions,
        queries.simhash_duplicates,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_url_filter_returns_no_rows_for_empty_input(spark):
    captures_df = spark.createDataFrame(
        [], "page_id long, url string, fetched_at timestamp_ntz"
    )
    changelog_df = spark.createDataFrame(
        [], "list_name string, pattern string, action string, listed_on date"
    )
    assert filter_captures(captures_df, changelog_df).collect() == []
