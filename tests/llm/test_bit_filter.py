"""Tests for the Bloom-filtered anti join. False positives must never affect the result."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tillcast.llm import bit_filter
from tillcast.llm.corpus import document_key


@pytest.mark.parametrize("bits", [64, bit_filter.MOST_BITS], ids=["full", "sparse"])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, bits):
    monkeypatch.setattr(bit_filter, "MOST_BITS", bits)
    flagged_rows = [
        *((n, generate_text(n, 5)) for n in range(60)),
        (None, "found"),
        (9000, "same id"),
        (61, None),
    ]
    clean_rows = [
        *((n, generate_text(n, 5)) for n in range(100, 200)),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, flagged_rows + clean_rows + flagged_rows)
    findings_df = make_documents_df(spark, flagged_rows)
    result_df = bit_filter.anti_join_findings(
        docs, findings_df.select(document_key(findings_df).alias("doc"))
    )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)
