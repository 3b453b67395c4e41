"""Contamination tests on synthetic items: copies, re-parameterised questions and near misses."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillcast.llm import bit_filter
from tillcast.llm.decontamination import flag_contaminated

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market while {1} rides {3} {4} to the lake. After lunch {5} says {6} "
    "will double the trip. How much farther does {7} travel that afternoon?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, 12, "km", "Alice", "she", "Bob"
)
SHORT = "Which planet has the most moons?"
PASSAGE = generate_text("item", 40)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "filter_bits", [64, bit_filter.MOST_BITS], ids=["full", "sparse"]
)
def test_flags_benchmark_leaks_but_not_near_misses(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(bit_filter, "MOST_BITS", filter_bits)
    leaks = {
        ORIGINAL_QUESTION: (1, 1, 1.0, False),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): (1, 1, 1.0, False),
        QUESTION_TEMPLATE.format(
            "Omar", "Mei", 2.5, "nine", "miles", "Omar", "he", "Mei"
        ): (1, 1, 1.0, True),
        SHORT.lower(): (1, 2, 1.0, False),
        " ".join(PASSAGE.split()[5:18]): (1, 3, 13 / 40, False),
        f"{PASSAGE} {SHORT} {PASSAGE}": (2, 2, 1.0, False),
        f"{generate_text('far', 60_000)} {PASSAGE}": (1, 3, 1.0, False),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Omar", "Mei", 2, 9, "miles", "Zoe", "he", "Ian"),
        QUESTION_TEMPLATE.format("Omar", "Omar", 2, 9, "miles", "Omar", "he", "Omar"),
        " ".join(PASSAGE.split()[5:17]),
        "Which planet has the most rings? Too short.",
        "9 8 7 6 5 4 3 2 1 9 8 7 6 5 4 3",
    ]
    snippets = enumerate([*leaks, *clean_texts])
    rows = [
        (n, f"{generate_text(n, 9, 'bb')} {text} {generate_text(-n, 9, 'bb')}")
        for n, text in snippets
    ]
    contaminated_edge_cases = [(None, PASSAGE), (70, PASSAGE), (70, PASSAGE)]
    numeric_item = " ".join(map(str, range(20)))
    items = [
        ORIGINAL_QUESTION,
        SHORT,
        PASSAGE,
        PASSAGE,
        None,
        "",
        "Too short.",
        numeric_item,
    ]
    docs = make_documents_df(
        spark, rows + contaminated_edge_cases + make_edge_case_rows()
    )
    expected = [
        *((n, True, *leak) for n, leak in enumerate(leaks.values())),
        *((doc_id, True, 1, 3, 1.0, False) for doc_id, _ in contaminated_edge_cases),
        *(
            (doc_id, False, 0, None, 0.0, False)
            for doc_id, _ in rows[len(leaks) :] + make_edge_case_rows()
        ),
    ]
    assert_same_rows(
        flag_contaminated(docs, make_benchmark_df(spark, list(enumerate(items, 1)))),
        expected,
    )


def test_template_slots_match_multiword_values_and_variant_forms(spark):
    stamps_question = "How many stamps did Anna Maria buy for two hundred euros?"
    title = (
        "The Long Strange History of the Great Northern Railway in a Dark Cold Winter"
    )
    question_in_feet = QUESTION_TEMPLATE.format(
        "Omar", "Mei", 1, 9, "feet", "Omar", "he", "Mei"
    )
    leaks = {
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Jean-Luc", 4, 7, "km", "Mary Jane", "she", "Jean-Luc"
        ): 1,
        QUESTION_TEMPLATE.format(
            "Omar", "Mei", "twenty-five", "3/4", "km", "Omar", "he", "Mei"
        ): 1,
        question_in_feet.replace("1 feet", "1 foot"): 1,
        f"Exercise\n{question_in_feet}": 1,
        "How many stamps did Omar buy for 7 dollars?": 2,
    }
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Jean-Luc", 4, 7, "km", "Zoe Ann", "she", "Jean-Paul"
        ),
        "They met the Duke of the North in a Castle.",
    ]
    docs = make_documents_df(spark, list(enumerate([*leaks, *clean_texts])))
    result_df = flag_contaminated(
        docs,
        make_benchmark_df(
            spark, list(enumerate([ORIGINAL_QUESTION, stamps_question, title], 1))
        ),
    )
    expected = [
        *((item_id, 1.0, True) for item_id in leaks.values()),
        *[(None, 0.0, False)] * len(clean_texts),
    ]
    details_df = result_df.orderBy("doc_id").select(
        "item_id", "coverage", "reparameterised"
    )
    assert list(map(tuple, details_df.collect())) == expected


def test_empty_benchmark_flags_no_documents(spark):
    [row] = flag_contaminated(
        make_documents_df(spark, [(1, PASSAGE)]), make_benchmark_df(spark, [])
    ).collect()
    assert not row.contaminated
