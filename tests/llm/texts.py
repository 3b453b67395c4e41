"""Synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "pe", "ha", "ku"],
    "bb": ["sch", "ung", "ber", "ein", "keit", "ö", "pf", "lich", "ver", "tz"],
    "cc": ["ра", "ми", "сто", "вен", "ко", "ли", "да", "ну", "жи", "по"],
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc",
    "node",
    "digest",
    "salt",
    "share",
    "count",
    "score",
    "spans",
    "kept",
    "hash",
    "draw",
    "size",
    "start",
    "bytes",
    "ids",
    "row",
    "copy",
    "label",
    "pattern",
    "day",
    "rejected",
    "place",
)


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, duplicates, and null or reused IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "12 !?",
        "é𝒳😀 \x00 ß",
        generate_text("long", 60_000),
        "a" * 70_000,
    ]
    duplicate_row = (first_id + 50, generate_text("repeated", 80))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 70)),
        (None, generate_text("nameless too", 70)),
        (first_id + 51, generate_text("one", 70)),
        (first_id + 51, generate_text("other", 70)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) tuples and add `CLASHING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def brute_force_components(labels: list, has_edge) -> list:
    """Return the minimum label in each node's connected component; `has_edge` takes two indices."""
    component_labels, unvisited = list(labels), set(range(len(labels)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        min_label = min(
            (labels[i] for i in component if labels[i] is not None), default=None
        )
        for node in component:
            component_labels[node] = min_label
    return component_labels
