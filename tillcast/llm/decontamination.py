"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Texts are canonicalised to templates in which each number, name or unit becomes one typed
placeholder, regardless of its word count. Sliding windows over the templates are joined on their
hash, and aligned matches count only if their placeholder substitutions are consistent. Windows over
the plain words are also joined, to detect verbatim copies case-insensitively.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tillcast.llm import words
from tillcast.llm.batches import map_texts, is_run_start, broadcast_model
from tillcast.llm.bit_filter import BitFilter, anti_join_findings
from tillcast.llm.corpus import document_key, stage
from tillcast.llm.skew import salted_join

LITERAL, NUMBER, UNIT, NAME, PRONOUN, JOINER = range(6)

# English vocabulary by token type; commas separate variants of a word. The literals often start a
# sentence and would be mistaken for names. Joiners may appear inside a number, name or unit.
WORD_TYPES = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty "
    "ninety hundred thousand million billion dozen",
    UNIT: "$ € £ ¥ % percent dollar,dollars cent,cents euro,euros pound,pounds mm cm m km "
    "meter,meters,metre,metres kilometer,kilometers,kilometre,kilometres inch,inches foot,feet "
    "yard,yards mile,miles mg g kg gram,grams kilogram,kilograms ounce,ounces ton,tons lb,lbs ml l "
    "liter,liters,litre,litres gallon,gallons cup,cups second,seconds minute,minutes hour,hours "
    "day,days week,weeks month,months year,years mph kph degree,degrees",
    PRONOUN: "he she him her his hers himself herself",
    LITERAL: "a an the if how what when where which who why in on at for from to of it is are "
    "there this that each then after before find given suppose",
    JOINER: "- /",
}

MIN_ITEM_WORDS = 5

# A window spans `size` words or segments from offset `at`, and covers words `first` to `last`.
WINDOW_SCHEMA = (
    "struct<hash: long, at: int, size: int, first: int, last: int,"
    " names: array<long>, amounts: array<long>>"
)


class Template(NamedTuple):
    """A text's word hashes (`words`) and its segments, which are literal words or placeholders.

    Segment `i` has a type and a value hash, and spans `words[bounds[i]:bounds[i + 1]]`.
    """

    words: np.ndarray
    types: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _build_word_lookup() -> np.ndarray:
    """Return the sorted word hashes of `WORD_TYPES`, with their types and canonical-form hashes."""
    rows = []
    for word_type, vocabulary in WORD_TYPES.items():
        for variants in vocabulary.split():
            hashes = words.tokenize(variants.replace(",", " ")).hashes.tolist()
            rows += [(word_hash, word_type, hashes[0]) for word_hash in hashes]
    return np.array(sorted(rows), np.uint64).T.copy()


KNOWN_HASHES, KNOWN_TYPES, KNOWN_VALUES = _build_word_lookup()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 8, min_words: int = 13
) -> DataFrame:
    """Return `coverage` and `reparameterised` for each document key `doc` and leaked `item_id`.

    An item (`item_id`, `text`) has leaked if matching windows of `window_size` words cover at least
    `min_words` of its words, or all of a shorter item. Matching ignores case and punctuation. Items
    under five words are too generic and never match. Items are deduplicated by text, keeping the
    lowest id.

    The benchmark can be arbitrarily large. Only a bit filter of at most 32 MB is broadcast, to
    discard most corpus windows before the join.
    """

    def get_item_window_sizes(length: int) -> list[int]:
        return (
            [min(length, window_size)]
            if length >= min(MIN_ITEM_WORDS, window_size)
            else []
        )

    def get_doc_window_sizes(length: int) -> list[int]:
        return [size for size in distinct_sizes if size <= length]

    items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    item_windows = _extract_windows(
        items, get_item_window_sizes, lambda hashes: np.arange(len(hashes))
    )
    # Long placeholders, such as a capitalised title, would inflate coverage on little evidence.
    fixed_word_count = col("size") - F.size("names") - F.size("amounts")
    item_windows = stage(
        item_windows.filter(2 * fixed_word_count > col("last") - col("first"))
    )
    distinct_sizes = [
        size for (size,) in item_windows.select("size").distinct().collect()
    ]
    filter_bc = broadcast_model(docs, BitFilter.of(item_windows))
    doc_windows = stage(
        _extract_windows(
            docs, get_doc_window_sizes, lambda hashes: filter_bc.value.passing(hashes)
        )
    )

    item_windows = item_windows.select(
        "hash", struct(*item_windows.drop("hash").columns).alias("item")
    )
    matches = salted_join(doc_windows, item_windows, ["hash"], ["doc"]).select(
        "doc",
        struct("item.doc", "item.words").alias("item"),
        (col("at") - col("item.at")).alias("shift"),
        F.sequence("item.first", "item.last").alias("places"),
        _pair_slot_values("names"),
        _pair_slot_values("amounts"),
    )
    covered_count = F.size(array_distinct(flatten(collect_set("places")))).alias(
        "covered"
    )
    is_reparameterised = F.max("changed").alias("reparameterised")
    leaks = (
        _alignment_coverage(matches)
        .groupBy("doc", "item")
        .agg(covered_count, is_reparameterised)
    )
    return leaks.filter(col("covered") >= least("item.words", lit(min_words))).select(
        "doc",
        col("item.doc.doc_id").alias("item_id"),
        (col("covered") / col("item.words")).alias("coverage"),
        "reparameterised",
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the top `find_leaks` match for each row.

    The top match has the highest coverage, with ties broken by lowest item id. Null and empty texts
    are never flagged, and an empty benchmark flags nothing. Duplicate rows get the same result,
    null ids are treated like any other id, and empty input produces empty output.
    """
    leak_cols = ["item_id", "coverage", "reparameterised"]
    best_match = min_by(struct(*leak_cols), struct(-col("coverage"), *leak_cols)).alias(
        "best"
    )
    leaks = (
        find_leaks(docs, benchmark)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), best_match)
    )
    joined = docs.select("doc_id", document_key(docs).alias("doc")).join(
        leaks, "doc", "left"
    )
    flagged = joined.select(
        "doc_id", isnotnull("best").alias("contaminated"), "n_items", "best.*"
    )
    return flagged.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item, preserving all columns."""
    return anti_join_findings(docs, find_leaks(docs, benchmark))


def canonicalise(text: str) -> Template:
    """Convert a text to a template, treating capitalised words of no other type as names.

    Consecutive words of one type merge into a placeholder, which ends at any punctuation other than
    a joiner. A name is identified by its last word, since a title or a sentence-initial word may
    precede it.
    """
    tokens = words.tokenize(text)
    lookup_idx = KNOWN_HASHES[:-1].searchsorted(tokens.hashes)
    known_idx = np.flatnonzero(KNOWN_HASHES.take(lookup_idx) == tokens.hashes)
    types = np.where(tokens.starts_upper & ~tokens.ends_upper, NAME, LITERAL).astype(
        np.uint64
    )
    types[tokens.kinds == words.DIGIT] = NUMBER
    values = tokens.hashes.copy()
    types[known_idx], values[known_idx] = (
        KNOWN_TYPES[lookup_idx[known_idx]],
        KNOWN_VALUES[lookup_idx[known_idx]],
    )

    word_idx = np.flatnonzero((tokens.kinds != words.SYMBOL) | (types == UNIT))
    run_ids = np.cumsum(types == LITERAL)[word_idx]
    types = types[word_idx]
    values = values[word_idx]
    starts = np.flatnonzero(is_run_start(types) | is_run_start(run_ids))
    types = types[starts]
    bounds = np.append(starts, len(word_idx))
    values = np.where(
        types == NAME, values[bounds[1:] - 1], np.add.reduceat(values, starts)
    )
    return Template(tokens.hashes[word_idx], types, values, bounds)


def _extract_windows(
    docs: DataFrame,
    get_window_sizes: Callable[[int], Sequence[int]],
    select_offsets: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per window: document key, word count (`words`) and `WINDOW_SCHEMA` fields.

    `get_window_sizes` maps a sequence length to window sizes, and `select_offsets` maps window
    hashes to the offsets to keep.
    """

    def hash_windows(sequence: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for size in get_window_sizes(len(sequence)):
            multipliers = words.mix_hashes(
                np.arange(1, size + 1, dtype=np.uint64)
            ) | np.uint64(1)
            hashes = np.correlate(sequence, multipliers).view(np.int64)
            for offset in select_offsets(hashes).tolist():
                yield hashes.item(offset), offset, size

    def iter_windows(template: Template) -> Iterator[tuple]:
        for window_hash, offset, size in hash_windows(template.words):
            yield window_hash, offset, size, offset, offset + size - 1, [], []
        signed_values = template.values.view(np.int64)
        for window_hash, offset, size in hash_windows(
            np.where(template.types == LITERAL, template.values, template.types)
        ):
            kinds, values = (
                template.types[offset : offset + size].tolist(),
                signed_values[offset : offset + size].tolist(),
            )
            # A window of mostly placeholders would match any numeric table.
            if size <= 2 * kinds.count(LITERAL) < 2 * size:
                names = [value for value, kind in zip(values, kinds) if kind == NAME]
                amounts = [
                    value
                    for value, kind in zip(values, kinds)
                    if kind in (NUMBER, UNIT)
                ]
                start = template.bounds.item(offset)
                end = template.bounds.item(offset + size)
                yield window_hash, offset, size, start, end - 1, names, amounts

    def process_batch(texts: list[str]) -> Iterator[tuple]:
        return zip(
            *(
                (len(template.words), list(iter_windows(template)))
                for template in map(canonicalise, texts)
            )
        )

    keyed_docs = docs.select(document_key(docs).alias("doc"), "text")
    windows = map_texts(
        keyed_docs,
        process_batch,
        f"words int, windows array<{WINDOW_SCHEMA}>",
        ["doc"],
        1 << 18,
    )
    return windows.select("doc", "words", inline("windows"))


def _pair_slot_values(slot_col: str) -> Column:
    """Zip a window's slot values in the benchmark item (`old`) and the document (`new`)."""
    return arrays_zip(
        col("item")[slot_col].alias("old"), col(slot_col).alias("new")
    ).alias(slot_col)


def _alignment_coverage(matches: DataFrame) -> DataFrame:
    """Return each alignment's covered item word positions (`places`) and whether a slot `changed`.

    Substitutions are consistent if each item value always maps to the same document value and
    distinct names stay distinct. Otherwise, only verbatim window matches count.
    """

    def collect_union(values: Column) -> Column:
        return array_distinct(flatten(collect_list(values)))

    def all_distinct(col_name: str) -> Column:
        return F.size(array_distinct(col_name)) == F.size(col_name)

    is_changed = exists(concat("names", "amounts"), lambda slot: slot.old != slot.new)
    alignments = matches.groupBy("doc", "item", "shift").agg(
        collect_union(when(~is_changed, col("places"))).alias("verbatim"),
        *(
            collect_union(col(name)).alias(name)
            for name in ("places", "names", "amounts")
        ),
    )
    is_consistent = (
        all_distinct("names.old")
        & all_distinct("names.new")
        & all_distinct("amounts.old")
    )
    positions = sort_array(
        when(is_consistent, col("places")).otherwise(col("verbatim"))
    )
    return alignments.select(
        "doc",
        "item",
        positions.alias("places"),
        (is_consistent & is_changed).alias("changed"),
    )
