"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted on their first `window` bytes only, most significant digit first, and singleton
groups are dropped as soon as they appear. The remaining groups are exactly the duplicate windows.

One row per suffix would shuffle many times the corpus size. Instead, the first digit, used as the
partition key, is the hash of the window's anchor (its minimizer, the substring with the lowest
hash). Equal windows have equal anchors, as do most adjacent windows, which are shuffled together as
one run. Text is fetched only for runs whose anchor occurs more than once. Hashes are used only for
partitioning; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.llm.batches import (
    flatten_binary_array,
    is_run_start,
    split_batches_by_bytes,
    rebatch_by_group,
)
from tillcast.llm.corpus import document_key, stage, text_or_empty
from tillcast.llm.skew import salt_hot_keys

DIGIT_BYTES = 8
SEGMENT_WINDOWS = 1 << 14
POSITION_MASK = np.uint64((1 << 24) - 1)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NARROWING = 12

# A run is `count` consecutive suffixes from byte `start`; its anchor is at `start` + `offset`.
RUN_COLUMNS = ("start", "count", "offset")
BUCKET_KEYS = ("digit", "share")


def remove_duplicate_spans(
    docs: DataFrame, window: int = 200, bucket_runs: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` (`start`, `end`) and `kept` bytes per row.

    A UTF-8 byte is removed if it is covered by a `window`-byte substring that also occurs elsewhere
    in any document, including its own. All occurrences are removed, and a span boundary may split a
    character. Nothing is removed from null, empty or short texts. Duplicate rows match each other,
    and null ids are treated like any other id. Empty input produces empty output. Each task sorts
    at most about `bucket_runs` runs per bucket.
    """
    if window < DIGIT_BYTES or bucket_runs < 2:
        raise ValueError(
            f"A window needs {DIGIT_BYTES} bytes or more, and a bucket two runs."
        )
    texts = docs.select(
        document_key(docs).alias("doc"), text_or_empty().cast("binary").alias("bytes")
    )
    duplicate_runs = _find_duplicate_runs(texts, window, bucket_runs)
    span = struct("start", (col("start") + col("count") + (window - 1)).alias("end"))
    doc_spans = duplicate_runs.groupBy("doc").agg(collect_list(span).alias("covers"))
    joined = texts.join(doc_spans, "doc", "left").select(
        "doc.doc_id", "bytes", "covers"
    )
    ddl = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return joined.mapInArrow(_remove_spans, _build_output_schema(joined, "doc_id", ddl))


def find_duplicate_suffixes(
    content: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` of `content` that share a `depth`-byte prefix within their group."""
    digits = _digits(content)
    order = np.argsort(groups, kind="stable")
    suffixes, is_start = _drop_singletons(suffixes[order], is_run_start(groups[order]))
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        digit = digits[offset:].take(suffixes)
        is_split = is_run_start(digit) & ~is_start
        if is_split.any():
            group_ids = np.cumsum(is_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split]] = True
            unsorted_idx = np.flatnonzero(needs_sort.take(group_ids))
            order = unsorted_idx[
                np.lexsort((digit[unsorted_idx], group_ids[unsorted_idx]))
            ]
            suffixes[unsorted_idx], digit[unsorted_idx] = suffixes[order], digit[order]
            suffixes, is_start = _drop_singletons(
                suffixes, is_start | is_run_start(digit)
            )
    return suffixes


def _find_duplicate_runs(texts: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    """Find the runs of suffixes (`doc`, `start`, `count`) that begin with a duplicate window.

    Large buckets are sorted in shards. Each shard's distinct runs go to another pass with a longer
    digit, until the digit covers the whole window and only exact copies remain to be deduplicated.
    """
    runs = _runs_with_recurring_anchor(texts, window, bucket_runs)
    schema = _build_output_schema(
        runs, "doc", "start long, count long, offset long, bytes binary"
    )
    duplicates = []
    band_size = window - _anchor_bytes(window) + 1
    while True:
        buckets = runs.repartition(*BUCKET_KEYS).sortWithinPartitions(*BUCKET_KEYS)
        result = stage(buckets.mapInArrow(partial(_sort_buckets, window), schema))
        duplicates.append(
            result.filter(col("offset").isNull()).select("doc", "start", "count")
        )
        pending = result.filter(col("offset").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, duplicates)
        band_size = -(-band_size // NARROWING)
        banded_runs = _split_runs_into_bands(pending, window, band_size)
        runs = salt_hot_keys(banded_runs, ["digit"], ["doc", "start"], bucket_runs)


def _runs_with_recurring_anchor(
    texts: DataFrame, window: int, bucket_runs: int
) -> DataFrame:
    """Return the first-pass candidates: runs whose digit occurs more than once, with their bytes."""
    last = floor((length("bytes") - window) / SEGMENT_WINDOWS)
    exploded = texts.filter(last >= 0).withColumn(
        "segment", explode(sequence(lit(0), last))
    )
    segment_start = col("segment") * SEGMENT_WINDOWS
    segment_bytes = substring("bytes", segment_start + 1, SEGMENT_WINDOWS + window - 1)
    segments = exploded.withColumn("bytes", segment_bytes)

    schema = _build_output_schema(
        texts, "doc", "start long, count long, offset long, digit long"
    )
    runs = stage(segments.mapInArrow(partial(_find_runs, window), schema))
    runs = salt_hot_keys(runs, ["digit"], ["doc", "start"], bucket_runs)
    runs = runs.withColumn("peers", F.count("*").over(Window.partitionBy(*BUCKET_KEYS)))
    recurring = stage(
        runs.filter(greatest("peers", "shares") > 1)
        .groupBy("doc", floor(col("start") / SEGMENT_WINDOWS).alias("segment"))
        .agg(collect_set(struct(*RUN_COLUMNS, *BUCKET_KEYS, "shares")).alias("runs"))
    )
    joined = segments.join(recurring, ["doc", "segment"])
    candidates = joined.select(*segments.columns, inline("runs"))
    run_bytes = substring(
        "bytes", col("start") - segment_start + 1, col("count") + (window - 1)
    )
    return candidates.select(
        "doc", *RUN_COLUMNS, *BUCKET_KEYS, "shares", run_bytes.alias("bytes")
    )


def _split_runs_into_bands(runs: DataFrame, window: int, band_size: int) -> DataFrame:
    """Split runs into anchor offset bands, hashing the bytes their windows share as the digit."""
    first = col("offset")
    last = col("offset") - col("count") + 1
    bands = runs.withColumn(
        "low", explode(sequence(last - last % band_size, first, lit(band_size)))
    )
    offset = least(first, col("low") + (band_size - 1))
    skip = first - offset
    count = offset - greatest(last, "low") + 1
    shared_bytes = substring("bytes", first - col("low") + 1, window - band_size + 1)
    return bands.select(
        "doc",
        (col("start") + skip).alias("start"),
        count.alias("count"),
        offset.alias("offset"),
        xxhash64(shared_bytes, "low").alias("digit"),
        substring("bytes", skip + 1, count + (window - 1)).alias("bytes"),
    )


def _find_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the suffixes of each segment into runs that have the same anchor."""
    for segments in split_batches_by_bytes(batches, "bytes", 1 << 16):
        content, bounds = flatten_binary_array(segments["bytes"])
        hashes, anchors = _find_anchors(content, window)
        is_start = np.append(is_run_start(anchors), True)
        is_start[bounds[:-1]] = is_start[bounds[1:] - window + 1] = True
        run_bounds = np.flatnonzero(is_start)
        row_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        in_bounds = run_bounds[:-1] + window <= bounds[row_idx + 1]
        starts = run_bounds[:-1][in_bounds]
        row_idx = row_idx[in_bounds]
        shift = segments["segment"].to_numpy() * SEGMENT_WINDOWS - bounds[:-1]
        yield pa.record_batch(
            {
                "doc": segments["doc"].take(row_idx),
                "start": starts + shift[row_idx],
                "count": np.diff(run_bounds)[in_bounds],
                "offset": anchors[starts] - starts,
                "digit": hashes[anchors[starts]].view(np.int64),
            }
        )


def _find_anchors(content: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchor-length substring hashes and each window's leftmost minimizer position."""
    hashes = _digits(content) * HASH_MULTIPLIER
    width = DIGIT_BYTES
    hashes ^= hashes >> np.uint64(32)
    while width < _anchor_bytes(window):
        hashes = hashes[:-width] * (HASH_MULTIPLIER + np.uint64(width)) + hashes[width:]
        width *= 2
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    num_compared = 1
    num_candidates = window - width + 1
    while step := min(num_compared, num_candidates - num_compared):
        minima = np.minimum(minima[:-step], minima[step:])
        num_compared += step
    return hashes, (minima & POSITION_MASK).view(np.int64)


def _sort_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate runs with a null `offset`, and runs needing another pass with it set."""
    for runs, _ in rebatch_by_group(batches, BUCKET_KEYS, 1024):
        start, count, offset = (runs[name].to_numpy() for name in RUN_COLUMNS)
        encoded = runs["bytes"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, unique_idx, frequencies = np.unique(
            codes, return_index=True, return_counts=True
        )
        content, bounds = flatten_binary_array(encoded.dictionary)

        run_idx = np.repeat(np.arange(len(unique_idx)), count[unique_idx])
        suffixes = np.arange(len(run_idx)) + run_idx * (window - 1)
        bucket_ids = np.cumsum(is_run_start(runs["digit"].to_numpy()))
        groups = ((bucket_ids * window + offset)[unique_idx] + bounds[:-1])[
            run_idx
        ] - suffixes
        matches = np.sort(find_duplicate_suffixes(content, suffixes, groups, window))

        start_idx = np.flatnonzero(is_run_start(matches - np.arange(len(matches))))
        run_idx = np.searchsorted(bounds, matches[start_idx], "right") - 1
        dup_idx = np.flatnonzero(frequencies[codes] > 1)
        row_idx = np.concatenate([unique_idx[run_idx], dup_idx])
        yield pa.record_batch(
            {
                "doc": runs["doc"].take(row_idx),
                "start": start[row_idx]
                + np.pad(matches[start_idx] - bounds[run_idx], (0, len(dup_idx))),
                "count": np.concatenate(
                    [np.diff(start_idx, append=len(matches)), count[dup_idx]]
                ),
                "offset": pa.nulls(len(row_idx), pa.int64()),
                "bytes": pa.nulls(len(row_idx), runs["bytes"].type),
            }
        )
        pending_idx = unique_idx[runs["shares"].to_numpy()[unique_idx] > 1]
        if len(pending_idx):
            names = ["doc", *RUN_COLUMNS, "bytes"]
            yield pa.record_batch(
                {name: runs[name].take(pending_idx) for name in names}
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and keep the bytes outside them."""
    for docs in split_batches_by_bytes(batches, "bytes", 1 << 22):
        content, bounds = flatten_binary_array(docs["bytes"])
        span_counts = docs["covers"].value_lengths().fill_null(0).to_numpy()
        row_idx = np.repeat(np.arange(len(docs)), span_counts)
        raw_spans = docs["covers"].flatten()
        starts, ends = (
            np.sort(field.to_numpy() + bounds[row_idx]) for field in raw_spans.flatten()
        )
        is_start = is_run_start(row_idx) | (starts > np.roll(ends, 1))
        row_idx, starts, ends = (
            row_idx[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        )

        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        kept_bytes = [
            content[a:b][keep_mask[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])
        ]
        spans = pa.record_batch(
            {"start": starts - bounds[row_idx], "end": ends - bounds[row_idx]}
        )
        list_offsets = np.searchsorted(row_idx, np.arange(len(docs) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": pa.ListArray.from_arrays(
                    list_offsets, spans.to_struct_array()
                ),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )


def _anchor_bytes(window: int) -> int:
    """Return the anchor length: a power of two up to `window` / 3, but at least `DIGIT_BYTES`.

    This keeps chance matches rare while still producing long runs.
    """
    return 1 << max(window // 3, DIGIT_BYTES).bit_length() - 1


def _digits(content: np.ndarray) -> np.ndarray:
    """Return the radix digit at each position, read big-endian to preserve lexicographic order."""
    size = len(content) - DIGIT_BYTES + 1
    return np.ndarray(size, ">u8", content, strides=1).astype(np.uint64)


def _drop_singletons(
    suffixes: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_start & np.roll(is_start, -1))
    return suffixes[keep_mask], is_start[keep_mask]


def _build_output_schema(df: DataFrame, passthrough_col: str, ddl: str) -> StructType:
    return StructType([df.schema[passthrough_col], *StructType.fromDDL(ddl)])
