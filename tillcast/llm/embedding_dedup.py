"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. At the top level, Spark partitions the vectors into cells
around well-separated centres. Each cell is split into blocks of bounded size, with one cover tree
per block. Two blocks are compared only if their cells' covering radii allow a match.

Pruning depends on the data. The bounds are ineffective for uniformly distributed, high-dimensional
vectors; total work is then quadratic in the number of vectors, but work per task stays bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillcast.llm import cover_tree
from tillcast.llm.components import label_components, union_clusters
from tillcast.llm.corpus import sample_by_hash, stage
from tillcast.llm.skew import salted_join

FEWEST_CELLS, MOST_CELLS = 16, 1024
SAMPLES_PER_CELL = 4
BLOCK_VALUES = 1 << 21


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.9, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. `n_links`
    counts a row's direct neighbours, including duplicates, and `component_id` is the lowest id in
    its connected component. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different dimensions. A row with a null id can be
    linked but is never kept. Empty input produces empty output. Each block holds up to roughly
    `block_values` vector elements.
    """

    def count_links(key: tuple, points: pa.Table) -> pa.Table:
        return _count_links(threshold, key, points)

    hashed_vectors = _add_validity_and_digest(vectors)
    distinct_vectors = _deduplicate_vectors(hashed_vectors)
    block_pairs = _block_pairs(distinct_vectors, threshold, block_values)
    local_links = stage(
        block_pairs.applyInArrow(count_links, "node long, root long, links long")
    )
    edges = (
        local_links.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    link_counts = local_links.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    components = label_components(distinct_vectors.drop("embedding"), edges).join(
        link_counts, "node"
    )
    component_id = coalesce("component", "vec_id")
    return salted_join(
        hashed_vectors.select("vec_id", "digest"),
        components,
        ["digest"],
        ["vec_id"],
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def threshold_pairs(
    vectors: DataFrame, threshold: float = 0.9, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return `left_id`, `right_id` and `cosine` for pairs of distinct vectors meeting `threshold`.

    Each vector is identified by its lowest id. Dense clusters produce very many pairs;
    `embedding_groups` counts them without materialising them.
    """

    def find_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (left_points, left_tree), (right_points, right_tree) = _load_block_trees(
            key, pa.Table.from_batches(batches)
        )
        for ranges in cover_tree.traverse(left_tree, right_tree, threshold):
            for a, b in cover_tree.expand_ranges(ranges, 4096):
                if key[0] == key[1]:
                    a, b = a[a < b], b[a < b]
                ids = left_points["label"].take(a), right_points["label"].take(b)
                id_columns = pc.min_element_wise(*ids), pc.max_element_wise(*ids)
                yield pa.record_batch(
                    [*id_columns, left_tree.cosines(a, right_tree, b)], col_names
                )

    col_names = ["left_id", "right_id", "cosine"]
    id_type = dict(vectors.dtypes)["vec_id"]
    block_pairs = _block_pairs(
        _deduplicate_vectors(_add_validity_and_digest(vectors)), threshold, block_values
    )
    return block_pairs.applyInArrow(
        find_pairs, f"left_id {id_type}, right_id {id_type}, cosine double"
    )


def _add_validity_and_digest(vectors: DataFrame) -> DataFrame:
    """Add a validity flag and a 128-bit digest used to join results back to duplicate vectors."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    hashes = (
        xxhash64(lit(field), is_valid, "embedding").alias(field)
        for field in ("high", "low")
    )
    digest = struct(*hashes).alias("digest")
    return vectors.select("vec_id", "embedding", is_valid.alias("usable"), digest)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    grouped = vectors.filter("usable").groupBy("digest", "embedding")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("label"), count("*").alias("copies")
    )
    return stage(deduplicated.withColumn("node", monotonically_increasing_id()))


def _block_pairs(
    distinct_vectors: DataFrame, threshold: float, block_values: int
) -> GroupedData:
    """Build a cover tree per block and group the points by candidate block pair."""
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1.")
    centres = _select_centres(distinct_vectors, block_values)
    assigned_points = stage(_assign_cells(distinct_vectors.drop("digest"), centres))
    cell_index = broadcast(
        _build_cell_index(assigned_points, centres, threshold, block_values)
    )
    block_id = col("first") + pmod(xxhash64("node"), col("blocks"))
    blocks = assigned_points.join(cell_index, ["width", "cell"]).select(
        "node", "label", "copies", "embedding", "width", "cell", block_id.alias("block")
    )

    def build_block_tree(points: pa.Table) -> pa.Table:
        order, levels = cover_tree.build_tree(_embedding_matrix(points), threshold)
        points = points.take(order).append_column(
            "position", pa.array(np.arange(len(order)))
        )
        return points.append_column("level", pa.array(levels))

    schema = f"{blocks.schema.toDDL()}, position long, level long"
    trees = stage(blocks.groupBy("block").applyInArrow(build_block_tree, schema))
    paired = trees.join(cell_index, ["width", "cell"]).select(
        *trees.columns, inline("partners")
    )
    paired = paired.withColumn("other", explode(sequence("lowest", "highest")))
    return paired.select(
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
        *trees.drop("width", "cell").columns,
    ).groupBy("left", "right")


def _select_centres(
    distinct_vectors: DataFrame, block_values: int
) -> dict[int, np.ndarray]:
    """Select centres per embedding dimension by farthest-first traversal of a bounded sample."""
    total_values = distinct_vectors.agg(F.sum(size("embedding"))).first()[0] or 0
    num_cells = min(max(total_values // block_values, FEWEST_CELLS), MOST_CELLS)
    candidates = distinct_vectors.select("embedding", col("digest.low").alias("draw"))
    sample = [
        row.embedding
        for row in sample_by_hash(candidates, SAMPLES_PER_CELL * num_cells).collect()
    ]
    centres = {}
    for dim in set(map(len, sample)):
        normalised = cover_tree.unit_vectors(
            np.array([row for row in sample if len(row) == dim])
        )
        centre_idx = [0]
        max_cosines = normalised @ normalised[0]
        while len(centre_idx) < len(normalised) / SAMPLES_PER_CELL:
            centre_idx.append(max_cosines.argmin())
            max_cosines = np.maximum(
                max_cosines, normalised @ normalised[centre_idx[-1]]
            )
        centres[dim] = normalised[centre_idx]
    return centres


def _centres_for_width(centres: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Return the centres for `dim`, falling back to the first basis vector if none were sampled."""
    return centres[dim] if dim in centres else np.eye(1, dim)


def _assign_cells(points: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add each point's dimension (`width`), nearest centre (`cell`) and `distance` to it."""
    centres_bc = points.sparkSession.sparkContext.broadcast(centres)
    points = points.withColumn("width", size("embedding"))

    def assign_nearest_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["width"].unique().to_pylist():
                subset = batch.filter(pc.equal(batch["width"], dim))
                normalised = cover_tree.unit_vectors(_embedding_matrix(subset))
                distances = cover_tree.cosine_to_distance(
                    normalised @ _centres_for_width(centres_bc.value, dim).T
                )
                subset = subset.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield subset.append_column("distance", pa.array(distances.min(axis=1)))

    return points.mapInArrow(
        assign_nearest_centre, f"{points.schema.toDDL()}, cell long, distance double"
    )


def _build_cell_index(
    assigned_points: DataFrame,
    centres: dict[int, np.ndarray],
    threshold: float,
    block_values: int,
) -> DataFrame:
    """Return one row per non-empty cell with its block ids and those of the cells it may match."""
    cell_stats = (
        assigned_points.groupBy("width", "cell")
        .agg(count("*"), F.max("distance"))
        .collect()
    )
    max_distance = cover_tree.cosine_to_distance(threshold) + cover_tree.TOLERANCE
    rows = []
    next_block_id = 0
    for dim in {row.width for row in cell_stats}:
        _, cells, counts, radii = map(
            np.array, zip(*(row for row in cell_stats if row.width == dim))
        )
        block_counts = -(-counts * dim // block_values)
        block_starts = next_block_id + np.cumsum(block_counts) - block_counts
        next_block_id += block_counts.sum()
        cell_centres = _centres_for_width(centres, dim)[cells]
        in_range = (
            cover_tree.cosine_to_distance(cell_centres @ cell_centres.T)
            - radii
            - radii[:, None]
            <= max_distance
        )
        block_ranges = np.column_stack([block_starts, block_starts + block_counts - 1])
        for *cell_fields, neighbours in zip(
            cells, block_starts, block_counts, in_range | in_range.T
        ):
            rows.append(
                (dim, *map(int, cell_fields), block_ranges[neighbours].tolist())
            )
    neighbours = "partners array<struct<lowest: long, highest: long>>"
    schema = f"width int, cell long, first long, blocks long, {neighbours}"
    return assigned_points.sparkSession.createDataFrame(rows, schema)


def _count_links(threshold: float, key: tuple, points: pa.Table) -> pa.Table:
    """Return the linked row count and local component root of each linked point in a block pair.

    Linked ranges are counted with prefix sums, so the cost of a dense cluster is linear in its
    size. When a block is paired with itself, each point's self-match counts its own duplicates.
    """
    (left_points, left_tree), (right_points, right_tree) = _load_block_trees(
        key, points
    )
    offset = 0 if key[0] == key[1] else len(left_points)
    all_points = (
        pa.concat_batches([left_points, right_points]) if offset else left_points
    )
    cumulative_rows = np.append(0, np.cumsum(all_points["copies"].to_numpy()))
    link_counts, chain_deltas = np.zeros((2, len(all_points) + 1), np.int64)
    roots = np.arange(len(all_points))
    for left_start, left_end, *right_bounds in cover_tree.traverse(
        left_tree, right_tree, threshold
    ):
        ranges = [
            (left_start, left_end),
            (right_bounds[0] + offset, right_bounds[1] + offset),
        ]
        union_clusters(roots, left_start, ranges[1][0])
        for (start, end), (other_start, other_end) in (
            [ranges, ranges[::-1]] if offset else [ranges]
        ):
            row_counts = cumulative_rows[other_end] - cumulative_rows[other_start]
            np.add.at(link_counts, start, row_counts)
            np.subtract.at(link_counts, end, row_counts)
            np.add.at(chain_deltas, start + 1, 1)
            np.subtract.at(chain_deltas, end, 1)
    chained_idx = np.flatnonzero(np.cumsum(chain_deltas))
    union_clusters(roots, chained_idx, chained_idx - 1)
    nodes = all_points["node"].to_numpy()
    link_counts = np.cumsum(link_counts)[:-1]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _load_block_trees(
    key: tuple, points: pa.Table
) -> list[tuple[pa.RecordBatch, cover_tree.CoverTree]]:
    """Return the points and cover tree for each of the two blocks in `key`."""
    blocks = [
        points.filter(pc.equal(points["block"], block_id)).sort_by("position")
        for block_id in key
    ]
    blocks = [pa.concat_batches(block.to_batches()) for block in blocks]
    return [
        (
            block,
            cover_tree.CoverTree(_embedding_matrix(block), block["level"].to_numpy()),
        )
        for block in blocks
    ]


def _embedding_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(points["embedding"]).to_numpy().reshape(len(points), -1)
