"""Vectorised character classification, tokenization and n-gram feature hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

SPACE, LETTER, DIGIT, SYMBOL = range(4)
SLICE_CHARACTERS = 1 << 18
VECTOR_COLUMNS = "indices array<int>, values array<float>"


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and case-folding offset lookup tables, indexed by code point.

    The class table covers only the Unicode planes that contain letters.
    """
    characters = (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    for kind, pattern in (
        (SPACE, r"\s+"),
        (LETTER, r"[\p{L}\p{M}]+"),
        (DIGIT, r"\p{N}+"),
    ):
        for match in regex.finditer(pattern, characters):
            kinds[match.start() : match.end()] = kind
    case_offsets = [
        ord(character.casefold()[0]) - ord(character)
        for character in characters[:0x10000]
    ]
    return kinds, np.array(case_offsets, np.int32)


KINDS, CASE_STEPS = _character_tables()


class Tokens(NamedTuple):
    """Word, number and single-symbol tokens as parallel arrays. Hashes are case-insensitive."""

    hashes: np.ndarray
    kinds: np.ndarray
    starts_upper: np.ndarray
    ends_upper: np.ndarray
    stems: np.ndarray


class Vector(NamedTuple):
    """A sparse vector with distinct indices."""

    indices: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product with a dense vector, or with each column of a matrix."""
        return self.values @ weights.take(self.indices, axis=0)

    def unit(self) -> "Vector":
        """Return the L2-normalised vector. A zero vector stays zero."""
        return Vector(
            self.indices, self.values / (np.sqrt(self.values @ self.values) or 1)
        )


def classify_characters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's case-folded code point, character class and uppercase flag."""
    code_points = np.frombuffer(text.replace("ß", "ss").encode("utf-32-le"), np.int32)
    case_offsets = CASE_STEPS.take(code_points, mode="clip")
    return (
        code_points + case_offsets,
        KINDS.take(code_points, mode="clip"),
        case_offsets != 0,
    )


def chunk_text(text: str) -> Iterator[str]:
    """Split text into chunks at spaces to keep the per-character arrays small."""
    start = 0
    while (end := text.find(" ", start + SLICE_CHARACTERS)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def tokenize(text: str, stem_lengths: tuple[int, ...] = ()) -> Tokens:
    """Split text into tokens; `stems` has a column of prefix hashes for each given length."""
    parts = [_tokenize(chunk, stem_lengths) for chunk in chunk_text(text)]
    return parts[0] if len(parts) == 1 else Tokens(*map(np.concatenate, zip(*parts)))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values to distribute them uniformly."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def hash_ngrams(hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return the n-gram hashes for each n from 1 to `max_n`."""
    ngrams = [hashes]
    for offset in range(1, max_n):
        ngrams.append(ngrams[-1][:-1] * np.uint64(0x94D049BB133111EB) + hashes[offset:])
    return ngrams


def count_hashes(hashes: list[np.ndarray], bits: int) -> Vector:
    """Return a sparse vector of hash counts over `2 ** bits` buckets."""
    buckets = (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int32)
    indices, counts = np.unique(buckets, return_counts=True)
    return Vector(indices, counts.astype(np.float32))


def vectors_from_table(table: pa.Table) -> list[Vector]:
    """Return zero-copy vectors from an Arrow table that contains `VECTOR_COLUMNS`."""
    rows = zip(table["indices"], table["values"])
    return [
        Vector(indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in rows
    ]


def _tokenize(text: str, stem_lengths: tuple[int, ...]) -> Tokens:
    code_points, kinds, is_upper = classify_characters(f" {text} ")
    if (is_digit := kinds == DIGIT).any():
        is_separator = (code_points[1:-1] == ord(".")) | (code_points[1:-1] == ord(","))
        kinds[1:-1][is_separator & is_digit[:-2] & is_digit[2:]] = DIGIT
    boundaries = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SYMBOL)) + 1
    non_space_indices = np.flatnonzero(kinds.take(boundaries) != SPACE)
    starts = boundaries.take(non_space_indices)
    ends = boundaries.take(non_space_indices + 1)

    # Hash each character with its position in the token, then sum to get the token's hash.
    span_bounds = np.concatenate([[0], starts, [len(code_points)]])
    positions = np.arange(len(code_points)) - np.repeat(
        span_bounds[:-1], span_bounds[1:] - span_bounds[:-1]
    )
    prefix_sums = np.cumsum(mix_hashes((positions << 21 | code_points).view(np.uint64)))
    start_sums = prefix_sums.take(starts - 1)
    stem_ends = np.minimum(starts[:, None] + np.array(stem_lengths, int), ends[:, None])
    return Tokens(
        mix_hashes(prefix_sums.take(ends - 1) - start_sums),
        kinds.take(starts),
        is_upper.take(starts),
        is_upper.take(ends - 1),
        prefix_sums.take(stem_ends - 1) - start_sums[:, None],
    )
