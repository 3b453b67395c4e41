"""Byte-level BPE encoding and decoding with a given table of merge ranks.

The distinct pre-tokenized pieces in a batch are bucketed by length into padded matrices. At each
step, every row merges its leftmost lowest-rank pair and shifts the remaining tokens left. Rows with
no merges remaining are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.llm.batches import (
    BATCH_BYTES,
    flatten_binary_array,
    map_texts,
    broadcast_model,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16. The tiktoken library splits them as
# symbols, whereas newer versions of `regex` match them as letters or digits.
RECENT_CODE_POINTS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
RECENT_CHAR_PATTERN = (
    "["
    + regex.sub(r"(\w+) ?", lambda match: chr(int(match[1], 16)), RECENT_CODE_POINTS)
    + "]"
)
UNASSIGNED = "\uffff"

MAX_MATRIX_WIDTH = 512
NO_RANK = np.iinfo(np.int32).max
EMPTY_SLOT = -1


class Tokenizer:
    """A BPE tokenizer that uses ranks as token ids. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairTable(ranks)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are treated as ordinary text."""
        has_recent = pc.match_substring_regex(
            pa.array(texts, pa.string()), RECENT_CHAR_PATTERN
        ).to_pylist()
        pieces = [
            pa.array(matches, pa.binary())
            for matches in map(self._split, texts, has_recent)
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes; null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            _to_list_array(ids.value_lengths().fill_null(0), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _split(self, text: str, has_recent: bool) -> list[str]:
        """Pre-tokenize the text, treating characters in `RECENT_CHAR_PATTERN` as unassigned."""
        if not has_recent:
            return self.pattern.findall(text)
        matches = self.pattern.finditer(
            regex.sub(RECENT_CHAR_PATTERN, UNASSIGNED, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(pieces)
        byte_ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        widths = np.where(
            vocab_ids != NO_RANK, 1, 2 ** np.ceil(np.log2(lengths)).astype(np.int64)
        )
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            if width == 1:
                encoded.append(_to_list_array(np.ones_like(rows), vocab_ids[rows]))
            elif width <= MAX_MATRIX_WIDTH:
                columns = np.arange(-1, width + 1)
                id_matrix = byte_ids.take(offsets[rows, None] + columns, mode="clip")
                in_bounds = (columns >= 0) & (columns < lengths[rows, None])
                merged = self._merge_matrix(np.where(in_bounds, id_matrix, NO_RANK))
                encoded.append(
                    _to_list_array(
                        (merged != NO_RANK).sum(axis=1), merged[merged != NO_RANK]
                    )
                )
            else:
                merged = [
                    self._merge_long(byte_ids[offsets[i] : offsets[i + 1]])
                    for i in rows
                ]
                encoded.append(pa.array(merged, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. Rows need at least one padding element on each side."""
        result, rows = np.full_like(ids, NO_RANK), np.arange(len(ids))
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
            len(ids), -1
        )
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            if (done := min_rank == NO_RANK).any():
                result[rows[done], : ids.shape[1]] = ids[done]
                rows, ids, ranks, pos, min_rank = (
                    x[~done] for x in (rows, ids, ranks, pos, min_rank)
                )
            prefix_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self.pairs.rank(ids[row_idx, pos - 1], min_rank)
            ranks[row_idx, pos] = self.pairs.rank(min_rank, ids[row_idx, pos + 1])
        return result

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Apply the same merges using a heap, as the matrix method is quadratic in piece length."""
        padded = np.pad(piece, 1, constant_values=NO_RANK)
        ids = padded.tolist()
        ranks = self.pairs.rank(padded[:-1], padded[1:]).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = rank, NO_RANK, NO_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                ranks[left] = self.pairs.rank_of_one(ids[left], ids[next_pos[left]])
                if ranks[left] != NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id != NO_RANK]


class PairTable:
    """A linear-probing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.mask = (4 << len(merges).bit_length()) - 1
        keys = [EMPTY_SLOT] * (self.mask + 1)
        values = [NO_RANK] * (self.mask + 1)
        for key, rank in merges.items():
            slot = self._home(key)
            while keys[slot] != EMPTY_SLOT:
                slot = slot + 1 & self.mask
            keys[slot], values[slot] = key, rank
        self.keys = np.array(keys, np.int64)
        self.ranks = np.array(values, np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_RANK` for pairs that can't be merged."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        collisions = np.flatnonzero(self._taken_by_other(slots, keys))
        while len(collisions):
            slots[collisions] = slots[collisions] + 1 & self.mask
            collisions = collisions[
                self._taken_by_other(slots[collisions], keys[collisions])
            ]
        return self.ranks[slots]

    def rank_of_one(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair, or `NO_RANK` if it can't be merged."""
        key = left << 32 | right
        slot = self._home(key)
        while self.keys.item(slot) not in (key, EMPTY_SLOT):
            slot = slot + 1 & self.mask
        return self.ranks.item(slot)

    def _home(self, keys):
        return keys * 0x2545F4914F6CDD1D >> 38 & self.mask

    def _taken_by_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self.keys[slots]
        return (stored_keys != keys) & (stored_keys != EMPTY_SLOT)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id` and token `ids` without deduplicating.

    Null or empty text gives an empty array, a null `doc_id` is passed through, and empty input
    gives an empty result.
    """
    tokenizer_bc = broadcast_model(docs, tokenizer)
    return map_texts(
        docs,
        lambda texts: [tokenizer_bc.value.encode(texts)],
        "ids array<int>",
        max_bytes=BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of `ids`; null if a token id is null or unknown."""
    tokenizer_bc = broadcast_model(encoded_df, tokenizer)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids)

    return encoded_df.select("doc_id", decode_udf("ids").alias("decoded"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the `encode` output plus the `decoded` bytes and a `lossless` round-trip flag."""
    tokenizer_bc = broadcast_model(docs, tokenizer)

    def round_trip(texts: list[str]) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        decoded = tokenizer_bc.value.decode(ids)
        return [ids, decoded, pc.equal(decoded, pa.array(texts, pa.binary()))]

    result_ddl = "ids array<int>, decoded binary, lossless boolean"
    return map_texts(docs, round_trip, result_ddl, max_bytes=BATCH_BYTES)


def _to_list_array(lengths, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.pad(np.cumsum(lengths), (1, 0)).astype(np.int32), values
    )
