"""Rank-based byte-level BPE, using a segment tree to find the next merge.

The leaves are the byte positions of a piece. A token's start position stores the rank of merging it with the next
token, and each node stores the minimum (rank, position) of its subtree, so the root is the leftmost lowest-rank pair.
A merge updates three leaves: the merged token, the removed right token and the preceding active token. The many short
pieces are merged in vectorised batches, as rows of one array; the few long ones are merged individually.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from tierline.errors import SettingsError
from tierline.llm.batches import (
    CachedPieceEncoder,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    slice_batches,
)
from tierline.llm.corpus import select_texts
from tierline.sources.storage import read_text

# Pre-tokenisation pattern of the 50k byte-level vocabularies: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = 2**62
_MERGED_AWAY = -1
# Smaller groups of same-width pieces merge faster individually, and more leaves would not fit in the CPU cache.
_MIN_VECTORISED_PIECES = 32
_MAX_VECTORISED_LEAVES = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (also the token id), and the pattern whose matches are encoded independently."""

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not set(self.tokens) >= {bytes([byte]) for byte in range(256)}:
            raise SettingsError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in read_text(spark, path).splitlines() if line.strip()
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(map(tokens_by_rank.get, range(max(tokens_by_rank, default=0) + 1))),
            pattern,
        )


class BpeMerger:
    """Applies BPE merges to pieces. Tree entries are packed as ``rank * width + position`` to compare both at once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(self._pair_ranks, dtype=np.int64)
        self._ranks = np.array([*self._pair_ranks.values(), -1])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-empty piece. A piece in the vocabulary maps to its id without merging."""
        data, offsets = get_binary_buffers(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        ids[np.repeat(vocab_ids >= 0, lengths)] = _MERGED_AWAY
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        widths = np.where(
            vocab_ids >= 0, 0, 2 ** np.ceil(np.log2(lengths)).astype(np.int64)
        )
        for width in np.unique(widths[widths > 0]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(1, _MAX_VECTORISED_LEAVES // width)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                if len(batch) >= _MIN_VECTORISED_PIECES:
                    self.merge_in_step(ids, offsets[batch], lengths[batch], width)
                else:
                    for start, end in zip(offsets[batch], offsets[batch + 1]):
                        ids[start:end] = self.merge_one(ids[start:end].tolist(), width)
        is_active = ids != _MERGED_AWAY
        return list_array(
            lengths_to_offsets(is_active)[offsets], ids[is_active].astype(np.int32)
        )

    def merge_one(self, ids: list[int], width: int) -> list[int]:
        """Merge the byte ids of one piece using a tree of ``width`` leaves. Each token stays at its start position."""
        size, tree = len(ids), [_NO_MERGE] * (2 * width)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def update_tree(position: int) -> None:
            has_pair = ids[position] != _MERGED_AWAY and next_pos[position] < size
            rank = (
                self._pair_ranks.get(ids[position] << 32 | ids[next_pos[position]])
                if has_pair
                else None
            )
            node = width + position
            entry = _NO_MERGE if rank is None else rank * width + position
            while node and tree[node] != entry:
                tree[node] = entry
                node, entry = node >> 1, min(entry, tree[node ^ 1])

        for position in range(size):
            update_tree(position)
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, _MERGED_AWAY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_tree(position)
        return ids

    def merge_in_step(
        self, all_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> None:
        """Vectorised ``merge_one`` that updates ``all_ids`` in place. Arrays have ``2 * width`` cells per piece."""
        columns = np.arange(2 * width)
        in_bounds = (columns < sizes[:, None]).ravel()
        source_indices = (starts[:, None] + columns).ravel()[in_bounds]
        cells = np.arange(len(in_bounds))
        ids = np.full(len(cells), _MERGED_AWAY)
        tree = np.full(len(cells), _NO_MERGE)
        ids[in_bounds] = all_ids[source_indices]
        next_pos, prev_pos = cells + 1, cells - 1

        def compute_entries(indices: np.ndarray) -> np.ndarray:
            ranks = self._ranks[
                self._pairs.get_indexer(ids[indices] << 32 | ids[next_pos[indices]])
            ]
            return np.where(ranks < 0, _NO_MERGE, ranks * width + (indices & width - 1))

        def update_tree(
            bases: np.ndarray, indices: np.ndarray, entry: np.ndarray | int
        ) -> None:
            node = indices - bases + width
            for _ in range(width.bit_length()):
                tree[bases + node] = entry
                node, entry = node >> 1, np.minimum(entry, tree[bases + (node ^ 1)])

        tree[cells[in_bounds] + width] = compute_entries(cells[in_bounds])
        trees = tree.reshape(len(starts), -1)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        bases = cells[:: 2 * width]
        while len(bases := bases[tree[bases + 1] != _NO_MERGE]):
            ranks, positions = np.divmod(tree[bases + 1], width)
            left = bases + positions
            right = next_pos[left]
            ids[left], ids[right] = ranks, _MERGED_AWAY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_tree(bases, right, _NO_MERGE)
            for active_indices in (left, np.maximum(prev_pos[left], bases)):
                update_tree(bases, active_indices, compute_entries(active_indices))
        all_ids[source_indices] = ids[in_bounds]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row. Null or empty text has no ids; special tokens are not recognised."""
    merger = BpeMerger(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(vocabulary.pattern).findall
        encoder = CachedPieceEncoder(merger.encode)
        for batch in slice_batches(batches, "text"):
            split_texts = [
                pa.array(split(text.as_py(), concurrent=False), pa.string())
                for text in batch["text"]
            ]
            pieces = list_array(
                lengths_to_offsets([len(row) for row in split_texts]),
                pa.concat_arrays(split_texts),
            )
            yield pa.record_batch([batch["doc_id"], encoder(pieces)], ["doc_id", "ids"])

    return select_texts(docs).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``ids``, or with null if the list is null or has an unknown id."""
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 2**20):
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            token_indices = np.where(
                (ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1
            )
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            decoded = pc.binary_join(
                list_array(offsets, tokens.take(token_indices)), b""
            )
            yield batch.append_column(
                "decoded", pc.if_else(batch["ids"].is_valid(), decoded, None)
            )

    input_df = encoded_df.drop("decoded")
    return input_df.mapInArrow(
        decode, StructType([*input_df.schema, StructField("decoded", BinaryType())])
    )
