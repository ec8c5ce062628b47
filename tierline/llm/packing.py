"""Pack tokenised documents into full training sequences with balanced attention cost.

With attention masked between documents, the cost of a piece of ``n`` tokens has a linear and a quadratic term.
Documents are shuffled into pools of bounded size. Each pool allocates the minimum number of sequences for its tokens
and greedily assigns documents, most expensive first, to the lowest-cost sequence with enough capacity. A document is
split only if it fits in no sequence, in which case it fills the one with the most remaining capacity. Each pool
therefore needs less than one sequence of padding.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm.batches import (
    SLICE_BYTES,
    CachedPieceEncoder,
    get_binary_buffers,
    with_small_arrow_batches,
    list_array,
    lengths_to_offsets,
    cache_per_worker,
    returning_memory,
    find_run_starts,
    slice_batches,
    split_words,
)
from tierline.llm.corpus import count_bytes, select_texts, materialise
from tierline.sources.storage import read_text

_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_WORDS_PER_CALL = 2000
_WORD_CACHE_SIZE = 1_000_000
_MAX_POOL_DOCUMENTS = 100_000
_MAX_TASKS = 200_000


class _WordEncoder:
    """Encodes individual words to token ids, batching them to reduce tokenizer calls."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab() if suffix else {}
        self._closing_ids = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        ids = []
        lengths = [np.empty(0, np.int64)]
        for mask, encode in ((~is_alpha, self._apart), (is_alpha, self._as_one_text)):
            for batch in batched(np.asarray(words.filter(mask)), _WORDS_PER_CALL):
                batch_ids, counts = encode(list(batch))
                ids += batch_ids
                lengths.append(counts)
        encoded = list_array(
            lengths_to_offsets(np.concatenate(lengths)), pa.array(ids, pa.int32())
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _apart(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _as_one_text(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode alphabetic words as one joined string, which is nearly twice as fast.

        Falls back to ``_apart`` unless there is exactly one end-of-word token per word.
        """
        ids = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )[0].ids
        ends = np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
        return (
            (ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else self._apart(words)
        )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A ``tokenizers`` JSON definition and the end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and encodes whitespace-separated words independently. Each
    distinct word is then encoded once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> DocumentTokenizer:
        return cls(read_text(spark, path), end_id, by_word)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, without appending ``end_id``."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            ids = [
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        cached_encoder = CachedPieceEncoder(
            _WordEncoder(tokenizer).encode, _WORD_CACHE_SIZE
        )
        return (
            (lambda texts: cached_encoder(split_words(texts)))
            if self.by_word
            else encode_texts
        )

    def id_type(self) -> np.dtype:
        """Return the smallest dtype that holds every token id, used to store ids during the shuffle."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.min_scalar_type(max_id).newbyteorder("<")


@dataclass(frozen=True)
class PackingSettings:
    """Packing sizes and cost model. By default, the quadratic and linear costs are equal for a full-length piece."""

    sequence_tokens: int = 4096
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / 4096
    pool_tokens: int = 4 * 2**20
    task_bytes: int = 16 * 2**20

    def cost(self, n_tokens: int) -> float:
        return self.linear_cost * n_tokens + self.quadratic_cost * n_tokens**2

    def assign(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Pack one pool, yielding (document, start, length, sequence, offset) per piece. Ties go to the lower index."""
        capacity = self.sequence_tokens
        pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
        heapq.heapify(pending)
        # Sequences that fit the longest pending document are ordered by cost, and the rest by tokens used.
        cost_heap = []
        usage_heap = [
            (0, sequence, 0.0) for sequence in range(math.ceil(sum(lengths) / capacity))
        ]
        while pending:
            neg_length, doc_idx, start = heapq.heappop(pending)
            while usage_heap and usage_heap[0][0] - neg_length <= capacity:
                used, sequence, cost = heapq.heappop(usage_heap)
                heapq.heappush(cost_heap, (cost, sequence, used))
            used, sequence, cost = (
                heapq.heappop(cost_heap)[::-1]
                if cost_heap
                else heapq.heappop(usage_heap)
            )
            length = min(-neg_length, capacity - used)
            yield doc_idx, start, length, sequence, used
            if used + length < capacity:
                heapq.heappush(
                    usage_heap, (used + length, sequence, cost + self.cost(length))
                )
            if length < -neg_length:
                heapq.heappush(pending, (neg_length + length, doc_idx, start + length))


def _pool_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in slice_batches(batches, "ids", max(1, target_bytes // 8)):
        buffered.append(batch)
        if (
            sum(part["ids"].nbytes for part in buffered) >= target_bytes
            or sum(map(len, buffered)) >= _MAX_POOL_DOCUMENTS
        ):
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its ``ids`` as little-endian uint32 values.

    Every token belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0. Sequence ids are
    unique but not consecutive. A null or empty text yields only the end id, and duplicate rows are each packed. The
    output is deterministic regardless of input partitioning or task retries.
    """
    id_type = tokenizer.id_type()
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer.encoder)

    @returning_memory
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in slice_batches(batches, "text"):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(id_type), offsets[1:], tokenizer.end_id
            )
            ids = [
                ids[start:end].tobytes()
                for start, end in pairwise(offsets + np.arange(len(offsets)))
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"]
            )

    @returning_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _pool_batches(batches, packing.pool_tokens * id_type.itemsize):
            id_bytes, byte_offsets = get_binary_buffers(pool["ids"])
            ids, doc_offsets = id_bytes.view(id_type), byte_offsets // id_type.itemsize
            doc_lengths = np.diff(doc_offsets)
            pieces = np.array(list(packing.assign(doc_lengths.tolist())))
            chunk_ids = lengths_to_offsets(4 * pieces[:, 2])[:-1] // SLICE_BYTES
            for chunk in np.split(pieces, find_run_starts(chunk_ids)[1:]):
                doc_idx, start, length, sequence, offset = chunk.T
                piece_bytes = [
                    ids[pos : pos + n].astype("<u4").tobytes()
                    for pos, n in zip(doc_offsets[doc_idx] + start, length)
                ]
                int_columns = [
                    start,
                    length,
                    doc_lengths[doc_idx],
                    base_sequence_id + sequence,
                    offset,
                ]
                columns = [
                    pool["doc_id"].take(doc_idx),
                    *int_columns,
                    packing.cost(length),
                    pa.array(piece_bytes, pa.binary()),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", *_PIECE_FIELDS, "cost", "ids"]
                )
            base_sequence_id += pieces[:, 3].max() + 1

    n_tasks = min(max(1, math.ceil(count_bytes(docs) / packing.task_bytes)), _MAX_TASKS)
    # The Arrow batch size is read at execution time, so tokenise eagerly while the setting is in effect.
    with with_small_arrow_batches(docs.sparkSession):
        tokenised = materialise(
            select_texts(docs).mapInArrow(
                tokenise_partition, "doc_id bigint, ids binary"
            )
        )
    hashed = tokenised.withColumn("draw", F.xxhash64("doc_id", "ids"))
    shuffled = (
        hashed.repartition(n_tasks, "draw")
        .sortWithinPartitions("draw", "doc_id")
        .drop("draw")
    )
    piece_ddl = ", ".join(f"{name} bigint" for name in _PIECE_FIELDS)
    return shuffled.mapInArrow(
        pack_partition, f"doc_id bigint, {piece_ddl}, cost double, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, packing: PackingSettings = PackingSettings()
) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``n_tokens``, ``cost``, piece start ``offsets`` and ``ids``.

    The ids are padded to the full sequence length unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("sum(cost) AS cost"),
        F.expr("array_sort(collect_list(offset)) AS offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_length = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {packing.sequence_tokens}))"
    )
    return sequences.withColumn(
        "ids",
        F.expr(
            f"rpad(ids, 4 * {padded_length}, x'{pad_id.to_bytes(4, 'little').hex()}')"
        ),
    )
