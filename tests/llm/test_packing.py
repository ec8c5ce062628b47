import os
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_document_rows,
    collect_sorted_tuples,
)
from tests.support import collect_rows
from tierline.llm.batches import SLICE_BYTES
from tierline.llm.packing import (
    DocumentTokenizer,
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from tierline.llm.queries import packed_pieces, load_word_tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.fixture(scope="module")
def encode(spark):
    return load_word_tokenizer(spark).encoder()


def get_contiguous_lengths(pieces):
    """Return the total length per key of (key, offset, length) pieces, asserting that they are contiguous from 0."""
    total_lengths = defaultdict(int)
    for key, offset, length in sorted(pieces):
        assert offset == total_lengths[key] and length > 0
        total_lengths[key] += length
    return total_lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=40))
def test_pool_uses_fewest_sequences_and_assigns_each_token_once(lengths):
    pieces = list(PackingSettings(sequence_tokens=16).assign(lengths))
    assert get_contiguous_lengths(piece[:3] for piece in pieces) == dict(
        enumerate(lengths)
    )
    sequence_lengths = get_contiguous_lengths(
        (sequence_id, offset, length) for _, _, length, sequence_id, offset in pieces
    )
    assert max(sequence_lengths.values()) <= 16 and len(sequence_lengths) == -(
        -sum(lengths) // 16
    )


def test_assigns_to_lowest_cost_sequence_rather_than_emptiest():
    def assign_sequence_ids(quadratic_cost):
        return [
            piece[3]
            for piece in PackingSettings(12, quadratic_cost=quadratic_cost).assign(
                [8, 5, 4, 2]
            )
        ]

    assert assign_sequence_ids(quadratic_cost=0) == [0, 1, 1, 0]
    assert assign_sequence_ids(quadratic_cost=1) == [0, 1, 1, 1]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text(" \n\xa0\x1c ́'sΣİe1") | st.just("a<|endoftext|> b"),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts)).to_pylist() == [
        ids_of(text)[:-1].tolist() for text in texts
    ]


def test_query_packs_all_tokens_with_minimal_padding(spark, tiny_dir, ids_of):
    token_ids = {doc_id: ids_of(text) for doc_id, text in load_document_rows(tiny_dir)}
    rows = collect_rows(packed_pieces(spark, tiny_dir))
    doc_lengths = {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        get_contiguous_lengths(
            (row["doc_id"], row["start"], row["length"]) for row in rows
        )
        == doc_lengths
    )
    sequence_lengths = get_contiguous_lengths(
        (row["sequence_id"], row["offset"], row["length"]) for row in rows
    )
    assert (
        max(sequence_lengths.values()) <= 4096
        and 4096 * len(sequence_lengths) - sum(doc_lengths.values()) < 4096
    )
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["doc_id"]][row["start"] :][: row["length"]].tobytes()
        )
        assert row["doc_tokens"] == doc_lengths[row["doc_id"]]


def test_multi_pool_packing_of_edge_cases_is_independent_of_partitioning_and_encoding_mode(
    spark, odd_docs, no_docs, ids_of
):
    tokenizer = load_word_tokenizer(spark)
    packing = PackingSettings(sequence_tokens=64, pool_tokens=100, task_bytes=150_000)
    pieces_df = pack_documents(odd_docs, tokenizer, packing)
    assert collect_sorted_tuples(pieces_df) == collect_sorted_tuples(
        pack_documents(
            odd_docs.repartition(3), replace(tokenizer, by_word=False), packing
        )
    )
    rows = collect_rows(pieces_df)
    indexed_pieces = [
        (row["doc_id"], enumerate(np.frombuffer(row["ids"], "<u4"), row["start"]))
        for row in rows
    ]
    packed_tokens = [
        (doc_id, *indexed_token)
        for doc_id, indexed_tokens in indexed_pieces
        for indexed_token in indexed_tokens
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for indexed_token in enumerate(ids_of(text))
    )
    assert (
        max(
            get_contiguous_lengths(
                (row["sequence_id"], row["offset"], row["length"]) for row in rows
            ).values()
        )
        == 64
    )
    assert pack_documents(no_docs, tokenizer).isEmpty()


def test_tokenizer_input_batch_size_is_bounded(spark):
    class BatchSizeTokenizer(DocumentTokenizer):
        """Stub that encodes each text as a single id: the size in bytes of its input batch."""

        def encoder(self):
            return lambda texts: pa.array(
                [[texts.get_total_buffer_size()]] * len(texts), pa.list_(pa.int32())
            )

    n_docs = 120 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", "rpad(string(id), 100000, ' a') AS text"
    )
    rows = collect_rows(
        pack_documents(
            docs,
            BatchSizeTokenizer(load_word_tokenizer(spark).definition, end_id=2**31),
        )
    )
    assert len(rows) == n_docs and spark.conf.getAll == original_conf
    assert max(np.frombuffer(row["ids"], "<u4")[0] for row in rows) < 1.1 * SLICE_BYTES


def test_pieces_are_independent_of_output_batch_size(spark, odd_docs, monkeypatch):
    expected = collect_sorted_tuples(
        pack_documents(odd_docs, load_word_tokenizer(spark))
    )
    monkeypatch.setattr("tierline.llm.packing.SLICE_BYTES", 1000)
    assert (
        collect_sorted_tuples(pack_documents(odd_docs, load_word_tokenizer(spark)))
        == expected
    )


@pytest.mark.parametrize(("words", "padding"), [(2, 0), (3, 5)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    packing = PackingSettings(sequence_tokens=10)
    text = "a " * words
    pieces_df = pack_documents(
        documents(spark, [(1, None), (2, text)]), load_word_tokenizer(spark), packing
    )
    (row,) = collect_rows(assemble_sequences(pieces_df, pad_id=7, packing=packing))
    assert np.frombuffer(row["ids"], "<u4").tolist() == [
        *ids_of(text),
        2,
        *[7] * padding,
    ]
    assert (row["n_tokens"], row["offsets"]) == (words + 2, [0, words + 1])
