import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    load_document_rows,
    collect_sorted_tuples,
)
from tierline.errors import SettingsError
from tierline.llm.byte_bpe import BpeMerger, Vocabulary, decode_ids, encode_texts
from tierline.llm.queries import byte_bpe_round_trip, resolve_tokenizer_path
from tierline.sources.tables import from_records

BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))


def build_reference_encoder(vocabulary, pattern=None):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    pattern = pattern or vocabulary.pattern
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def load(spark, name="byte_bpe_50k.tiktoken"):
    return Vocabulary.load(spark, resolve_tokenizer_path(name))


@pytest.mark.parametrize("n_pieces", [5, 3000], ids=["one by one", "in step"])
def test_sequential_and_vectorised_merges_pick_leftmost_best_pair(n_pieces):
    rng = random.Random(n_pieces)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    vocabulary = Vocabulary((*BYTE_TOKENS, *merged_tokens))
    pieces = [
        "".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(n_pieces)
    ] + ["a" * 64, "ab" * 16]
    expected = list(map(build_reference_encoder(vocabulary, ".+"), pieces))
    assert BpeMerger(vocabulary).encode(pa.array(pieces)).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, no_docs, name):
    vocabulary = load(spark, name)
    rng = random.Random(9)
    fragments = [
        *" \n\r\t\x1c\x1f\x85\xa0᠎​ 　﻿'sSé́²Ⅷ٣1漢\U0001f697_",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(500)
    ]
    encode = build_reference_encoder(vocabulary)
    decoded_df = decode_ids(
        encode_texts(documents(spark, docs, clashing=True), vocabulary), vocabulary
    )
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in docs
    )
    assert decode_ids(encode_texts(no_docs, vocabulary), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [10**6]]
    encoded_df = from_records(
        spark,
        ({"ids": ids, "decoded": 1} for ids in id_lists),
        "ids array<int>, decoded int",
    )
    expected = zip(id_lists, [b"hi", b"", *[None] * 5])
    assert collect_sorted_tuples(
        decode_ids(encoded_df.coalesce(1), Vocabulary(BYTE_TOKENS))
    ) == sort_rows(expected)


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(SettingsError, match="every single byte"):
        Vocabulary(BYTE_TOKENS[1:])


def test_query_matches_tiktoken(spark, small_dir):
    encode = build_reference_encoder(load(spark))

    def build_expected_row(doc_id, text):
        ids = encode(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    docs = load_document_rows(small_dir)
    assert collect_sorted_tuples(byte_bpe_round_trip(spark, small_dir)) == sort_rows(
        build_expected_row(*doc) for doc in docs
    )
