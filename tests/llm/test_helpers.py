import mmap
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text, collect_sorted_tuples
from tests.support import get_explain_output
from tierline.errors import SettingsError
from tierline.llm import corpus, parcels
from tierline.llm.batches import (
    CachedPieceEncoder,
    returning_memory,
    slice_batches,
    split_words,
)
from tierline.llm.corpus import MAX_STRATA, join_texts, sample_strata

INT64 = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(INT64, st.integers(0, 300), INT64), max_size=4), max_size=5
    )
)
def test_packed_rows_round_trip_in_any_order(groups):
    rows = np.array([row for group in groups for row in group], np.int64).reshape(-1, 3)
    packed = parcels.pack_rows(rows, np.cumsum([0, *map(len, groups)])[:-1])
    unpacked, offsets = parcels.unpack_rows(pa.chunked_array([packed[::-1]]), 3)
    assert list(map(tuple, unpacked.tolist())) == [
        row for group in groups[::-1] for row in group
    ]
    assert np.diff(offsets, append=len(rows)).tolist() == [
        len(group) for group in groups[::-1]
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé"), max_size=5))
def test_words_are_split_on_ascii_whitespace(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert split_words(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_batch_slicing_preserves_all_rows_intact():
    batch = pa.record_batch({"text": ["a" * n for n in (3, 3, 50, 0, 2, 9)]})
    assert [
        len(batch_slice) for batch_slice in slice_batches([batch, batch[:0]], "text", 5)
    ] == [2, 1, 3]


def test_finished_task_releases_freed_memory_to_os():
    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    @returning_memory
    def allocate_temporary_arrays(columns):
        for column in columns:
            yield [pa.concat_arrays([column, column]) for _ in range(4000)][-1]

    column = pa.array(range(4096))
    original_backend = pa.default_memory_pool().backend_name
    initial_rss_mb = get_rss_mb()
    (result,) = allocate_temporary_arrays(iter([column]))
    assert get_rss_mb() - initial_rss_mb < 25
    assert (
        result.to_pylist() == 2 * column.to_pylist()
        and pa.default_memory_pool().backend_name == original_backend
    )


def test_piece_encoder_encodes_uncached_pieces_when_cache_is_full():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(piece.encode()) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachedPieceEncoder(encode, capacity=1)
    for _ in range(2):
        assert encoder(pa.array([["a", "bc", "a"], [], ["bc"]])).to_pylist() == [
            [97, 98, 99, 97],
            [],
            [98, 99],
        ]
    assert cache_misses == ["a", "bc", "bc"]


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(20, n), "many") for n in range(300)] + [
        (-1, "y" * 9000, "huge"),
        (-2, "unsorted", None),
    ]
    docs = documents(spark, rows)
    samples = sample_strata(docs, F.col("lang"), 2000)
    assert samples == sample_strata(docs.repartition(5), F.col("lang"), 2000)
    assert samples.keys() == {"many", "huge"} and samples["huge"].texts == ["y" * 2000]
    assert (
        1500
        < sum(map(len, samples["many"].texts))
        <= 2000
        < samples["many"].stratum_bytes
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_table_uses_shuffled_hash_join_with_bounded_partitions_and_no_sort(
    spark, monkeypatch, how
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(corpus, "HASHED_ROWS", 4)
    texts_df = documents(spark, [(n, generate_text(5, n)) for n in (None, *range(60))])
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS doc_id", "-id AS other")
    joined_df = join_texts(texts_df, lookup_df, ["doc_id"], how)
    plan = get_explain_output(joined_df)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert re.findall(r"Exchange .*?(\d+)\), ", plan) == ["13", "13"]
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        texts_df.join(lookup_df, "doc_id", how)
    )


def test_rejects_too_many_strata(spark):
    with pytest.raises(SettingsError, match="classes"):
        sample_strata(
            documents(spark, [(n, "a") for n in range(MAX_STRATA + 1)]),
            F.col("doc_id"),
            10,
        )
