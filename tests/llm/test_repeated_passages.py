import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    load_document_rows,
    collect_sorted_tuples,
)
from tierline.llm import corpus
from tierline.llm.batches import get_binary_buffers
from tierline.llm.queries import repeated_passage_removal
from tierline.llm.repeated_passages import WindowSettings, remove_repeated_passages
from tierline.llm.run_length_index import RunLengthIndex

STRINGS = st.lists(
    st.text("ab\x00", max_size=30).map(str.encode), min_size=1, max_size=6
)


def remove_passages_brute_force(docs, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        data[offset : offset + length]
        for _, data in texts
        for offset in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        removal_mask, spans, offset = [False] * len(data), [], 0
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        for is_removed, run in groupby(removal_mask):
            start, offset = offset, offset + len(list(run))
            spans += [{"start": start, "end": offset}] * is_removed
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(STRINGS)
def test_matching_statistics_equal_brute_force_suffix_search(strings):
    suffixes = [data[offset:] for data in strings for offset in range(len(data))]
    expected = [
        max(
            n
            for n in range(len(suffix) + 1)
            if not n or sum(other.startswith(suffix[:n]) for other in suffixes) > 1
        )
        for suffix in suffixes
    ]
    assert (
        RunLengthIndex.build(*get_binary_buffers(pa.array(strings)))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_index_size_scales_with_run_count_not_text_length():
    text = generate_text(100, 1).encode()
    n_runs_single, n_runs_repeated = (
        len(RunLengthIndex.build(*get_binary_buffers(pa.array([text] * n))).starts)
        for n in (1, 50)
    )
    assert n_runs_repeated <= n_runs_single + 50


@settings(deadline=None, database=None)
@given(STRINGS, st.integers(1, 9), st.integers(0, 8))
def test_each_window_is_in_one_piece_with_content_defined_anchor(
    strings, length, length_delta
):
    anchor_by_window, window_positions = {}, []
    for text_index, start, end, anchor, may_repeat in zip(
        *WindowSettings(length, max(1, length - length_delta)).cut(pa.array(strings))
    ):
        windows = [
            strings[text_index][offset : offset + length]
            for offset in range(start, end - length + 1)
        ]
        assert len(windows) <= length and (
            may_repeat or len(set(windows)) == len(windows)
        )
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        window_positions += [
            (text_index, start + offset) for offset in range(len(windows))
        ]
    assert window_positions == [
        (text_index, offset)
        for text_index, data in enumerate(strings)
        for offset in range(len(data) - length + 1)
    ]


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    passage = generate_text(100, "passage").replace("é", "e")
    below_threshold = passage[:199]
    at_threshold = passage[200:400]
    split_passage = generate_text(100, "halves")
    docs = [
        (1, f"1{below_threshold}1 {at_threshold}1"),
        (2, f"2{below_threshold}2_{at_threshold}2"),
        (3, split_passage[:150]),
        (4, split_passage[150:300]),
        (5, split_passage),
    ]
    rows = collect_sorted_tuples(remove_repeated_passages(documents(spark, docs)))
    assert rows == sort_rows(remove_passages_brute_force(docs, 200))
    assert [row[2] for row in rows] == [[{"start": 202, "end": 402}]] * 2 + [[]] * 3


@pytest.mark.parametrize(
    "windows",
    [WindowSettings(14, 4, max_anchor_pieces=3, index_bytes=300), WindowSettings(11)],
)
def test_finds_all_matches_with_skewed_anchors_and_small_indexes(
    spark, windows, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    docs = [
        (n, "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(120))))
        for n in range(80)
    ]
    result_df = remove_repeated_passages(documents(spark, docs), windows)
    assert collect_sorted_tuples(result_df) == sort_rows(
        remove_passages_brute_force(docs, windows.length)
    )


def test_overlapping_repeats_are_detected_and_periodic_text_yields_few_pieces(spark):
    docs = [(1, "a" * 200), (2, "b" * 201), (3, f"<{'cd' * 101}>")]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, docs)).select("kept")
    ) == [(b"",), (b"<>",), (b"a" * 200,)]
    assert len(WindowSettings().cut(pa.array([b"x" * 100_000])).start) < 1000


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_tuples(remove_repeated_passages(odd_docs)) == sort_rows(
        remove_passages_brute_force(EDGE_CASE_DOCUMENTS, 200)
    )
    assert remove_repeated_passages(no_docs).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in remove_passages_brute_force(
            load_document_rows(tiny_dir), 200
        )
    ]
    assert collect_sorted_tuples(
        repeated_passage_removal(spark, tiny_dir)
    ) == sort_rows(expected)
