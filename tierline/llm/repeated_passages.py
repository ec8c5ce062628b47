"""Remove every passage that occurs more than once in a corpus, using run-length indexes of bounded size.

An index of the whole corpus would not fit in one task, so the corpus is partitioned to co-locate identical windows.
A window's *anchor* is its minimizer (the minimum hash of its fixed-length substrings), which depends only on its bytes.
Consecutive windows with the same anchor form a *chunk*. Chunks are partitioned by anchor and indexed, and matching
statistics identify their long matches.

Three optimisations limit data volume and skew without losing matches. A chunk whose anchor occurs once cannot repeat
and is never shuffled. Identical chunks are deduplicated and indexed with a copy count. Chunks of a skewed anchor are
split recursively with longer anchors, until at most the anchor spans a whole window and only duplicates share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import join_lookup, join_salted
from tierline.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from tierline.llm.corpus import join_texts, select_texts, materialise
from tierline.llm.run_length_index import RunLengthIndex
from tierline.sources.storage import release_scratch_tables

_SPANS_DDL = "array<struct<start: bigint, end: bigint>>"
# Hashes use eight bytes per byte of text, and hashing is fastest when they fit in the CPU cache.
_HASH_CHUNK_BYTES = 64 * 2**10
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Chunks(NamedTuple):
    """Parallel arrays with one entry per chunk. A chunk can contain duplicate windows only if its anchor ``recurs``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class WindowSettings:
    """Sliding-window settings. Only ``length`` affects the result; the other fields control partitioning."""

    length: int = 200
    anchor_length: int = 64
    max_anchor_pieces: int = 1000
    index_bytes: int = 512 * 2**10

    def cut(self, texts: pa.Array) -> Chunks:
        """Split ``texts`` into chunks so that every window belongs to exactly one chunk."""
        data, offsets = get_binary_buffers(texts)
        hashes, anchors = self._hash(data)
        stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([find_run_starts(anchors), offsets, stops]))
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1

        # Periodic text can keep the same anchor indefinitely, so split long runs.
        max_windows = self.length - self.anchor_length + 1
        n_chunks = np.where(
            bounds[:-1] < stops[text_idx], -(-np.diff(bounds) // max_windows), 0
        )
        run_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
        starts = bounds[run_idx] + max_windows * (
            np.arange(len(run_idx)) - lengths_to_offsets(n_chunks)[run_idx]
        )
        last_starts = np.minimum(starts + max_windows, bounds[run_idx + 1]) - 1
        base = offsets[text_idx[run_idx]]
        # If a window starts with its anchor and the next window has the same anchor, the anchor occurs twice.
        anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
        recurs = np.searchsorted(anchor_starts, starts) < np.searchsorted(
            anchor_starts, last_starts
        )
        return Chunks(
            text_idx[run_idx],
            starts - base,
            last_starts + self.length - base,
            anchors[starts],
            recurs,
        )

    def _hash(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the substring hash and window anchor at each position, doubling the covered width at each step."""
        hashes = data.astype(np.uint64)
        for level, step in enumerate(_doubling_steps(self.anchor_length)):
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
                + hashes[step:]
            )
        anchors = hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
        for step in _doubling_steps(self.length - self.anchor_length + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        return hashes, anchors

    def narrowed(self) -> WindowSettings:
        """Return settings with anchors much closer to the window length, as each extra split costs several shuffles."""
        return replace(
            self, anchor_length=self.length - (self.length - self.anchor_length) // 32
        )


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _chunk_batch(batch: pa.RecordBatch, settings: WindowSettings) -> Chunks:
    parts, row_offset = [], 0
    for sub_batch in slice_batches([batch], "data", _HASH_CHUNK_BYTES):
        chunks = settings.cut(sub_batch["data"])
        parts.append(chunks._replace(text=chunks.text + row_offset))
        row_offset += len(sub_batch)
    return Chunks(*map(np.concatenate, zip(*parts)))


def _find_candidate_chunks(texts: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, with their ``parent`` text key and ``start`` offset."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            chunks = _chunk_batch(batch, settings)
            counts = batch["copies"].to_numpy()[chunks.text] + chunks.recurs
            yield pa.record_batch(
                {
                    "holder": batch["holder"].take(chunks.text),
                    "anchor": chunks.anchor,
                    "uses": counts,
                }
            )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", settings.index_bytes):
            chunks, full_texts = (
                _chunk_batch(batch, settings),
                batch["data"].to_pylist(),
            )
            is_candidate = np.isin(chunks.anchor, batch["anchors"].flatten().to_numpy())
            text_idx, starts, ends, anchors, recurs = (
                column[is_candidate] for column in chunks
            )
            data = [
                full_texts[i][start:end]
                for i, start, end in zip(
                    text_idx.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            parents = batch.select(["key", "copies"]).take(text_idx).columns
            columns = [*parents, starts, anchors, recurs, pa.array(data, pa.binary())]
            yield pa.record_batch(
                columns, ["parent", "copies", "start", "anchor", "recurs", "data"]
            )

    eligible = texts.filter(f"length(data) >= {settings.length}").selectExpr(
        "*", "xxhash64(key) AS holder"
    )
    anchors = materialise(
        eligible.drop("key").mapInArrow(
            extract_anchors, "holder bigint, anchor bigint, uses bigint"
        )
    )
    repeated_anchors = materialise(
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    by_text = join_salted(anchors, repeated_anchors, ["anchor"], "semi").groupBy(
        "holder"
    )
    candidate_anchors = materialise(
        by_text.agg(F.collect_set("anchor").alias("anchors"))
    )
    release_scratch_tables(anchors, repeated_anchors)
    n_anchors = candidate_anchors.selectExpr("coalesce(sum(size(anchors)), 0)").first()[
        0
    ]
    extracted = join_texts(
        eligible, candidate_anchors, ["holder"], n_items=n_anchors
    ).mapInArrow(
        extract_chunks,
        "parent binary, copies bigint, start bigint, anchor bigint, recurs boolean, data binary",
    )
    chunks = materialise(extracted.selectExpr("*", f"{_content_hash('data')} AS key"))
    release_scratch_tables(candidate_anchors)
    return chunks


def _content_hash(expr: str) -> str:
    return f"unhex(left(sha2({expr}, 256), 32))"


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by anchor into batches of about ``n_bytes``, keeping each anchor in a single batch."""
    pending = []
    for batch in slice_batches(batches, "data", n_bytes):
        batch = pa.concat_batches([*pending, batch])
        last_anchor_start = find_run_starts(batch["anchor"].to_numpy())[-1]
        pending = [batch[last_anchor_start:]]
        if last_anchor_start:
            yield batch[:last_anchor_start]
    yield from pending


def _find_chunk_matches(chunks: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return ``key``, ``span_start`` and ``span_end`` for each span of a chunk covered by repeated windows."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches, settings.index_bytes):
            sizes = pc.binary_length(batch["data"]).to_numpy()
            anchors = batch["anchor"].to_numpy()
            offsets = lengths_to_offsets(sizes)
            needs_index = np.isin(anchors, anchors[1:][anchors[1:] == anchors[:-1]])
            needs_index |= np.asarray(batch["recurs"])
            # A chunk matches its own duplicates up to its end. It only needs indexing if its anchor occurs elsewhere.
            match_lengths = np.repeat(
                offsets[1:] * (batch["copies"].to_numpy() > 1), sizes
            ) - np.arange(offsets[-1])
            if needs_index.any():
                index = RunLengthIndex.build(
                    *get_binary_buffers(batch["data"].filter(needs_index))
                )
                is_indexed = needs_index.repeat(sizes)
                match_lengths[is_indexed] = np.maximum(
                    match_lengths[is_indexed], index.matching_statistics()
                )
            match_positions = np.flatnonzero(match_lengths >= settings.length)

            chunk_idx = np.searchsorted(offsets, match_positions, "right") - 1
            run_starts = find_run_starts(
                match_positions + chunk_idx - np.arange(len(match_positions))
            )
            chunk_idx = chunk_idx[run_starts]
            n_windows = np.diff(run_starts, append=len(match_positions))
            starts = match_positions[run_starts] - offsets[chunk_idx]
            columns = [
                batch["key"].take(chunk_idx),
                starts,
                starts + n_windows + settings.length - 1,
            ]
            yield pa.record_batch(columns, ["key", "span_start", "span_end"])

    by_anchor = chunks.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        find_spans, "key binary, span_start bigint, span_end bigint"
    )


def _find_repeated_spans(texts: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return the repeated, possibly overlapping spans in ``texts`` (columns ``key``, ``data`` and ``copies``)."""
    chunks = _find_candidate_chunks(texts, settings)
    deduped = materialise(
        chunks.groupBy("anchor", "recurs", "key", "data").agg(
            F.sum("copies").alias("copies")
        )
    )
    hot_keys = materialise(
        deduped.groupBy("anchor")
        .count()
        .filter(f"count > {settings.max_anchor_pieces}")
        .drop("count")
    )
    if settings.anchor_length == settings.length or hot_keys.isEmpty():
        spans = _find_chunk_matches(deduped, settings)
        scratch_tables = []
    else:
        hot_spans = _find_repeated_spans(
            join_lookup(deduped, hot_keys, ["anchor"], "semi").drop("anchor"),
            settings.narrowed(),
        )
        spans = _find_chunk_matches(
            join_lookup(deduped, hot_keys, ["anchor"], "anti"), settings
        ).union(hot_spans)
        scratch_tables = [hot_spans]
    # Both sides are plain shuffles, so AQE can split partitions skewed by a heavily duplicated chunk.
    joined = chunks.select("key", "parent", "start").join(spans, "key")
    offset_exprs = (f"start + {name} AS {name}" for name in ("span_start", "span_end"))
    repeated_spans = materialise(joined.selectExpr("parent AS key", *offset_exprs))
    release_scratch_tables(chunks, deduped, hot_keys, *scratch_tables)
    return repeated_spans


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and keep only the bytes outside them."""
    for batch in slice_batches(batches, "data"):
        data, offsets = get_binary_buffers(batch["data"])
        spans = batch["spans"].flatten()
        text_idx = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # Leave a one-byte gap between texts so that spans from different texts are never merged.
        shift = offsets[text_idx] + text_idx
        starts, ends = (
            np.sort(spans.field(name).to_numpy() + shift) for name in ("start", "end")
        )
        is_start = starts > np.append(-1, ends)[:-1]
        text_idx = text_idx[is_start]
        starts = (starts - shift)[is_start]
        ends = (ends - shift)[np.roll(is_start, -1)]

        bounds = np.concatenate(
            [
                [0],
                (np.column_stack([starts, ends]) + offsets[text_idx, None]).ravel(),
                [len(data)],
            ]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(
                    span_offsets,
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                ),
                "kept": binary_array(kept_offsets, kept_bytes),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs elsewhere, in the same text or another.

    All occurrences are removed, including overlapping ones. Windows are matched on the original input and never cross
    text boundaries. Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (end exclusive) and the
    ``kept`` bytes, which may end mid-character. Nothing is removed from null, empty or short texts. Duplicate rows
    count as separate occurrences, and ids may be null.
    """
    settings = replace(
        settings, anchor_length=min(settings.anchor_length, settings.length)
    )
    key = _content_hash("concat(coalesce(string(doc_id), ''), ' ', text)")
    texts = select_texts(docs).selectExpr(
        "doc_id", f"{key} AS key", "binary(text) AS data"
    )
    repeated_spans = _find_repeated_spans(
        texts.selectExpr("key", "data", "1L AS copies"), settings
    )
    spans = repeated_spans.groupBy("key").agg(
        F.expr("collect_set(struct(span_start AS start, span_end AS end)) AS spans")
    )
    with_spans = join_texts(texts, spans, ["key"], "left", repeated_spans.count()).drop(
        "key"
    )
    return with_spans.mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, spans {_SPANS_DDL}, kept binary"
    )
