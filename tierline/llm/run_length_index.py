"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics within a set of byte strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tierline.llm.batches import lengths_to_offsets, find_run_starts


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by ranking successively longer prefixes, packing as many ranks as fit into each key."""
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    size = len(symbols)
    while True:
        bits = int(ranks.max() + 1).bit_length()
        keys = ranks.copy()
        for offset in range(prefix_length, prefix_length * (63 // bits), prefix_length):
            keys <<= bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        keys = keys[order]
        differs = keys[1:] != keys[:-1]
        if differs.all():
            return order
        ranks[order], prefix_length = lengths_to_offsets(differs), prefix_length * (
            63 // bits
        )


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffix positions.

    Terminators are unique, so every comparison ends in a mismatch.
    """
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        matching = np.flatnonzero(symbols[offset:][left] == symbols[offset:][right])
        active = active[matching]
        left = left[matching]
        right = right[matching]
        offset = offset + 1
        lengths[active] = offset
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """An index with one entry per BWT run. Neither the text nor its suffix array is stored.

    ``starts`` holds the first row of each run, followed by the total row count, and ``targets`` holds the last-to-first
    (LF) mapping of those first rows. ``above`` and ``below`` are LCP lengths from the suffixes sampled at each run's
    boundaries: ``above`` compares the LF-mapped first row with the previous row, and ``below`` compares the LF-mapped
    last row with the next row.
    """

    lengths: np.ndarray
    starts: np.ndarray
    targets: np.ndarray
    above: np.ndarray
    below: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index one or more strings. String ``i`` gets the unique terminator ``i``, which sorts before any byte."""
        n_strings = len(offsets) - 1
        symbols = np.insert(
            data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
        )
        bwt_positions = _build_suffix_array(symbols) - 1
        bwt_positions[bwt_positions < 0] = len(symbols) - 1
        starts = np.append(find_run_starts(symbols[bwt_positions]), len(symbols))
        heads = bwt_positions[starts[:-1]]
        tails = bwt_positions[starts[1:] - 1]

        by_symbol = np.argsort(symbols[heads], kind="stable")
        lcp = _common_prefix_lengths(
            symbols, tails[by_symbol[:-1]], heads[by_symbol[1:]]
        )
        targets, lcp_above, lcp_below = np.zeros((3, len(heads)), np.int64)
        targets[by_symbol] = lengths_to_offsets(np.diff(starts)[by_symbol])[:-1]
        lcp_above[by_symbol[1:]] = lcp_below[by_symbol[:-1]] = lcp
        return cls(np.diff(offsets), starts, targets, lcp_above, lcp_below)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        All strings are traversed backwards through the index together. A row inside a run is preceded by the same byte
        as its neighbours, so its LCP with them grows by one. At a run boundary, the LCP resets to the sampled value.
        """
        offsets = lengths_to_offsets(self.lengths)
        match_lengths = np.zeros(offsets[-1], np.int32)
        rows = np.argsort(-self.lengths, kind="stable")
        ends = offsets[1:][rows]
        lcp_above = np.zeros_like(rows)
        lcp_below = np.zeros_like(rows)
        active_counts = len(rows) - np.cumsum(np.bincount(self.lengths))[:-1]
        for step, n_active in enumerate(active_counts, 1):
            rows = rows[:n_active]
            run_idx = np.searchsorted(self.starts, rows, "right") - 1
            run_offset = rows - self.starts[run_idx]
            lcp_above = np.where(
                run_offset == 0, self.above[run_idx], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.starts[run_idx + 1],
                self.below[run_idx],
                lcp_below[:n_active] + 1,
            )
            rows = self.targets[run_idx] + run_offset
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths
