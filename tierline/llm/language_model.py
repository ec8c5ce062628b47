"""Score texts with a hierarchical Pitman-Yor bigram model trained by distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the target words that follow
it. Each table adds a customer to a parent restaurant shared by all contexts, whose base distribution is uniform over
the vocabulary plus one unknown word.

Tokens are partitioned once into shards of bounded size and stored in a bucketed table, so they are not shuffled again.
In each sweep, a shard resamples the table counts of its (context, target) cells given the previous sweep's totals. It
sends its partial counts to the task that owns each counter, which sums them, resamples the parent and replies. Several
chains run in parallel, and token probabilities are averaged across them. Most cells have one customer and therefore a
fixed table count; they are counted once and skipped during sweeps. Neither the vocabulary nor the counts are pruned,
broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierline.llm import parcels
from tierline.llm.batches import find_run_starts, slice_batches, split_words
from tierline.llm.corpus import sample_texts, select_texts, materialise
from tierline.llm.seating import Prior
from tierline.sources.storage import release_scratch_tables

# Additive smoothing pseudocount for the unigram baseline.
BASE_SMOOTHING = 0.1

# Boundary marker: the context of a text's first token and the target of its last.
_BOUNDARY_KEY = 0
_NULL_ID = -(2**63)
# Each task processes one bucket's shards sequentially. Spark limits the number of buckets.
_SHARDS_PER_BUCKET, _MAX_BUCKETS = 4, 100_000
_SHARD_PARTS = (
    "counters",
    "cells",
    "moving_counters",
    "moving_cells",
    "docs",
    "tokens",
)
# Counter types, encoded as the counter key modulo 4.
_CONTEXT, _DISH, _SPLIT_CELL = range(3)
# Log probabilities are summed as integer multiples of this unit, so the result is independent of summation order.
_SCORE_UNIT = -1e-10
_MESSAGE_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "sender": pa.int32(),
        "rows": pa.binary(),
        "seats": pa.binary(),
        "totals": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler settings. The text sample is used only to find frequent words, not for training."""

    contexts: Prior = Prior(discount=0.85, strength=10.0)
    parent: Prior = Prior(discount=0.7, strength=10.0)
    chains: int = 3
    sweeps: int = 4
    seed: int = 0
    shard_bytes: int = 8 * 2**20
    sample_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class _Totals:
    """Global counts: training tokens, distinct words, and the parent restaurant's customers and tables per chain."""

    n_tokens: int
    n_words: int
    customers: np.ndarray
    tables: np.ndarray

    @classmethod
    def of(cls, replies: DataFrame, n_chains: int) -> _Totals:
        sums = replies.selectExpr(
            *(f"coalesce(sum(totals[{i}]), 0)" for i in range(2 + 2 * n_chains))
        ).first()
        return cls(sums[0], sums[1], *np.reshape(sums[2:], (2, n_chains)))

    @property
    def uniform(self) -> float:
        return 1 / (self.n_words + 1)


def _build_messages(**columns: object) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(columns["to"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.table(null_columns | columns, schema=_MESSAGE_SCHEMA)


def _route_rows(
    rows: np.ndarray, destinations: np.ndarray, sender: int = 0
) -> pa.Table:
    """Pack rows into one message per destination, preserving row order within each message."""
    order = np.argsort(destinations, kind="stable")
    rows = rows.take(order, axis=0)
    starts = find_run_starts(destinations[order])
    return _build_messages(
        to=destinations[order[starts]],
        sender=np.full(len(starts), sender),
        rows=parcels.pack_rows(rows, starts),
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    ).astype(np.int64)


def _compact_keys(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys referenced by ``indices`` and the indices remapped to that subset."""
    used = np.bincount(indices, minlength=len(keys)) > 0
    return keys[used], (np.cumsum(used) - 1)[indices]


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns tokens and counters to shards. Frequent words are keyed by rank, all others by a 60-bit hash."""

    n_shards: int

    def place(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 32
        return (hashes % self.n_shards).astype(np.min_scalar_type(self.n_shards))

    def is_hot(self, word_keys: np.ndarray) -> np.ndarray:
        """Flag hot keys. Any word ranked beyond the cutoff fills less than an eighth of a shard."""
        return word_keys <= 8 * self.n_shards

    def deal(
        self, frequent_words: pa.Array, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition tokens by context, by target if the context is hot, or by document if both are hot."""
        for batch in slice_batches(batches, "text"):
            batch = batch.sort_by("doc_id")
            words = split_words(pc.ascii_lower(batch["text"]))
            encoded = words.values.dictionary_encode()
            keys = (
                pc.index_in(encoded.dictionary, frequent_words)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
                + 1
            )
            rare_words = (
                encoded.dictionary.filter(keys == 0)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            keys[keys == 0] = (
                np.fromiter(map(xxhash.xxh3_64_intdigest, rare_words), np.uint64) >> 4
                | 1 << 60
            )

            tokens, offsets = keys[encoded.indices.to_numpy()], words.offsets.to_numpy()
            contexts = np.insert(tokens, offsets[:-1], _BOUNDARY_KEY)
            targets = np.insert(tokens, offsets[1:], _BOUNDARY_KEY)
            doc_ids, is_train = (
                np.repeat(np.asarray(batch[name]), np.diff(offsets) + 1)
                for name in ("doc_id", "learn")
            )
            shard_keys = np.where(
                self.is_hot(contexts),
                np.where(self.is_hot(targets), doc_ids, targets),
                contexts,
            )
            yield from _route_rows(
                np.column_stack([doc_ids, contexts, 2 * targets + is_train]),
                self.place(shard_keys),
            ).to_batches()

    def build_shard(self, messages: pa.Table) -> pa.Table:
        """Build a shard row holding all cells, the cells to resample, and each token's document and cell."""
        doc_ids, contexts, targets = parcels.unpack_rows(messages["rows"], 3)[0].T
        contexts, context_keys = pd.factorize(contexts, sort=True, size_hint=2**16)
        tokens, target_keys = pd.factorize(targets >> 1, sort=True, size_hint=2**16)
        pairs, tokens = np.unique(contexts << 32 | tokens, return_inverse=True)
        context_idx = pairs >> 32
        target_idx = pairs & 2**32 - 1
        is_split = (
            self.is_hot(context_keys)[context_idx]
            & self.is_hot(target_keys)[target_idx]
        )
        split_keys = (
            context_keys[context_idx[is_split]] << 30
            | target_keys[target_idx[is_split]]
        )
        customers = np.bincount(tokens[targets & 1 == 1], minlength=len(pairs))
        starts = find_run_starts(doc_ids)

        def pack_cells(cells: np.ndarray | slice) -> list[pa.Array]:
            """Pack the counter keys for these cells, and each cell's context, target and customer count."""
            (used_contexts, rows), (used_targets, columns) = _compact_keys(
                context_keys, context_idx[cells]
            ), _compact_keys(target_keys, target_idx[cells])
            counters = np.concatenate(
                [
                    4 * used_contexts + _CONTEXT,
                    4 * used_targets + _DISH,
                    4 * split_keys + _SPLIT_CELL,
                ]
            )
            return [
                parcels.pack_rows(counters[:, None]),
                parcels.pack_rows(np.column_stack([rows, columns, customers[cells]])),
            ]

        packed_cells = pack_cells(slice(None)) + pack_cells(
            np.flatnonzero(is_split | (customers > 1))
        )
        doc_lengths = parcels.pack_rows(
            np.column_stack([doc_ids[starts], np.diff(starts, append=len(doc_ids))])
        )
        return pa.table(
            [
                messages["to"][:1],
                *packed_cells,
                doc_lengths,
                parcels.pack_rows(tokens[None, :]),
            ],
            ["to", *_SHARD_PARTS],
        )


class _Shard:
    """Sampler state for all of a shard's cells, or only those being resampled.

    Each non-empty cell has one table until ``receive`` loads the state from a later sweep.
    """

    def __init__(
        self, model: PitmanYor, layout: _ShardLayout, stored: pa.Table
    ) -> None:
        self.model = model
        self.layout = layout
        self.stored = stored
        self.number = stored["to"][0].as_py()
        self.keys = parcels.unpack_rows(stored["counters"], 1)[0][:, 0]
        self.context, target_idx, self.own_customers = parcels.unpack_rows(
            stored["cells"], 3
        )[0].T.copy()
        self.dish = target_idx + np.count_nonzero(self.keys & 3 == _CONTEXT)
        is_hot = layout.is_hot(self.keys >> 2)
        is_split = is_hot[self.context] & is_hot[self.dish]
        self.split_cells, self.split_counters = np.flatnonzero(
            is_split
        ), np.flatnonzero(self.keys & 3 == _SPLIT_CELL)
        self.moving, self.customers = (
            is_split | (self.own_customers > 1),
            self.own_customers[:, None].copy(),
        )
        self.tables = np.repeat(np.minimum(self.customers, 1), model.chains, axis=1)

    def receive(self, replies: pa.Table, totals: _Totals) -> _Shard:
        """Load the counter totals and this shard's table counts from the previous sweep."""
        n_chains, self.totals = self.model.chains, totals
        rows, _ = parcels.unpack_rows(
            replies.sort_by("sender")["rows"].drop_null(), 2 + 2 * n_chains
        )
        rows[np.argsort(self.layout.place(self.keys), kind="stable")] = rows.copy()
        self.leads, self.all_customers, self.all_tables, parent_tables = np.hsplit(
            rows, [1, 2, 2 + n_chains]
        )
        self.parent = self.model.parent.predict(
            self.all_tables,
            parent_tables,
            totals.customers,
            totals.tables,
            totals.uniform,
        )
        self.tables[self.moving], _ = parcels.unpack_rows(
            replies["seats"].drop_null(), n_chains
        )
        self.customers[self.split_cells] = self.all_customers[self.split_counters]
        self.tables[self.split_cells] = self.all_tables[self.split_counters]
        return self

    def reseat(self, sweep: int) -> _Shard:
        """Run the Gibbs step for the context restaurants. A split cell is resampled in full by its leader shard."""
        self.tables[self.split_cells] = np.minimum(
            self.customers[self.split_cells], self.leads[self.split_counters]
        )
        cells = np.flatnonzero((self.customers[:, 0] > 1) & (self.tables[:, 0] > 0))
        prior = self.model.contexts
        rng = np.random.default_rng([self.model.seed, sweep, self.number, _CONTEXT])
        weights = prior.new_table_weight(
            self.all_tables[self.context[cells]], self.parent[self.dish[cells]]
        )
        self.tables[cells] = prior.draw_tables(self.customers[cells], weights, rng)
        return self

    def report(self) -> pa.Table:
        """Build messages sending partial counts to each counter's owner and table counts back to this shard."""
        cell_counts = np.column_stack([self.own_customers, self.tables])
        partial_counts = self._shares(cell_counts)
        partial_counts[self.split_counters] = cell_counts[self.split_cells]
        messages = _route_rows(
            np.column_stack([self.keys, partial_counts]),
            self.layout.place(self.keys),
            self.number,
        )
        return pa.concat_tables(
            [
                messages,
                _build_messages(to=[self.number], seats=parcels.pack_rows(self.tables)),
            ]
        )

    def report_fixed(self) -> pa.Table:
        """Report partial counts for fixed singleton cells, using a second sender id to get a separate reply."""
        fixed_counts = self._shares((self.own_customers * ~self.moving)[:, None])
        rows = np.column_stack([self.keys, *[fixed_counts] * (1 + self.model.chains)])
        return _route_rows(
            rows, self.layout.place(self.keys), self.layout.n_shards + self.number
        )

    def _shares(self, cell_counts: np.ndarray) -> np.ndarray:
        return _sum_by_group(self.context, cell_counts, len(self.keys)) + _sum_by_group(
            self.dish, cell_counts, len(self.keys)
        )

    def score(self) -> pa.Table:
        """Compute this shard's token count, known-token count, baseline score and model score per document."""
        context_counts = (
            values.take(self.context, axis=0)
            for values in (self.all_customers, self.all_tables)
        )
        parent_probs = self.parent.take(self.dish, axis=0)
        model_probs = self.model.contexts.predict(
            self.customers, self.tables, *context_counts, parent_probs
        ).mean(axis=1)
        counts = self.all_customers[:, 0]
        totals = self.totals
        base_probs = (counts + BASE_SMOOTHING) / (
            totals.n_tokens + BASE_SMOOTHING * (totals.n_words + 1)
        )
        base_probs, model_probs = (
            np.rint(np.log10(probs) / _SCORE_UNIT).astype(np.int64)
            for probs in (base_probs, model_probs)
        )
        cell_scores = np.column_stack(
            [(counts > 0)[self.dish], base_probs[self.dish], model_probs]
        )

        doc_ids, lengths = parcels.unpack_rows(self.stored["docs"], 2)[0].T
        tokens = parcels.unpack_rows(self.stored["tokens"], lengths.sum())[0][0]
        sums = np.add.reduceat(
            cell_scores.take(tokens, axis=0), lengths.cumsum() - lengths
        )
        order = np.argsort(doc_ids)
        return _route_rows(
            np.column_stack([doc_ids, lengths, sums])[order],
            self.layout.place(doc_ids[order]),
        )


def _aggregate_messages(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Unpack the rows of all messages and sum them, grouped by the first column."""
    rows = parcels.unpack_rows(messages["rows"], n_columns)[0]
    rows = rows.take(np.argsort(rows[:, 0]), axis=0)
    starts = find_run_starts(rows[:, 0])
    return np.column_stack([rows[starts, 0], np.add.reduceat(rows[:, 1:], starts)])


def _update_parent_and_reply(
    model: PitmanYor, sweep: int, prev_totals: _Totals | None, messages: pa.Table
) -> pa.Table:
    """Sum one owner's partial counts, run the parent's Gibbs step for its target words, and reply to each sender."""
    owner = messages["to"][0].as_py()
    reports = messages.filter(pc.field("rows").is_valid()).sort_by("sender")
    partial_counts, starts = parcels.unpack_rows(reports["rows"], 2 + model.chains)
    counter_idx, keys = pd.factorize(partial_counts[:, 0])
    sums = _sum_by_group(counter_idx, partial_counts[:, 1:], len(keys))
    is_target = keys & 3 == _DISH

    # Before the first sweep there is about one table per word, so the weight reduces to the discount.
    weight = (
        model.parent.new_table_weight(prev_totals.tables, prev_totals.uniform)
        if prev_totals
        else model.parent.discount
    )
    customers = sums[:, 1:] * is_target[:, None]
    tables = model.parent.draw_tables(
        customers, weight, np.random.default_rng([model.seed, sweep, owner, _DISH])
    )

    reply_rows = np.column_stack([np.zeros_like(keys), sums, tables]).take(
        counter_idx, axis=0
    )
    # The first shard to report a counter becomes its leader. Counters are indexed in order of first appearance.
    reply_rows[find_run_starts(np.maximum.accumulate(counter_idx)), 0] = 1
    replies = _build_messages(
        to=reports["sender"],
        sender=np.full(len(starts), owner),
        rows=parcels.pack_rows(reply_rows, starts),
    )
    totals = [
        sums[is_target, 0].sum(),
        np.count_nonzero(sums[is_target, 0]),
        *customers.sum(axis=0),
        *tables.sum(axis=0),
    ]
    shard_state = messages.filter(pc.field("seats").is_valid()).cast(_MESSAGE_SCHEMA)
    return pa.concat_tables(
        [replies, shard_state, _build_messages(to=[None], totals=[totals])]
    )


class _GibbsSampler:
    """Runs Gibbs sweeps over the stored shards and keeps the replies and totals from the latest sweep."""

    def __init__(
        self, model: PitmanYor, layout: _ShardLayout, shards: DataFrame
    ) -> None:
        self.model = model
        self.layout = layout
        self.shards = shards
        self.replies = None
        self.totals = None

    def run(self) -> _GibbsSampler:
        n_columns = 2 + self.model.chains
        sentinel_sender = 2 * self.layout.n_shards
        moving_cells = self.shards.selectExpr(
            "to", "moving_counters AS counters", "moving_cells AS cells"
        )
        fixed_reports = self._visit(
            self.shards.select("to", "counters", "cells"), _Shard.report_fixed
        )

        def merge_fixed_reports(messages: pa.Table) -> pa.Table:
            """Merge one owner's fixed counts into a single report, with a sender id that matches no shard."""
            return _build_messages(
                to=messages["to"][:1],
                sender=[sentinel_sender],
                rows=parcels.pack_rows(_aggregate_messages(messages, n_columns)),
            )

        merged_reports = materialise(
            fixed_reports.groupBy("to").applyInArrow(
                merge_fixed_reports, fixed_reports.schema
            )
        )
        for sweep in range(self.model.sweeps + 1):
            reports = self._visit(
                moving_cells,
                lambda shard, n=sweep: (shard.reseat(n) if n else shard).report(),
                self.replies,
            )
            # Shards need the totals for all of their counters only after the final sweep.
            self._exchange(
                reports.union(
                    merged_reports if sweep < self.model.sweeps else fixed_reports
                ),
                sweep,
            )
        release_scratch_tables(merged_reports)
        return self

    def _visit(
        self, shards: DataFrame, shard_fn: Callable, replies: DataFrame | None = None
    ) -> DataFrame:
        model = self.model
        layout = self.layout
        totals = self.totals
        schema = from_arrow_schema(_MESSAGE_SCHEMA)
        if replies is None:
            return shards.groupBy("to").applyInArrow(
                lambda stored: shard_fn(_Shard(model, layout, stored)), schema
            )
        cogrouped = shards.groupBy("to").cogroup(
            replies.where(f"to < {layout.n_shards}").groupBy("to")
        )
        return cogrouped.applyInArrow(
            lambda stored, messages: shard_fn(
                _Shard(model, layout, stored).receive(messages, totals)
            ),
            schema,
        )

    def _exchange(self, reports: DataFrame, sweep: int) -> None:
        model = self.model
        prev_totals = self.totals
        prev_replies = self.replies
        replies = reports.groupBy("to").applyInArrow(
            lambda messages: _update_parent_and_reply(
                model, sweep, prev_totals, messages
            ),
            reports.schema,
        )
        self.replies = materialise(replies)
        self.totals = _Totals.of(self.replies, model.chains)
        if prev_replies is not None:
            release_scratch_tables(prev_replies)

    def document_sums(self) -> DataFrame:
        columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        n_shards = self.layout.n_shards
        replies = self.replies.where(
            f"to >= {n_shards} OR seats IS NOT NULL"
        ).withColumn("to", F.col("to") % n_shards)
        partial_scores = self._visit(
            self.shards.drop("moving_counters", "moving_cells"), _Shard.score, replies
        )
        ddl = ", ".join(f"{name} bigint" for name in columns)
        return partial_scores.groupBy("to").applyInArrow(
            lambda messages: pa.table(
                list(_aggregate_messages(messages, len(columns)).T), columns
            ),
            ddl,
        )


def score_texts(
    docs: DataFrame, learn: Column | None = None, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows where ``learn`` is true (all rows by default) and score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text has only
    the end token. The result has ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (smoothed unigrams) and ``score`` (this model), and the model's ``perplexity``.

    Rows with the same ``doc_id``, including null, form one document: each row contributes to training, and their counts
    and scores are summed. Without training data, the vocabulary contains only the unknown word and every score is 0.
    The same rows and model produce the same scores on any cluster.
    """
    sample = sample_texts(docs, model.sample_bytes)
    word_counts = split_words(
        pc.ascii_lower(pa.array(sample.texts, pa.string()))
    ).values.value_counts()
    frequent_words = word_counts.field("values").take(
        pc.array_sort_indices(word_counts.field("counts"), "descending")
    )
    layout = _ShardLayout(max(8, math.ceil(sample.stratum_bytes / model.shard_bytes)))

    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    texts = select_texts(docs, learn.alias("learn")).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID))
    )
    routed_tokens = texts.mapInArrow(
        lambda batches: layout.deal(frequent_words, batches),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(layout.n_shards // _SHARDS_PER_BUCKET, 2 * parallelism),
        layout.n_shards,
        _MAX_BUCKETS,
    )
    shards = (
        routed_tokens.repartition(n_buckets, "to")
        .groupBy("to")
        .applyInArrow(
            lambda tokens: layout.build_shard(tokens),
            ", ".join(["to int", *(f"{part} binary" for part in _SHARD_PARTS)]),
        )
    )
    sampler = _GibbsSampler(
        model, layout, materialise(shards, bucket_by=("to", n_buckets))
    ).run()
    sums = materialise(sampler.document_sums())
    release_scratch_tables(sampler.shards, sampler.replies)
    return sums.select(
        F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(sampler.totals.n_tokens).cast("long").alias("train_tokens"),
        *(
            (F.col(name) * _SCORE_UNIT + 0.0).alias(name)
            for name in ("base_score", "score")
        ),
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
