import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, load_document_rows
from tests.support import collect_rows
from tierline.llm.language_model import PitmanYor, score_texts
from tierline.llm.queries import language_model_scores
from tierline.llm.seating import TABULATED_CUSTOMERS, Prior

BOUNDARY_TOKEN = b" "


def tokenize(text):
    return [*(text or "").encode().lower().split(), BOUNDARY_TOKEN]


def assert_counts_and_baseline(rows, docs, is_training_doc):
    train_counts = Counter(
        token
        for doc_id, text in docs
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    n_tokens = train_counts.total()
    tokens_by_doc_id = defaultdict(list)
    for doc_id, text in docs:
        tokens_by_doc_id[doc_id] += tokenize(text)
    assert Counter(row["doc_id"] for row in rows) == Counter(tokens_by_doc_id.keys())
    for row in rows:
        counts = np.array(
            [train_counts[token] for token in tokens_by_doc_id[row["doc_id"]]]
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(counts),
            np.count_nonzero(counts),
            n_tokens,
        )
        probs = (counts + 0.1) / (n_tokens + 0.1 * (len(train_counts) + 1))
        assert row["base_score"] == pytest.approx(np.log10(probs).sum(), 1e-9)
        assert (
            row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(counts)))
            and row["perplexity"] > 1
        )


@cache
def log_stirling(customers, discount):
    """Compute log generalised Stirling numbers for 1 to ``customers`` tables, by recurrence on the customer count."""
    row = [0.0]
    for n_seated in range(1, customers):
        existing_table_terms = [
            value + math.log(n_seated - discount * n_tables)
            for n_tables, value in enumerate(row, 1)
        ]
        row = np.logaddexp([*existing_table_terms, -math.inf], [-math.inf, *row])
    return np.array(row)


@pytest.mark.parametrize(
    "customers", [2, 7, TABULATED_CUSTOMERS, TABULATED_CUSTOMERS + 1, 1000]
)
@pytest.mark.parametrize("weight", [0.01, 3.0, 80.0, 5000.0])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    prior = Prior(0.8, 1.0)
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling(customers, 0.8) + table_counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    samples = prior.draw_tables(
        np.full(5000, customers), np.array(weight), np.random.default_rng(1)
    )
    is_exact = customers <= TABULATED_CUSTOMERS
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(
        mean, abs=0.06 * std + (0.01 if is_exact else 1)
    )
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03 if is_exact else 0.3)


def exact_posterior_predictive(train_texts, context, target_word, model):
    """Compute the exact posterior predictive probability by enumerating all seating arrangements of a tiny corpus."""
    bigram_counts = Counter(
        bigram
        for text in train_texts
        for bigram in pairwise([BOUNDARY_TOKEN, *tokenize(text)])
    )
    words = sorted({word for _, word in bigram_counts})
    uniform_prob = 1 / (len(words) + 1)
    weighted_sum = 0
    total_weight = 0

    def compute_seating_prob(prior, seating):
        n_customers, n_tables = np.sum(seating, axis=0)
        stirling_product = math.exp(
            sum(log_stirling(c, prior.discount)[t - 1] for c, t in seating)
        )
        new_table_factor = math.prod(
            prior.strength + prior.discount * i for i in range(n_tables)
        )
        return (
            stirling_product
            * new_table_factor
            / math.prod(prior.strength + i for i in range(n_customers))
        )

    def predict(prior, seating, parent_prob):
        n_customers, n_tables = np.sum(list(seating.values()), axis=0)
        c, t = seating.get(target_word, (0, 0))
        new_table_weight = (prior.strength + prior.discount * n_tables) * parent_prob
        return (c - prior.discount * t + new_table_weight) / (
            prior.strength + n_customers
        )

    for table_counts in product(*(range(1, c + 1) for c in bigram_counts.values())):
        context_seatings, parent_customers = defaultdict(dict), Counter()
        for ((previous_word, word), c), t in zip(bigram_counts.items(), table_counts):
            context_seatings[previous_word][word] = c, t
            parent_customers[word] += t
        contexts_prob = math.prod(
            compute_seating_prob(model.contexts, list(seating.values()))
            for seating in context_seatings.values()
        )
        for parent_tables in product(
            *(range(1, parent_customers[word] + 1) for word in words)
        ):
            parent_seating = {
                word: (parent_customers[word], t)
                for word, t in zip(words, parent_tables)
            }
            joint_prob = (
                contexts_prob
                * compute_seating_prob(model.parent, list(parent_seating.values()))
                * uniform_prob ** sum(parent_tables)
            )
            weighted_sum += joint_prob * predict(
                model.contexts,
                context_seatings[context],
                predict(model.parent, parent_seating, uniform_prob),
            )
            total_weight += joint_prob
    return weighted_sum / total_weight


def test_averaged_chains_approximate_exact_posterior_predictive(spark):
    train_texts = ["a b a b", "a b", "a a c", "a b"]
    eval_texts = ["a b", "b c a", "c c", ""]
    model = PitmanYor(
        contexts=Prior(0.6, 2.0), parent=Prior(0.5, 3.0), chains=150, sweeps=4
    )
    docs = documents(spark, list(enumerate(train_texts + eval_texts)))
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_rows(
            score_texts(docs, F.col("doc_id") < len(train_texts), model)
        )
    }
    for doc_id, text in enumerate(eval_texts, len(train_texts)):
        bigrams = list(pairwise([BOUNDARY_TOKEN, *tokenize(text)]))
        expected = sum(
            math.log10(exact_posterior_predictive(train_texts, *bigram, model))
            for bigram in bigrams
        )
        assert scores[doc_id] == pytest.approx(expected, abs=0.01 * len(bigrams))


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(spark, small_dir):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = collect_rows(language_model_scores(spark, small_dir))
    assert_counts_and_baseline(rows, load_document_rows(small_dir), is_training_doc)
    assert all(row["held_out"] != is_training_doc(row["doc_id"]) for row in rows)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_edge_case_scores_are_independent_of_partitioning(odd_docs):
    train_filter = F.col("doc_id") != 5
    model = PitmanYor(sweeps=1, shard_bytes=30_000, sample_bytes=5000)
    input_dfs = odd_docs, odd_docs.repartition(3)
    rows, repartitioned_rows = (
        collect_rows(score_texts(docs, train_filter, model).orderBy("doc_id"))
        for docs in input_dfs
    )
    assert_counts_and_baseline(
        rows, EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id not in (None, 5)
    )
    assert rows == repartitioned_rows


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    model = PitmanYor(sweeps=1)
    (row,) = collect_rows(
        score_texts(documents(spark, [(1, "a b")]), F.lit(False), model)
    )
    assert list(row.values()) == [1, 3, 0, 0, 0.0, 0.0, 1.0]
    assert score_texts(no_docs, model=model).isEmpty()
