import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_rows
from tierline.llm.queries import toxicity_scores
from tierline.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from tierline.sources.tables import from_records

# Made-up insults.
INSULTS = ("blorp", "snark", "grub", "fizzlewit", "muck", "zounderkite")


def inject_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS).title() + rng.choice(",.!")
        )
    return " ".join(words)


def make_corpus(ids):
    return [
        (
            n,
            (
                inject_insults(generate_text(40 + n % 300, n), n)
                if n % 5 == 0
                else generate_text(40 + n % 300, n)
            ),
        )
        for n in ids
    ]


def make_labels_df(spark, rows):
    return from_records(
        spark,
        ({"doc_id": n, "toxic": toxic} for n, toxic in rows),
        "doc_id bigint, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data that includes many copies of one toxic text and duplicate, null and orphaned labels."""
    duplicates = [
        (-n, inject_insults(generate_text(200, "copied"), 0)) for n in range(1, 60)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (10**9, 1)]
    return fit_toxicity(
        documents(spark, make_corpus(range(600)) + duplicates, clashing=True),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_documents(spark, model):
    rows = collect_rows(
        score_toxicity(documents(spark, make_corpus(range(1000, 1500))), model)
    )
    assert sum(row["toxic"] != (row["doc_id"] % 5 == 0) for row in rows) <= 2


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert (
        not score_toxicity(documents(spark, [(1, generate_text(200, "copied"))]), model)
        .first()
        .toxic
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, LONG_TEXT),
            (2, f"{LONG_TEXT[:100_000]} {inject_insults(LONG_TEXT[100_000:], 1)}"),
        ],
    )
    assert [
        row["toxic"]
        for row in collect_rows(score_toxicity(docs_df, model).orderBy("doc_id"))
    ] == [False, True]


def test_edge_case_documents_are_scored_as_non_toxic(odd_docs, no_docs, model):
    rows = collect_rows(score_toxicity(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] < 0.5 for row in rows
    )
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0), (5, 0), (6, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, odd_docs, labels):
    model = fit_toxicity(
        odd_docs, make_labels_df(spark, labels), ToxicitySettings(max_examples=3)
    )
    assert score_toxicity(odd_docs, model).filter("toxic").isEmpty()


def test_query_detects_held_out_toxic_documents_with_few_labels(spark, small_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }
    rows = collect_rows(toxicity_scores(spark, small_dir))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.6
