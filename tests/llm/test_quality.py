import time

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tierline.llm.quality import (
    RULES,
    RuleCascade,
    RuleProfile,
    TextMetrics,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from tierline.llm.queries import quality_verdicts
from tierline.llm.queries_sql import QUALITY_VERDICTS


def assert_verdicts_match_sql(verdicts_df, connection):
    assert collect_sorted_tuples(verdicts_df) == sort_rows(
        connection.sql(QUALITY_VERDICTS).fetchall()
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, small_dir):
    verdicts_df = quality_verdicts(spark, small_dir)
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        assert_verdicts_match_sql(verdicts_df, connection)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    assert collect_sorted_tuples(labelled_df.select("quality", "kept").distinct()) == [
        (0, False),
        (1, True),
    ]


def test_edge_cases_match_reference_sql(spark, tmp_path):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        "a a a a",
        "a b c x a b c",
        "a\n \na\n \na\r\na",
        "#*$%&|<> A a",
    ]
    documents(spark, list(enumerate(texts)), clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT doc_id, text FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        assert_verdicts_match_sql(quality_verdicts(spark, str(tmp_path)), connection)


# Synthetic texts with deliberate quality defects.
@pytest.mark.parametrize(
    ("text", "objections"),
    [
        (generate_text(50, 1), []),
        (generate_text(49, 1), ["too_few_words"]),
        (f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}", []),
        (
            f"{generate_text(15, 1)} {generate_text(29, 2)} {generate_text(15, 1)}",
            ["repeated_phrases"],
        ),
        (generate_text(60, 1) + "\nmenu" * 5, ["repeated_lines"]),
        (generate_text(60, 1).replace(" ", " | ", 7), ["too_many_symbols"]),
        (generate_text(60, 1).replace(" ", "x" * 12 + " "), ["odd_word_length"]),
        (generate_text(60, 1).upper(), ["mostly_capitals"]),
        (" ".join(map(str, range(1000, 1060))), ["few_letters"]),
    ],
    ids=range(9),
)
def test_each_rule_enforces_its_threshold(text, objections):
    assert [
        rule.name for rule in RULES if rule.rejects(TextMetrics(text))
    ] == objections


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def make_rule(name, delay_seconds, min_words):
        return QualityRule(
            name,
            lambda metrics: time.sleep(delay_seconds) or metrics.n_words < min_words,
        )

    rules = [
        make_rule("idle", 0, 0),
        make_rule("dear", 0.1, 16),
        make_rule("weak", 0.002, 1),
        make_rule("sharp", 0.002, 12),
    ]
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(20)])
    cascade = plan_cascade(docs, rules)
    assert [(step.rule.name, step.rejected) for step in cascade.steps][::3] == [
        ("sharp", 0.6),
        ("idle", 0),
    ]
    rejection_counts_df = evaluate_quality(docs, cascade).groupBy("rejected_by").count()
    assert collect_sorted_tuples(rejection_counts_df) == [
        ("dear", 4),
        ("sharp", 12),
        (None, 4),
    ]


def test_cascade_short_circuits_on_first_rejection():
    rules = [
        QualityRule("first", lambda _: True),
        QualityRule("second", lambda _: 1 / 0),
    ]
    assert (
        RuleCascade(tuple(RuleProfile(rule, 1, 1) for rule in rules)).first_objection(
            TextMetrics("")
        )
        == "first"
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cascade = plan_cascade(odd_docs)
    expected = [
        row for row in collect_sorted_tuples(odd_docs) if row[0] in (None, 4, 5, 6)
    ]
    assert collect_sorted_tuples(drop_low_quality(odd_docs, cascade)) == expected
    assert (
        collect_sorted_tuples(
            drop_low_quality(odd_docs, RuleCascade(cascade.steps[::-1]))
        )
        == expected
    )
    assert collect_sorted_tuples(
        evaluate_quality(odd_docs, cascade).filter("kept").select("doc_id")
    ) == [row[:1] for row in expected]
    assert evaluate_quality(no_docs, plan_cascade(no_docs)).isEmpty()
