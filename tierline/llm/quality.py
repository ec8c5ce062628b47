"""Filter texts with a short-circuit cascade of quality rules, ordered by rejection rate per unit of time.

Rules are profiled on a sample. Their order determines how early a text is rejected and which rule is reported, but
never whether the text is kept, since it must pass every rule.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import repartition_if_small
from tierline.llm.batches import make_text_udf
from tierline.llm.corpus import select_texts, sanitised_text

_SYMBOLS = b"#*$%&|<>"


class TextMetrics:
    """Lazily computed metrics for one text. Words are delimited by ASCII whitespace."""

    def __init__(self, text: str) -> None:
        self.n_chars = len(text)
        self._data = text.encode()

    def _count(self, characters: bytes) -> int:
        return len(self._data) - len(self._data.translate(None, characters))

    @cached_property
    def _words(self) -> list[bytes]:
        return self._data.split()

    @property
    def n_words(self) -> int:
        return len(self._words)

    @cached_property
    def word_chars(self) -> int:
        return self.n_chars - self._count(string.whitespace.encode())

    @cached_property
    def n_symbols(self) -> int:
        return self._count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count(string.ascii_uppercase.encode())

    @cached_property
    def n_digits_and_marks(self) -> int:
        return self._count((string.digits + string.punctuation).encode())

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._data.split(b"\n") if line.strip()]

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated word trigram, including its first occurrence."""
        trigrams = list(zip(self._words, self._words[1:], self._words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    QualityRule("too_few_words", lambda text: text.n_words < 50),
    QualityRule(
        "repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words
    ),
    QualityRule("repeated_lines", lambda text: 2 * text.n_dup_lines > text.n_lines),
    QualityRule("too_many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    QualityRule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    QualityRule("mostly_capitals", lambda text: 2 * text.n_capitals > text.word_chars),
    QualityRule(
        "few_letters", lambda text: 2 * text.n_digits_and_marks > text.word_chars
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean standalone runtime per text (``seconds``) and its rejection rate (``rejected``)."""

    rule: QualityRule
    seconds: float
    rejected: float

    @property
    def rejection_per_second(self) -> float:
        return self.rejected / max(self.seconds, 1e-9)


@dataclass(frozen=True)
class RuleCascade:
    steps: tuple[RuleProfile, ...]

    def first_objection(self, text: TextMetrics) -> str | None:
        """Return the name of the first rule that rejects the text, or None if all pass. Later rules are skipped."""
        return next(
            (step.rule.name for step in self.steps if step.rule.rejects(text)), None
        )


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> RuleCascade:
    """Profile each rule on about ``sample_rows`` texts on the executors, and order rules by rejections per second.

    Ties go to the faster rule. If the input is empty, the original order is preserved.
    """

    def profile_rules(text: str) -> list[dict]:
        results = []
        for rule in rules:
            metrics = TextMetrics(text)
            start_time = time.perf_counter()
            results.append(
                {
                    "rejected": float(rule.rejects(metrics)),
                    "seconds": time.perf_counter() - start_time,
                }
            )
        return results

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    results_col = make_text_udf(
        lambda: profile_rules, "array<struct<rejected: double, seconds: double>>"
    )(sanitised_text())
    rule_stats = (
        sample.select(F.posexplode(results_col))
        .groupBy("pos")
        .agg(F.avg("col.seconds"), F.avg("col.rejected"))
    )
    means = {i: values for i, *values in rule_stats.collect()}
    profiles = [
        RuleProfile(rule, *means.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    ]
    return RuleCascade(
        tuple(
            sorted(
                profiles, key=lambda step: (-step.rejection_per_second, step.seconds)
            )
        )
    )


def evaluate_quality(
    docs: DataFrame, cascade: RuleCascade, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``TextMetrics`` listed in ``metric_names``, ``rejected_by`` and ``kept`` for each row.

    Requested metrics are computed for every text, and others only when an evaluated rule needs them. A null or empty
    text has no words, so the default rules reject it. A text exactly at a threshold passes.
    """

    def evaluate_text(text: str) -> dict:
        metrics = TextMetrics(text)
        return {name: getattr(metrics, name) for name in metric_names} | {
            "rejected_by": cascade.first_objection(metrics)
        }

    ddl = ", ".join(
        [*(f"{name} bigint" for name in metric_names), "rejected_by string"]
    )
    evaluated = select_texts(docs).select(
        "doc_id", make_text_udf(lambda: evaluate_text, ddl)("text").alias("verdict")
    )
    return evaluated.selectExpr(
        "doc_id", "verdict.*", "verdict.rejected_by IS NULL AS kept"
    )


def drop_low_quality(docs: DataFrame, cascade: RuleCascade) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` would mark as kept, unchanged."""
    passes_rules = make_text_udf(
        lambda: lambda text: cascade.first_objection(TextMetrics(text)) is None,
        "boolean",
    )
    return repartition_if_small(docs).filter(passes_rules(sanitised_text()))
