"""Synthetic text, edge-case documents and helpers for the corpus tests."""

import random

import pyarrow.parquet as pq

from tierline.sources.tables import from_records

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "bé", "or", "ni", "vas", "pe", "dru")
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "kept",
    "score",
    "ids",
    "blob",
    "digest",
    "locator",
    "fingerprint",
    "count",
    "draw",
    "toxic",
    "weight",
    "secrets",
    "start",
    "to",
    "learn",
    "col",
    "_metadata",
    "column_0",
    "a.b",
)


def generate_text(n_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(60_000, "long")
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, generate_text(80, "repeated row")),
    (4, generate_text(80, "repeated row")),
    (5, generate_text(70, "one id")),
    (5, generate_text(70, "two texts")),
    (None, generate_text(60, "no id")),
    (-(2**62), "ÀB\xa0c\x1cd\x85   Straße İ 漢字 \U0001f697\x00 é"),
    (2**63 - 1, "Word"),
    (6, LONG_TEXT),
    (7, "x" * 5000),
]


def documents(spark, rows, clashing=False):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples; the other document columns are null."""
    records = [
        dict(zip(("doc_id", "text", "lang"), row))
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "other")
        for row in rows
    ]
    extra_schema = "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES if clashing
    )
    return from_records(spark, records, DOCUMENT_SCHEMA + extra_schema)


def load_document_rows(data_dir, *extra_columns):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return list(zip(*table.to_pydict().values()))


def collect_sorted_tuples(df):
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows):
    return sorted(rows, key=repr)
