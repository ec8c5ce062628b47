"""All credentials in these tests are fake."""

import hashlib
import random
import re

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    load_document_rows,
    collect_sorted_tuples,
)
from tests.support import get_explain_output, collect_rows
from tierline.llm.queries import secret_findings
from tierline.llm.secret_ledger import (
    BASE_RULES,
    SecretLedger,
    SecretRule,
    redact_secrets,
)
from tierline.sources.tables import from_records

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_secret_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    def build_expected_row(doc_id, text):
        spans = find_secret_spans(text)
        serialized = ",".join(":".join(map(str, span.values())) for span in spans)
        counts = [sum(span["kind"] == kind for span in spans) for kind in PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    findings_df = secret_findings(spark, small_dir)
    assert collect_sorted_tuples(findings_df) == sort_rows(
        build_expected_row(*doc) for doc in load_document_rows(small_dir)
    )
    assert not re.search("Python|Pandas|Arrow", get_explain_output(findings_df))


def test_scan_matches_brute_force_on_fuzzed_and_edge_case_documents(spark, no_docs):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        *':=" \U0001f697é',
        "abc",
        "AKIA",
        ACCESS_KEY[4:],
        HEX[:23],
    ]
    rng = random.Random(6)
    docs = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(400)
    ]
    docs += [
        *EDGE_CASE_DOCUMENTS,
        (8, "token:token:abcdefg"),
        (8, f"{LONG_TEXT} {HEX}"),
        *[(None, f"{HEX} " * 3000)] * 2,
    ]
    findings_df = SecretLedger.fresh(spark, BASE_RULES).scan(
        documents(spark, docs, clashing=True)
    )
    assert collect_sorted_tuples(findings_df.drop("blob")) == sort_rows(
        (doc_id, find_secret_spans(text)) for doc_id, text in docs
    )
    assert SecretLedger.fresh(spark).scan(no_docs).isEmpty()


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rules, *history):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        before = collect_sorted_tuples(
            ledger.entries().selectExpr("blob", "explode(rule_versions)")
        )
        records = (
            dict(zip(("path", "revision", "text"), version)) for version in history
        )
        versions_df = from_records(
            spark, records, "path string, revision int, text string"
        )
        findings_df = ledger.scan(versions_df, ["path", "revision"])
        after = collect_sorted_tuples(
            ledger.entries().selectExpr("blob", "explode(rule_versions)")
        )
        assert len(set(after)) == len(after)
        return len(after) - len(before), collect_sorted_tuples(
            findings_df.select("path", "revision", "secrets.kind")
        )

    history = [("a", 1, HEX), ("a", 2, "removed again"), ("copy of a", 1, HEX)]
    expected = [("a", 1, ["hex"]), ("a", 2, []), ("copy of a", 1, ["hex"])]
    assert scan(BASE_RULES, *history) == (6, expected)
    assert scan(BASE_RULES, *history) == (0, expected)
    new_versions = [("moved", 3, HEX), ("new", 3, ACCESS_KEY)]
    assert scan(BASE_RULES, *new_versions) == (
        3,
        [("moved", 3, ["hex"]), ("new", 3, ["access"])],
    )
    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{40,}")]
    assert scan(stricter_rules, *history) == (
        2,
        [(path, revision, []) for path, revision, _ in history],
    )


def test_redaction_masks_all_secret_kinds_and_preserves_other_data(spark):
    redactions = {
        f'\U0001f697 token = "{HEX}" é {ACCESS_KEY}': '\U0001f697 #" é #',
        f"{HEX}{ACCESS_KEY} end": "# end",
        "a -----BEGIN RSA PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY----- b": "a # b",
        f"ghp_{'madeup' * 6}, eyJmadeup00.eyJmadeup00.madeup000 db://user:madeup@host": "#, # db#host",
    }
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, *[(None, text) for text in redactions] * 2],
        clashing=True,
    )
    redacted_df = redact_secrets(
        docs_df, SecretLedger.fresh(spark), "#", length_column="n_chars"
    )
    expected = [
        (
            row | {"text": text, "n_chars": len(text)}
            if (text := redactions.get(row["text"]))
            else row
        )
        for row in collect_rows(docs_df)
    ]
    assert redacted_df.dtypes == docs_df.dtypes and sort_rows(
        collect_rows(redacted_df)
    ) == sort_rows(expected)
