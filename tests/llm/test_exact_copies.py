import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import get_explain_output
from tierline.llm import exact_copies
from tierline.llm.exact_copies import (
    DeduplicationStream,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tierline.llm.queries import exact_copy_groups
from tierline.llm.queries_sql import EXACT_COPY_GROUPS


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    groups_df = exact_copy_groups(spark, small_dir)
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        assert collect_sorted_tuples(groups_df) == sort_rows(
            connection.sql(EXACT_COPY_GROUPS).fetchall()
        )
    assert not re.search("Python|Pandas|Arrow", get_explain_output(groups_df))


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch
):
    """Use text length as the digest to force collisions, and replay the first batch as if it crashed before commit."""
    monkeypatch.setattr(exact_copies, "HITS_PER_PART", 2)

    def ingest_batch(name, rows):
        documents(spark, rows).coalesce(2).write.parquet(
            str(tmp_path / "in box" / name)
        )
        for commit_file in tmp_path.glob("state/checkpoints/state/commits/*0*"):
            commit_file.unlink()
        stream = DeduplicationStream(
            spark,
            f"{tmp_path}/in box",
            f"{tmp_path}/state",
            lambda text: F.hex(F.length(text)),
        )
        return collect_sorted_tuples(
            stream.catch_up()
            .groups()
            .select("doc_id", "first_id", "keep_id", "group_size", "kept")
        )

    assert ingest_batch(
        "first", [(5, "a b"), (6, "a\t\r\n b"), (7, "x y"), (8, " a b")]
    ) == [
        (5, 5, 5, 2, True),
        (6, 5, 5, 2, False),
        (7, 5, 7, 1, True),
        (8, 8, 8, 1, True),
    ]
    assert ingest_batch(
        "second", [(1, "a\nb"), (2, "A b"), (3, "a\xa0b"), (9, "x  y")]
    ) == [
        (1, 5, 1, 3, True),
        (2, 5, 2, 1, True),
        (3, 5, 3, 1, True),
        (5, 5, 1, 3, False),
        (6, 5, 1, 3, False),
        (7, 5, 7, 2, True),
        (8, 8, 8, 1, True),
        (9, 5, 7, 2, False),
    ]
    assert list(
        tmp_path.glob("state/checkpoints/state/state/0/*/*.zip")
    ), "RocksDB keeps its snapshots as archives"


def test_files_without_digest_matches_are_not_reread(spark, tmp_path):
    def write_input_file(name, doc_id, text):
        pq.write_table(
            pa.table({"doc_id": [doc_id], "text": [text]}), tmp_path / "inbox" / name
        )

    (tmp_path / "inbox").mkdir()
    stream = DeduplicationStream(spark, f"{tmp_path}/inbox", f"{tmp_path}/state")
    write_input_file("hit.parquet", 1, "copied")
    write_input_file("missed.parquet", 2, "alone")
    stream.catch_up()
    # Deliberately corrupt the file so that any job that reads it fails.
    (tmp_path / "inbox" / "missed.parquet").write_bytes(b"no longer a table")
    write_input_file("later.parquet", 3, "copied")
    assert collect_sorted_tuples(
        stream.catch_up().groups().select("doc_id", "keep_id")
    ) == [(1, 1), (2, 2), (3, 1)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    dropped_rows = Counter(collect_sorted_tuples(odd_docs)) - Counter(
        collect_sorted_tuples(deduplicated_df)
    )
    assert (
        sorted(row[0] for row in dropped_rows.elements()) == [2, 4]
        and deduplicated_df.count() == len(EDGE_CASE_DOCUMENTS) - 2
    )
    assert find_exact_duplicates(no_docs).isEmpty()
