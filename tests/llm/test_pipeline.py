from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_rows
from tierline.llm import corpus
from tierline.llm.queries import load_word_tokenizer

# The low-quality text and the password are synthetic test data.
INJECTED_DOCUMENTS = [
    (10, generate_text(3000, "original")),
    (11, generate_text(3000, "original").replace(" ", "\n ", 9)),
    (12, generate_text(3000, "original") + " more"),
    (13, generate_text(100, "junk").replace(" ", "### ")),
    (14, generate_text(100, "leak") + " password=madeup123 end"),
]


def test_chained_stages_preserve_schema_and_retain_expected_documents(spark, tmp_path):
    docs = input_docs = documents(
        spark, EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS, clashing=True
    )
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_per_stage.append(
            sorted(
                doc_id or 0
                for (doc_id,) in collect_sorted_tuples(docs.select("doc_id"))
            )
        )
    assert doc_ids_per_stage == [
        [0, 4, 4, 5, 5, 6, 10, 11, 12, 14],
        [0, 4, 5, 5, 6, 10, 12, 14],
        [0, 4, 5, 5, 6, 10, 14],
        [0, 4, 5, 5, 6, 10, 14],
    ]
    assert (
        corpus_pipeline.packing(spark, docs, str(tmp_path)).filter("start = 0").count()
        == 7
    )


@pytest.mark.parametrize(
    "broadcast_rows", [corpus.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_pipeline_packs_cleaned_texts(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    documents(spark, INJECTED_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    tokens_by_doc_id = defaultdict(list)
    sequences_df = spark.read.parquet(str(tmp_path / "out" / "sequences"))
    tokens_by_sequence_id = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(sequences_df)
    }
    for row in collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "pieces")).orderBy("start")
    ):
        tokens_by_doc_id[row["doc_id"]] += tokens_by_sequence_id[row["sequence_id"]][
            row["offset"] :
        ][: row["length"]].tolist()
    expected_texts = pa.array(
        [INJECTED_DOCUMENTS[0][1], generate_text(100, "leak") + " [REDACTED] end"]
    )
    assert tokens_by_doc_id == {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(
            (10, 14), load_word_tokenizer(spark).encoder()(expected_texts).to_pylist()
        )
    }


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
