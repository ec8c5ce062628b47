from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException

from tests.support import get_explain_output, session_options
from tierline.errors import SettingsError
from tierline.session import map_concurrently
from tierline.sources import storage


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    storage.get_checkpoint_dir(spark)
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_options(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    original_df = storage.write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="already exists"):
        storage.write_table(spark.range(5), str(tmp_path / "table"))
    assert original_df.count() == 3


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    path = tmp_path / "manifest.json"
    document = {"states": ["é", "tx"] * 200}
    assert storage.read_json(spark, str(path)) is None
    storage.write_json(spark, str(path), document)
    assert storage.read_json(spark, str(path)) == document
    for length in (1024, 100, 0):
        path.write_bytes(path.read_bytes()[:length])
        assert storage.read_json(spark, str(path)) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [5, 0, 2]) == [
        5,
        0,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_failed_write_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    storage.write_json(spark, path, {"build": "good"})
    with pytest.raises(UnicodeEncodeError):
        storage.write_text(
            spark, path, "half a surrogate pair cannot be written: \ud800"
        )
    assert storage.read_json(spark, path) == {"build": "good"}


def test_release_deletes_only_scratch_tables_from_current_run(spark, tmp_path):
    scratch_df = storage.materialize(spark.range(3))
    permanent_df = storage.write_table(spark.range(3), str(tmp_path / "kept"))
    scratch_files = scratch_df.inputFiles()
    storage.release_scratch_tables(
        scratch_df, permanent_df, spark.read.parquet(str(tmp_path / "kept"))
    )
    assert permanent_df.count() == 3 and not any(
        storage.exists(spark, path) for path in scratch_files
    )


def test_shuffle_cleanup_is_throttled(monkeypatch):
    session, gc_counts = MagicMock(), []
    monkeypatch.setattr(
        storage, "time", MagicMock(monotonic=iter([100, 119, 120, 121, 140]).__next__)
    )
    for _ in range(5):
        storage.clean_up_shuffle_files(session)
        gc_counts.append(session._jvm.java.lang.System.gc.call_count)
    assert gc_counts == [0, 0, 1, 1, 2]


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    counts_df = (
        storage.materialize_bucketed(
            spark.range(9).selectExpr("id % 3 AS key"), "key", 4
        )
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_explain_output(counts_df) and sorted(
        counts_df.collect()
    ) == [(0, 3), (1, 3), (2, 3)]
    assert not spark.catalog.listTables()
