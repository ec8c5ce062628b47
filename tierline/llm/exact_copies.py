"""Exact deduplication as a resumable stream, using only built-in Spark functions.

The RocksDB state store holds one entry per digest and has no watermark, so entries never expire. Each entry has the
id of the first document with that digest, which is the permanent group id, and the file and row of its text. Later
documents with the same digest are compared with that text byte for byte. No text is stored in the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.balancing import join_lookup, repartition_if_small
from tierline.functions.sql import columns
from tierline.llm.corpus import BROADCAST_ROWS, join_texts, materialise, sanitised_text
from tierline.session import default_options
from tierline.sources import storage
from tierline.streaming.arrivals import MAX_BYTES_PER_BATCH, read_parquet_stream
from tierline.streaming.outputs import StreamOutputs

# A digest's matches are salted into comparison groups of about this size, each with its own copy of the first text.
HITS_PER_PART = 500
# Files are pruned by the hash bucket of their path, so the filter's IN list never exceeds this length.
FILE_SLOTS = 2**16

_SOURCE_SCHEMA = StructType().add("doc_id", "long").add("text", "string")
_LOCATOR_DDL = "struct<file: string, row: bigint>"
_VERDICTS_DDL = f"doc_id bigint, locator {_LOCATOR_DDL}, digest string, first_id bigint, first {_LOCATOR_DDL}, differing string"
# The stream stops after processing all available data, so its state stores need not stay loaded.
_UNLOAD_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to one space. The pattern skips single spaces for speed."""
    return F.regexp_replace(
        sanitised_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias("locator")


class DeduplicationStream:
    """Deduplicates the Parquet files (``doc_id``, ``text``) at ``source``, storing state and results in ``folder``.

    Source files must not be moved or modified, since the state references their rows. ``digest`` may be any function
    from text to a string: a weak hash causes extra comparisons, but never merges different texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = MAX_BYTES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder
        self._digest = digest
        self._batch_bytes = batch_bytes
        self._outputs = StreamOutputs(spark, folder)
        storage.make_dir(spark, f"{folder}/verdicts")

    def catch_up(self) -> DeduplicationStream:
        """Process the files added since the last call, whether this application or an earlier one made that call."""
        outputs = self._outputs
        source_df = read_parquet_stream(
            self.spark, self.source, _SOURCE_SCHEMA, self._batch_bytes
        )
        digests_df = source_df.select(
            "doc_id", _row_locator(), self._digest(normalised_text()).alias("digest")
        )
        outputs.append("digests", digests_df)
        outputs.wait()

        incoming_df = self.spark.readStream.schema(digests_df.schema).parquet(
            f"{self.folder}/digests"
        )
        by_digest = incoming_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            "digest"
        )
        agg_df = by_digest.agg(
            F.expr("min(struct(batch_time, doc_id, locator)) AS origin"),
            F.expr("count(*) AS seen"),
        )
        state_df = agg_df.selectExpr(
            "digest", "origin.doc_id AS first_id", "origin.locator AS first", "seen"
        )
        with default_options(self.spark, _UNLOAD_STATE_STORE_CONF):
            outputs.for_each_batch(
                "state",
                incoming_df.unionByName(state_df, True),
                self._record_verdicts,
                "update",
            )
        outputs.wait()
        return self

    def _record_verdicts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each incoming row with its digest's state entry, and with its text if the match is a hash collision."""
        materialised_df = materialise(batch_df)
        # Re-read in the main session, since the streaming session plans without adaptive query execution.
        rows_df = self.spark.read.schema(materialised_df.schema).parquet(
            *materialised_df.inputFiles()
        )
        matched_state_df = materialise(
            rows_df.filter("seen > 1").select("digest", "first_id", "first", "seen")
        )
        incoming_df = rows_df.filter("seen IS NULL").select(
            "doc_id", "locator", "digest"
        )
        joined_df = join_lookup(
            incoming_df, matched_state_df, ["digest"], "left", BROADCAST_ROWS
        )
        collisions_df = self._compare_bytes(joined_df.filter("locator != first"))
        results_df = joined_df.join(collisions_df, "locator", "left").selectExpr(
            *("doc_id", "locator", "digest", "differing"),
            "if(first IS NULL, doc_id, first_id) AS first_id",
            "coalesce(first, locator) AS first",
        )
        self._outputs.write_batch("verdicts", batch_id, results_df)
        storage.release_scratch_tables(materialised_df, matched_state_df, collisions_df)

    def _compare_bytes(self, matches_df: DataFrame) -> DataFrame:
        """Return the ``locator`` and ``differing`` text of each match that differs from its digest's first text."""
        salted_df = matches_df.selectExpr(
            "*", f"pmod(xxhash64(locator), ceil(seen / {HITS_PER_PART})) AS part"
        )
        first_df = salted_df.selectExpr(
            "first AS locator", "digest", "part", "true AS is_first"
        ).distinct()
        locators = materialise(
            salted_df.selectExpr(
                "locator", "digest", "part", "false AS is_first"
            ).union(first_df)
        )
        text_df = join_texts(
            self._read_files_of(locators), locators, ["locator"]
        ).withColumn("text", normalised_text())
        first_text = "first(text) OVER (PARTITION BY digest, part ORDER BY is_first DESC ROWS UNBOUNDED PRECEDING)"
        compared_df = text_df.selectExpr(
            "locator", "text AS differing", f"text = {first_text} AS same"
        )
        collisions_df = materialise(compared_df.filter("NOT same").drop("same"))
        storage.release_scratch_tables(locators)
        return collisions_df

    def _read_files_of(self, locators: DataFrame) -> DataFrame:
        """Read ``locator`` and ``text`` from the files in ``locators`` and any others in the same hash buckets."""
        bucket_expr = f"pmod(xxhash64({{}}), {FILE_SLOTS})".format
        buckets = [
            str(bucket)
            for (bucket,) in locators.selectExpr(bucket_expr("locator.file"))
            .distinct()
            .collect()
        ]
        file_filter = (
            f"{bucket_expr('_metadata.file_path')} IN ({', '.join(buckets)})"
            if buckets
            else "false"
        )
        source = self.spark.read.schema(_SOURCE_SCHEMA).parquet(
            self.source, recursiveFileLookup=True
        )
        return source.filter(file_filter).select(_row_locator(), "text")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``locator``, ``digest``, ``first_id``, ``keep_id``, ``group_size`` and ``kept`` per row.

        Covers all rows processed so far. ``first_id`` never changes. ``keep_id`` is the group's smallest id regardless
        of arrival order; only its first row in file order is ``kept``. Null and empty texts form one group.
        """
        results = self.spark.read.schema(_VERDICTS_DDL).parquet(
            f"{self.folder}/verdicts", recursiveFileLookup=True
        )
        members = results.selectExpr(
            "*", "concat_ws(' ', first.file, first.row, differing) AS copy_of"
        )
        group_stats = members.groupBy("copy_of").agg(
            *columns(keeper="min(struct(doc_id, locator))", n="count(*)")
        )
        # The join key includes the full text only after a hash collision, and such keys are too large to broadcast.
        max_rows = (
            BROADCAST_ROWS if results.filter("differing IS NOT NULL").isEmpty() else -1
        )
        return join_lookup(
            members,
            materialise(group_stats.filter("n > 1")),
            ["copy_of"],
            "left",
            max_rows,
        ).selectExpr(
            "doc_id",
            "locator",
            "digest",
            "first_id",
            "if(n IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(n, 1) AS group_size",
            "n IS NULL OR locator = keeper.locator AS kept",
        )


def _run_dedup_stream(
    docs: DataFrame, *extra_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Stage ``docs`` and run a new stream over them. Return its groups and the staged rows with their ``locator``."""
    spark = docs.sparkSession
    folder = storage.create_temp_dir(spark, "copies")
    df = repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
        )
    )
    staged_df = storage.write_table(df, f"{folder}/inbox")
    return DeduplicationStream(
        spark, f"{folder}/inbox", folder
    ).catch_up().groups(), staged_df.select("*", _row_locator())


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``DeduplicationStream.groups`` for rows not yet in files. Texts are compared by ``normalised_text``."""
    return _run_dedup_stream(docs)[0]


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one unchanged row with the smallest id per group, even if that id is repeated."""
    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name != "text"
    }
    aliased_cols = [aliases.get(name, name) for name in docs.columns]
    aliased_df = docs.toDF(*aliased_cols).withColumn("doc_id", F.col(aliases["doc_id"]))
    groups_df, staged_df = _run_dedup_stream(aliased_df, *map(F.col, aliases.values()))
    deduped_df = join_texts(
        staged_df,
        materialise(groups_df.filter("NOT kept").select("locator")),
        ["locator"],
        "anti",
    )
    return deduped_df.select(*aliased_cols).toDF(*docs.columns)
