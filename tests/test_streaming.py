"""Tests for streaming recovery from a worst-case crash: after a batch's output is written but before it is committed."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import create_df, make_listing, collect_rows, session_options
from tierline.errors import DropLimitExceeded
from tierline.operators.requests import validate_requests
from tierline.sources.lake import restore_state
from tierline.sources.schemas import TABLE_SCHEMAS
from tierline.streaming import jobs
from tierline.streaming.arrivals import read_parquet_stream
from tierline.streaming.outputs import StreamOutputs


def run_with_simulated_crashes(spark, base_dir, table, job, *batches):
    """Run the job once per input batch, deleting the last checkpoint commit between runs to force a replay."""
    for batch_id, records in enumerate(batches):
        for commit_file in base_dir.glob(f"out/checkpoints/*/commits/*{batch_id - 1}*"):
            commit_file.unlink()
        create_df(spark, table, records).write.parquet(
            str(base_dir / "inbox" / str(batch_id))
        )
        outputs = StreamOutputs(spark, str(base_dir / "out"))
        job(
            read_parquet_stream(spark, str(base_dir / "inbox"), TABLE_SCHEMAS[table]),
            outputs,
        )
        outputs.wait()
    return outputs


def test_requests_are_routed_exactly_once(spark, tmp_path):
    def make_requests(*request_ids):
        return [
            {
                "request_id": n,
                "body": '{"year": 2015, "odometer": 1}' if n % 2 else "{}",
            }
            for n in request_ids
        ]

    first_batch = make_requests(1, 1, 2)
    second_batch = make_requests(1, 2, 3, 4)
    outputs = run_with_simulated_crashes(
        spark, tmp_path, "score_requests", jobs.gate_requests, first_batch, second_batch
    )
    assert sorted(
        row["request_id"]
        for row in collect_rows(outputs.read("requests").filter("accepted"))
    ) == [1, 3]
    rejected = collect_rows(outputs.read("requests").filter("NOT accepted"))
    assert sorted((row["request_id"], row["body"]) for row in rejected) == [
        (2, "{}"),
        (4, "{}"),
    ]


def test_duplicate_json_key_uses_last_value_and_leaves_session_option_unset(
    spark, tmp_path
):
    option = "spark.sql.variant.allowDuplicateKeys"
    requests = [{"request_id": 1, "body": '{"year": 1, "odometer": 5, "year": 2013}'}]
    with session_options(spark, {option: "false"}):
        spark.conf.unset(option)
        streamed_df = run_with_simulated_crashes(
            spark, tmp_path, "score_requests", jobs.gate_requests, requests
        ).read("requests")
        batch_df = validate_requests(spark.read.parquet(str(tmp_path / "inbox" / "0")))
        assert (
            streamed_df.first().year,
            batch_df.first().year,
            spark.conf.get(option, None),
        ) == (2013, 2013, None)


def test_facts_are_published_per_batch_and_count_duplicates_across_batches(
    spark, tmp_path
):
    first_batch = [make_listing(1), make_listing(2, price=1)]
    second_batch = [make_listing(3), make_listing(4, year=None)]
    outputs = run_with_simulated_crashes(
        spark, tmp_path, "listings", jobs.track_facts, first_batch, second_batch
    )
    facts_df = outputs.published(
        "facts", "struct<rows: int, year_null: int, duplicates_excluding_identity: int>"
    )
    assert [
        list(row["facts"].values())
        for row in collect_rows(facts_df.orderBy("batch_id"))
    ] == [[2, 0, 0], [4, 1, 1]]


def test_layer_appends_are_idempotent(spark, tmp_path):
    first_batch = [make_listing(1), make_listing(2, price=0)]
    second_batch = [make_listing(3, state="a/b"), make_listing(4, state="")]
    outputs = run_with_simulated_crashes(
        spark, tmp_path, "listings", jobs.extend_layers, first_batch, second_batch
    )
    silver_df = restore_state(outputs.read("silver"))
    assert sorted((row["id"], row["state"]) for row in collect_rows(silver_df)) == [
        ("1", "ca"),
        ("3", "a/b"),
    ]
    assert sorted(row["id"] for row in collect_rows(outputs.read("gold"))) == ["1", "3"]
    assert [
        (record["rows_in"], record["rows_out"]) for record in outputs.latest("lineage")
    ] == [(2, 2), (2, 2), (2, 1)]


def make_posted_listings(posting_date, first_id, years):
    return [
        make_listing(first_id + n, year=year, posting_date=posting_date)
        for n, year in enumerate(years)
    ]


QUARTER_DROPPED_LISTINGS = make_posted_listings(
    "2021-04-01T23:59:59-0700", 0, [2015, 2015, 2015, None]
)
HALF_DROPPED_LISTINGS = make_posted_listings(
    "2021-04-01", 10, [None]
) + make_posted_listings("1 April", 20, [2015])


def test_drop_guard_checks_each_batch_and_day_without_duplicating_rows(spark, tmp_path):
    outputs = run_with_simulated_crashes(
        spark,
        tmp_path,
        "listings",
        jobs.guard_layers,
        QUARTER_DROPPED_LISTINGS,
        HALF_DROPPED_LISTINGS,
    )
    lineage_df = outputs.published("lineage", "array<struct<verdict: string>>").orderBy(
        "batch_id"
    )
    assert [row.lineage[0].verdict for row in lineage_df.collect()] == [
        "ok",
        "violation",
    ]
    daily_df = (
        outputs.read("days")
        .filter("stage = 'drop_null_year_odometer'")
        .drop("stage", "whitelisted")
    )
    assert sorted(daily_df.collect()) == [
        ("2021-04-01", 5, 3, 40.0, "violation"),
        ("unknown", 1, 1, 0.0, "ok"),
    ]
    for layer in ("silver", "gold"):
        layer_df = spark.read.parquet(f"{outputs.folder}/{layer}")
        assert sorted(row.id for row in layer_df.collect()) == ["0", "1", "2", "20"]


def test_strict_drop_guard_writes_lineage_but_no_rows_for_failed_batch(spark, tmp_path):
    with pytest.raises(DropLimitExceeded, match="kept 1 of 2 rows"):
        strict_job = partial(jobs.guard_layers, strict=True)
        run_with_simulated_crashes(
            spark,
            tmp_path,
            "listings",
            strict_job,
            QUARTER_DROPPED_LISTINGS,
            HALF_DROPPED_LISTINGS,
        )
    assert (
        StreamOutputs(spark, str(tmp_path / "out")).latest("lineage")[0]["verdict"]
        == "violation"
    )
    assert [
        spark.read.parquet(str(tmp_path / "out" / layer)).count()
        for layer in ("silver", "gold")
    ] == [3, 3]


def test_query_failure_stops_all_queries_in_long_running_job(spark, tmp_path):
    create_df(spark, "listings", [make_listing(1)]).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), TABLE_SCHEMAS["listings"]
    )
    outputs = StreamOutputs(spark, str(tmp_path / "out"), interval="1 second")
    outputs.append("sound", stream_df)
    outputs.append("broken", stream_df.selectExpr("string(raise_error(id)) AS id"))
    with pytest.raises(StreamingQueryException):
        outputs.wait()
    assert not spark.streams.active
