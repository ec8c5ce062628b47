"""Check the physical plan properties that jobs need in order to scale to 1000x the data."""

import re

import pytest

from tests.support import get_explain_output, session_options
from tierline.queries import evaluation, exploration, listings, runs
from tierline.queries.inputs import gold_of

# HotSpot does not JIT-compile methods larger than this.
JIT_LIMIT_BYTES = 8000


def test_quality_filters_are_pushed_down_and_unused_columns_are_pruned(spark, tiny_dir):
    plan = get_explain_output(
        exploration.tier_distribution(spark, tiny_dir), "formatted"
    )
    assert (
        "LessThanOrEqual(price,200000.0)" in plan
        and "GreaterThanOrEqual(year,1900.0)" in plan
    )
    assert (
        "ReadSchema: struct<price:double,year:double,odometer:double,state:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [gold_of, evaluation.ordinal_decode, runs.report_leaderboards]
)
def test_row_wise_queries_on_large_tables_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, query, monkeypatch
):
    monkeypatch.setattr("tierline.balancing._SPLIT_BYTES", 0)
    assert not re.search("Exchange|Python", get_explain_output(query(spark, tiny_dir)))


def test_feature_projection_codegen_stays_below_jit_limit(spark, tiny_dir):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_explain_output(gold_of(spark, tiny_dir), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_duplicate_detection_does_not_shuffle_description(spark, tiny_dir):
    plan = get_explain_output(
        listings.duplicate_listing_groups(spark, tiny_dir), "formatted"
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert "description" not in shuffle_input


def test_memorisation_check_join_does_not_shuffle_signature(spark, tiny_dir):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_explain_output(
            evaluation.memorisation_check(spark, tiny_dir), "formatted"
        )
    join_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(id", plan
    )
    assert len(join_inputs) == 2 and "signature" not in "".join(join_inputs)
