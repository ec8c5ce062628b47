from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_explain_output,
    collect_rows,
    session_options,
)
from tierline.balancing import (
    estimate_salt_buckets,
    join_lookup,
    join_salted,
    repartition_if_small,
)

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def many_cores(monkeypatch):
    monkeypatch.setattr("tierline.balancing._cores", lambda _: 32)


@pytest.fixture(scope="module")
def many(spark):
    """Return a skewed DataFrame of 9000 rows, a third of which share one hot key."""
    return spark.range(9000).selectExpr(
        'CASE WHEN id % 3 = 0 THEN "it\'s hot" WHEN id > 1 THEN string(id) END AS key'
    )


@pytest.fixture(scope="module")
def one(spark):
    return spark.range(0, 9000, 2).selectExpr(
        'if(id = 0, "it\'s hot", string(id)) AS key', "id AS partner"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(many, one, how):
    assert_same_rows(
        collect_rows(join_salted(many, one, ["key"], how)),
        collect_rows(many.join(one, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many, one):
    with session_options(spark, LARGE_TABLE_CONF):
        partition_counts_df = (
            join_salted(many, one, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(row["count"] for row in collect_rows(partition_counts_df)) < 1000


def test_uniform_keys_are_not_salted(one):
    assert estimate_salt_buckets(one, "key") is None
    assert estimate_salt_buckets(one.filter("false"), "key") is None


@pytest.mark.parametrize(("max_rows", "broadcast"), [(4500, True), (4499, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, many, one, max_rows, broadcast
):
    with session_options(spark, LARGE_TABLE_CONF):
        plan = get_explain_output(join_lookup(many, one, ["key"], max_rows=max_rows))
    assert ("Broadcast" in plan, "shard" in plan) == (broadcast, not broadcast)


def test_repartitions_only_small_tables(spark):
    assert "Exchange" in get_explain_output(repartition_if_small(spark.range(1000)))
    assert "Exchange" not in get_explain_output(
        repartition_if_small(spark.range(10**9))
    )


def test_write_splits_only_large_state_partitions_into_multiple_files(spark, lake):
    df = spark.range(3000).selectExpr(
        "string(id) AS id", "if(id < 50, 'vt', 'ca') AS state"
    )
    with session_options(spark, LARGE_TABLE_CONF):
        output_dir = Path(lake.silver.data_path(lake.silver.write(df, "snappy")))
    file_counts = {
        state: len(list(output_dir.glob(f"state={state}/*.parquet")))
        for state in ("ca", "vt")
    }
    assert file_counts["ca"] > 10 and file_counts["vt"] == 1
