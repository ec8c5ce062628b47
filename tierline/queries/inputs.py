"""Shared input loaders for the queries."""

from pyspark.sql import DataFrame, SparkSession

from tierline.models.examples import Examples
from tierline.operators.cleaning import clean_listings
from tierline.operators.features import build_gold_rows, with_tier_code
from tierline.operators.sampling import StratifiedSplit, split_rows
from tierline.plans.layers import DataRun
from tierline.sources.lake import Lake
from tierline.sources.storage import materialize
from tierline.sources.tables import Source, read_table, table_path


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "listings"))


def gold_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_rows(load_silver(spark, data_dir))


def load_materialized_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the gold rows for studies that read them repeatedly."""
    return materialize(gold_of(spark, data_dir))


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tier_code(gold_of(spark, data_dir))


def load_split(spark: SparkSession, data_dir: str) -> StratifiedSplit:
    return split_rows(load_labelled(spark, data_dir))


def load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.of_gold(gold_of(spark, data_dir))


def load_export_source(spark: SparkSession, data_dir: str) -> Source:
    return Source.of_table(spark, table_path(data_dir, "export_lines"), "export_lines")


def create_lake(spark: SparkSession, data_dir: str, with_gold: bool = True) -> Lake:
    """Create a lake with the listings table as its bronze layer, then build silver and optionally gold."""
    lake = Lake.fresh(spark)
    with DataRun(lake) as run:
        run.attach_listings(table_path(data_dir, "listings"))
        run.build_silver()
        if with_gold:
            run.build_gold()
    return lake
