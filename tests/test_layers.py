from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    csv_line,
    get_explain_output,
    create_df,
    make_listing,
    make_export_lines,
    collect_rows,
)
from tierline.queries.inputs import create_lake
from tierline.sources.tables import Source


def make_source(spark, **files):
    lines = make_export_lines(
        {name: [HEADER, *map(csv_line, rows)] for name, rows in files.items()}
    )
    return Source.of_rows(create_df(spark, "export_lines", lines))


def get_file_mtimes(layer):
    return {path: path.stat().st_mtime_ns for path in Path(layer.folder).rglob("*")}


def test_state_filter_prunes_partitions_despite_irregular_state_values(spark, odd_dir):
    texas_df = (
        create_lake(spark, odd_dir, with_gold=False)
        .silver.read()
        .filter("state = 'tx'")
    )
    assert any(
        "= tx)" in line
        for line in get_explain_output(texas_df, "formatted").splitlines()
        if "PartitionFilters" in line
    )
    assert {row["state"] for row in collect_rows(texas_df)} == {"tx"}


def test_content_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        return Source.of_rows(create_df(spark, "listings", rows)).fingerprint

    first = make_listing(1, drive="x")
    second = make_listing(2)
    assert compute_fingerprint(first, second) == compute_fingerprint(second, first)
    assert compute_fingerprint(first, second) != compute_fingerprint(
        make_listing(1, size="x"), second
    )
