"""Test helpers for building rows and comparing results regardless of row order."""

import csv
import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import numpy as np

from tierline.functions.tiers import TIERS
from tierline.sources.schemas import LISTING_COLUMNS, TABLE_SCHEMAS
from tierline.sources.tables import from_records

HEADER = ",".join(LISTING_COLUMNS)


def make_listing(number, **overrides):
    """Build a synthetic listing that passes all data quality checks, then apply ``overrides``."""
    defaults = {
        "id": str(number),
        "url": f"https://cars.example/{number}",
        "price": 15000.0,
        "year": 2015.0,
        "odometer": 78000.0,
        "manufacturer": "toyota",
        "condition": "good",
        "fuel": "gas",
        "transmission": "automatic",
        "title_status": "clean",
        "type": "sedan",
        "state": "ca",
    }
    return {**dict.fromkeys(LISTING_COLUMNS), **defaults, **overrides}


def csv_line(row):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[name] for name in LISTING_COLUMNS
    )
    return buffer.getvalue()


def make_export_lines(files):
    """Build ``export_lines`` records from a mapping of file names to their lines."""
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": 7 * index - 50, "file_name": name, "line": line}
        for index, (name, line) in enumerate(lines)
    ]


def create_df(spark, table, records):
    return from_records(spark, records, TABLE_SCHEMAS[table].simpleString())


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(statement, data_dir, tables=TABLE_SCHEMAS):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (dict, list)):
        return str(
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ]
        )
    if isinstance(value, datetime):
        return str(value.timestamp())
    return f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)


def is_close(actual, expected):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    sorted_rows = (
        sorted(rows, key=lambda row: (_sort_key(row), repr(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def confusion_counts(rows):
    """Return the flattened 4x4 confusion matrix of ``true_tier`` by ``predicted_tier``."""
    cells = [
        4 * TIERS.index(row["true_tier"]) + TIERS.index(row["predicted_tier"])
        for row in rows
    ]
    return np.bincount(cells, minlength=16).tolist()


def macro_f1(confusion):
    matrix = np.reshape(confusion, (4, 4))
    denominators = matrix.sum(0) + matrix.sum(1)
    return float(
        np.mean(2 * np.diag(matrix)[denominators > 0] / denominators[denominators > 0])
    )


@contextmanager
def session_options(spark, options):
    """Temporarily override Spark session options, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_explain_output(df, mode="simple"):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
