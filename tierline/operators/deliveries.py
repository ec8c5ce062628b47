"""Validation and diagnostics for delivered files, based on one narrow record per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tierline.balancing import join_lookup, repartition_if_small
from tierline.functions.sql import (
    alias_exprs,
    columns,
    inline,
    literal,
    percent,
    struct,
    between,
)
from tierline.functions.text import content_digest
from tierline.operators.csv_lines import N_QUOTES, parse_files, parse_lines, typed_rows
from tierline.operators.ordering import with_running_totals
from tierline.operators.rules import N_EXAMPLES, RAW_CONTRACT, find_violations
from tierline.settings import DEFAULTS, IngestSettings, QualitySettings
from tierline.sources.schemas import NUMERIC_COLUMNS
from tierline.sources.storage import materialize

_IS_TYPED = "status = 'typed'"
_LINE_BYTES = "octet_length(line) + 1L"


def is_valid_header(ingest: IngestSettings) -> str:
    """Build a predicate that checks ``line`` lists exactly the expected columns in order, by name or alias."""
    accepted_names = (
        [
            name,
            *(
                alias
                for alias, column in ingest.header_aliases.items()
                if column == name
            ),
        ]
        for name in ingest.header.split(",")
    )
    pattern = ",".join(
        f"(?:{'|'.join(map(re.escape, names))})" for names in accepted_names
    )
    return "line RLIKE " + literal(rf"\A{pattern}\z")


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Parse once and materialize the columns needed for validation.

    Raw text is kept only for headers and malformed lines.
    """
    return materialize(
        parse_files(lines).selectExpr(
            *(
                "line_id",
                "file_name",
                "is_header",
                "status",
                "id",
                *NUMERIC_COLUMNS,
                "county",
            ),
            f"{_LINE_BYTES} AS n_bytes",
            "if(is_header OR status = 'malformed', line, NULL) AS line",
        )
    )


def validate_files(
    inspected: DataFrame, ingest: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Return one row per file with its validation metrics, ``csv_bytes`` and an ``accepted`` flag."""
    file_stats = inspected.groupBy("file_name").agg(
        *columns(
            header_ok=f"bool_or(is_header AND {is_valid_header(ingest)})",
            typed_rows=f"count_if({_IS_TYPED})",
            malformed_lines="count_if(status = 'malformed')",
            invalid_rows=f"count_if({_IS_TYPED} AND ({RAW_CONTRACT.any_broken}))",
            duplicate_ids="count(id) - count(DISTINCT id)",
            county_null_pct=percent(
                f"count_if({_IS_TYPED} AND county IS NULL)", f"count_if({_IS_TYPED})"
            ),
            csv_bytes="sum(n_bytes)",
        )
    )
    return file_stats.selectExpr(
        "*",
        "header_ok AND typed_rows > 0 AND malformed_lines + invalid_rows + duplicate_ids = 0"
        f" AND county_null_pct >= {literal(ingest.min_county_null_pct)} AS accepted",
    )


def get_accepted_rows(
    lines: DataFrame,
    validation_results: DataFrame,
    ingest: IngestSettings = DEFAULTS.ingest,
) -> DataFrame:
    """Return the typed rows of accepted files. Reparsing them is cheaper than staging every description."""
    accepted = join_lookup(
        lines,
        validation_results.filter("accepted").select("file_name"),
        ["file_name"],
        "left_semi",
    )
    return typed_rows(
        parse_lines(repartition_if_small(accepted), skip=is_valid_header(ingest))
    )


def explain_rejections(
    inspected: DataFrame,
    validation_results: DataFrame,
    ingest: IngestSettings = DEFAULTS.ingest,
) -> DataFrame:
    """Return ``n_failed`` and the first ten ``examples`` in file order for each rejected file and failed check."""
    header_check = struct(
        check="'header'",
        failed=f"is_header AND NOT {is_valid_header(ingest)}",
        value="line",
    )
    format_check = struct(
        check="'well_formed'", failed="status = 'malformed'", value="line"
    )
    has_rows_check = struct(
        check="'has_rows'", failed="typed_rows = 0", value="string(typed_rows)"
    )
    county_check = struct(
        check="'county_null_pct'",
        failed=f"county_null_pct < {literal(ingest.min_county_null_pct)}",
        value="string(county_null_pct)",
    )
    line_checks = inspected.filter("line IS NOT NULL").selectExpr(
        "file_name", "line_id", inline([header_check, format_check])
    )
    file_checks = validation_results.selectExpr(
        "file_name", "bigint(NULL) AS line_id", inline([has_rows_check, county_check])
    )
    row_violations = find_violations(
        inspected.filter(_IS_TYPED), RAW_CONTRACT, ["file_name", "line_id", "id"]
    ).selectExpr(
        "file_name",
        "line_id",
        "concat(column_name, '_', check_name)",
        "true",
        "coalesce(string(failing_number), id)",
    )
    failures = line_checks.union(file_checks).union(row_violations).filter("failed")

    keys = ["file_name", "check"]
    examples = (
        failures.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_name, check ORDER BY line_id) AS place",
        )
        .filter(f"place <= {N_EXAMPLES}")
        .groupBy(*keys)
        .agg(*columns(examples="sort_array(collect_list(struct(line_id, value)))"))
    )
    return (
        failures.groupBy(*keys).agg(*columns(n_failed="count(*)")).join(examples, keys)
    )


def diagnose_files(
    lines: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Count each file's physical lines, records, duplicates and rows that would pass the price filter."""
    stat_exprs = alias_exprs(
        n_bytes=_LINE_BYTES,
        quotes=N_QUOTES,
        content=f"if({_IS_TYPED}, {content_digest()}, NULL)",
        priced=between("price", quality.price),
    )
    line_stats = materialize(
        parse_files(lines).selectExpr(
            "line_id", "file_name", "status", "id", *stat_exprs
        )
    )
    return (
        with_running_totals(line_stats, ["file_name"], "line_id", ["quotes"])
        .groupBy("file_name")
        .agg(
            *columns(
                physical_lines="count(*)",
                size_bytes="sum(n_bytes)",
                # A line preceded by an odd number of quotes continues a quoted field, so it is not a new record.
                records="count_if(status != 'skipped' AND (running_quotes - quotes) % 2 = 0)",
                typed_rows=f"count_if({_IS_TYPED})",
                duplicates_excluding_identity="count(content) - count(DISTINCT content)",
                duplicate_ids="count(id) - count(DISTINCT id)",
                price_filter_rows="count_if(priced)",
            )
        )
        .selectExpr(
            *("file_name", "physical_lines", "size_bytes", "records"),
            "records != physical_lines - 1 AS embedded_newlines",
            *(
                "typed_rows",
                "duplicates_excluding_identity",
                "duplicate_ids",
                "price_filter_rows",
            ),
            f"{percent('typed_rows - price_filter_rows', 'typed_rows')} AS pct_dropped",
        )
    )
