"""Strict line-by-line parsing of delivered CSV files into typed columns.

Spark's CSV reader silently repairs stray quotes and pads short lines, hiding the errors that ingestion must
report. The grammar is therefore defined with regular expressions, whose possessive quantifiers keep matching
time linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.balancing import join_lookup, repartition_if_small
from tierline.functions.sql import (
    columns,
    evaluate_once,
    inline,
    is_finite,
    literal,
    is_in,
    struct,
)
from tierline.operators.ordering import with_running_totals
from tierline.sources.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS
from tierline.sources.storage import materialize, release_scratch_tables

# Strings that represent a missing value in CSV exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_N_COLUMNS = len(LISTING_COLUMNS)
_QUOTED, _BARE = r'(?:[^"]++|"")*+', r'[^",]*+'
_RECORD_PATTERN = literal(
    rf'\A(?:"{_QUOTED}"|{_BARE})(?:,(?:"{_QUOTED}"|{_BARE})){{{_N_COLUMNS - 1}}}\z'
)
_FIELDS_PATTERN = literal(
    rf'\A(?:"{_QUOTED}"|{_BARE})(?:,(?:"{_QUOTED}"|{_BARE})){{0,{_N_COLUMNS - 1}}}\z'
)
# Matches the next field and its comma (group 2 excludes any enclosing quotes), or else the rest of the input.
_NEXT_FIELD_PATTERN = literal(rf'(?s)("?+)((?<="){_QUOTED}|{_BARE})\1,|.+')
_DECIMAL_PATTERN = literal(r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z")
_ESCAPE_PATTERN = literal(r"(?s)\\.")
N_QUOTES = """octet_length(line) - octet_length(replace(line, '"'))"""

# For each CSV dialect, a predicate that checks whether a line has the expected number of fields.
DIALECTS = {
    "standard": f"line RLIKE {_RECORD_PATTERN}",
    "no_quoting": f"octet_length(line) - octet_length(replace(line, ',')) = {_N_COLUMNS - 1}",
    "backslash_escape": f"regexp_replace(line, {_ESCAPE_PATTERN}, '_') RLIKE {_RECORD_PATTERN}",
}


def _find_record_spans(lines: DataFrame) -> DataFrame:
    """Map each ``line_id`` in a multiline record to a ``record_id``, the id of the record's first line.

    Span ``n`` of a file runs from its n-th line with an odd number of quotes to the next such line. Spans are
    validated from per-line quote parity and delimiter counts, so no text is collected for those that are not records.
    """

    def count_delimiters(prefix: str, suffix: str) -> str:
        """Build SQL that counts a line's delimiters with its open quotes closed.

        Malformed lines get a count higher than that of any valid record.
        """
        balanced = f"concat('{prefix}', line, '{suffix}')"
        return f"""if({balanced} RLIKE {_FIELDS_PATTERN}, length(regexp_replace({balanced}, '"[^"]*+"|[^",]++', '')), {_N_COLUMNS})"""

    span_keys = ["file_name", "span"]
    flagged = repartition_if_small(lines).selectExpr("*", f"({N_QUOTES}) % 2 AS odd")
    delimiter_counts = f"""if(odd = 1, array({count_delimiters("", '"')}, {count_delimiters('"', "")}), array({count_delimiters('"', '"')}))"""
    line_stats = materialize(
        flagged.selectExpr(
            "line_id", "file_name", "odd", f"{delimiter_counts} AS roles"
        )
    )
    span_lines = materialize(
        with_running_totals(line_stats, ["file_name"], "line_id", ["odd"])
        .selectExpr("*", "posexplode(roles) AS (closes, separators)")
        .selectExpr(
            "line_id", "file_name", "odd", "separators", "running_odd - closes AS span"
        )
        .filter("span > 0")
    )
    aggs = columns(
        record_id="min(line_id)", n_odd="sum(odd)", separators="sum(separators)"
    )
    valid_spans = materialize(
        span_lines.groupBy(*span_keys)
        .agg(*aggs)
        .filter(f"n_odd = 2 AND separators = {_N_COLUMNS - 1}")
    )

    # Adjacent spans overlap by one line. In each run of consecutive valid spans, keep the first, third, and so on.
    numbered = with_running_totals(
        valid_spans.selectExpr("*", "1 AS one"), ["file_name"], "span", ["one"]
    )
    runs = numbered.selectExpr(*span_keys, "record_id", "span - running_one AS chain")
    run_starts = materialize(
        runs.groupBy("file_name", "chain").agg(*columns(first_span="min(span)"))
    )
    selected_spans = join_lookup(runs, run_starts, ["file_name", "chain"]).filter(
        "(span - first_span) % 2 = 0"
    )
    records = materialize(selected_spans.select(*span_keys, "record_id"))
    line_to_record = materialize(
        join_lookup(span_lines, records, span_keys).select("line_id", "record_id")
    )
    release_scratch_tables(line_stats, span_lines, valid_spans, run_starts, records)
    return line_to_record


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record that has newlines in quoted fields, keeping its first line id.

    A record may span any number of lines. Other lines are unchanged, so a stray quote affects only its own line.
    """
    with_record_ids = join_lookup(lines, _find_record_spans(lines), ["line_id"], "left")
    merged = (
        with_record_ids.filter("record_id IS NOT NULL")
        .groupBy("record_id", "file_name")
        .agg(
            *columns(
                line=r"array_join(sort_array(collect_list(struct(line_id, line))).line, '\n')"
            )
        )
    )
    return (
        with_record_ids.filter("record_id IS NULL")
        .select("line_id", "file_name", "line")
        .union(merged)
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, true for each file's first line. Joining on the unique line id avoids skew."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    headers = materialize(first_lines.selectExpr("line_id", "true AS is_header"))
    return join_lookup(
        repartition_if_small(lines), headers, ["line_id"], "left"
    ).fillna(False, ["is_header"])


def parse_lines(lines: DataFrame, skip: str) -> DataFrame:
    """Add the 26 typed listing columns and ``status``: 'typed', 'malformed', or 'skipped' where ``skip`` is true.

    The listing columns are null unless the status is 'typed'. Also supports streaming DataFrames.
    """
    input_columns = lines.columns
    # Append a sentinel field, which is extracted only if the entire line before it splits cleanly.
    tokens = f"regexp_extract_all(concat(line, ',end,'), {_NEXT_FIELD_PATTERN}, 2)"
    is_well_formed = (
        f"size(pieces) = {_N_COLUMNS + 1} AND get(pieces, {_N_COLUMNS}) = 'end'"
    )
    fields = f"""transform(pieces, piece -> if({is_in("piece", NULL_TOKENS)}, NULL, replace(piece, '""', '"')))"""

    field_exprs = {
        name: f"fields[{position}]" for position, name in enumerate(LISTING_COLUMNS)
    }
    casts = {
        name: f"try_cast({field_exprs[name]} AS DOUBLE)" for name in NUMERIC_COLUMNS
    }
    has_valid_numbers = " AND ".join(
        f"({field_exprs[name]} IS NULL OR {field_exprs[name]} RLIKE {_DECIMAL_PATTERN} AND {is_finite(casts[name])})"
        for name in casts
    )
    return (
        lines.selectExpr("*", f"{evaluate_once(tokens)} AS pieces")
        .selectExpr(
            *input_columns,
            f"{evaluate_once(f'if({is_well_formed} AND NOT ({skip}), {fields}, NULL)')} AS fields",
        )
        .selectExpr(
            *input_columns,
            f"{evaluate_once(f'if({has_valid_numbers}, fields, NULL)')} AS fields",
        )
        .selectExpr(
            *input_columns,
            f"CASE WHEN fields IS NOT NULL THEN 'typed' WHEN {skip} THEN 'skipped' ELSE 'malformed' END AS status",
            *(
                f"{casts.get(name, field_exprs[name])} AS {name}"
                for name in LISTING_COLUMNS
            ),
        )
    )


def parse_files(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to whole files, skipping headers and empty lines."""
    return parse_lines(mark_headers(lines), skip="is_header OR line = ''")


def prepare_for_staging(parsed: DataFrame) -> DataFrame:
    """Select the staging columns, keeping the raw text only for lines whose ``status`` is not 'typed'."""
    return parsed.selectExpr(
        "line_id",
        "file_name",
        *LISTING_COLUMNS,
        "if(status = 'typed', NULL, line) AS line",
        "status",
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'typed'").selectExpr(
        "line_id", "file_name", *LISTING_COLUMNS
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'malformed'").select("line_id", "file_name", "line")


def audit_dialects(lines: DataFrame) -> DataFrame:
    """Count the data lines that each CSV dialect would parse and skip, per file."""
    is_data = "NOT is_header AND line != ''"
    counts = {
        name: f"count_if({is_data} AND {predicate})"
        for name, predicate in DIALECTS.items()
    }
    return (
        mark_headers(lines)
        .groupBy("file_name")
        .agg(*columns(data_lines=f"count_if({is_data})", **counts))
        .selectExpr(
            "*",
            inline(
                struct(dialect=literal(name), parsed_lines=name) for name in DIALECTS
            ),
        )
        .selectExpr(
            *("file_name", "dialect", "data_lines", "parsed_lines"),
            "data_lines - parsed_lines AS skipped_lines",
            "parsed_lines - standard AS delta_vs_standard",
            "parsed_lines = standard AS matches_standard",
        )
    )


def count_dialect_rows(lines: DataFrame) -> dict[str, int]:
    """Count the rows that each CSV dialect would parse across all files."""
    counts = dict(
        audit_dialects(lines).groupBy("dialect").sum("parsed_lines").collect()
    )
    return {dialect: counts.get(dialect, 0) for dialect in DIALECTS}
