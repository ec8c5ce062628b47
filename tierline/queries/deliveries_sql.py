"""DuckDB reference SQL for the ``deliveries`` queries."""

from tierline.operators.csv_lines import NULL_TOKENS
from tierline.queries.inputs_sql import CONTENT_COLUMN_LIST, percent
from tierline.sources.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = f"'{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{25}}'"
_HAS_VALID_NUMBERS = " AND ".join(
    rf"({name} IS NULL OR regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    f" AND isfinite(try_cast({name} AS DOUBLE)))"
    for name in NUMERIC_COLUMNS
)


def build_typed_ctes(is_header: str, source: str = "export_lines") -> str:
    """Build the CSV parsing CTEs, including ``lines`` (with an ``is_header`` flag) and ``typed``."""
    return f"""
    lines AS (SELECT *, {is_header} AS is_header FROM {source}),
    pieces AS (
        SELECT line_id, file_name, list_transform(
            regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1),
            lambda piece: if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece)) AS words
        FROM lines WHERE NOT is_header AND regexp_full_match(line, {_RECORD_PATTERN})),
    fields AS (
        SELECT line_id, file_name, {", ".join(f"words[{i}] AS {name}" for i, name in enumerate(LISTING_COLUMNS, 1))}
        FROM (SELECT * REPLACE (list_transform(words, lambda w: if(w IN {NULL_TOKENS}, NULL, w)) AS words) FROM pieces)),
    typed AS (
        SELECT * REPLACE ({", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in NUMERIC_COLUMNS)})
        FROM fields WHERE {_HAS_VALID_NUMBERS})"""


_IS_FIRST_LINE = "line_id = min(line_id) OVER (PARTITION BY file_name)"
_TYPED_CTES = build_typed_ctes(_IS_FIRST_LINE)

_VALIDATION_CTES = f"""{_TYPED_CTES},
    findings AS (
        SELECT lines.file_name, bool_or(is_header AND line = '{",".join(LISTING_COLUMNS)}') AS header_ok,
            count(typed.line_id) AS typed_rows,
            count(*) FILTER (NOT is_header AND line <> '') - typed_rows AS malformed_lines,
            count(typed.line_id) FILTER (id IS NULL OR price < 0 OR odometer < 0 OR year NOT BETWEEN 1900 AND 2023
                OR abs(lat) > 90 OR abs(long) > 180) AS invalid_rows,
            count(id) - count(DISTINCT id) AS duplicate_ids,
            {percent("typed_rows - count(county)", "typed_rows")} AS county_null_pct
        FROM lines LEFT JOIN typed ON lines.line_id = typed.line_id GROUP BY 1),
    verdicts AS (
        SELECT *, header_ok AND coalesce(county_null_pct >= 99.9, false) AND malformed_lines = 0
            AND invalid_rows = 0 AND duplicate_ids = 0 AS accepted
        FROM findings)"""

CSV_TYPED_READ = f"WITH {_TYPED_CTES} SELECT * FROM typed"

CSV_MULTILINE_READ = f"""
    WITH counted AS (
        SELECT *, (len(string_split(line, '"')) - 1) % 2 AS odd,
            sum(odd) OVER (PARTITION BY file_name ORDER BY line_id) AS span
        FROM export_lines),
    members AS (FROM counted UNION ALL SELECT * REPLACE (span - 1 AS span) FROM counted WHERE odd = 1),
    sound AS (
        SELECT file_name, span, min(line_id) AS first_id, max(line_id) AS last_id,
            span - row_number() OVER (PARTITION BY file_name ORDER BY span) AS chain
        FROM members GROUP BY file_name, span
        HAVING sum(odd) = 2 AND regexp_full_match(string_agg(line, chr(10) ORDER BY line_id), {_RECORD_PATTERN})),
    whole AS (FROM sound QUALIFY row_number() OVER (PARTITION BY file_name, chain ORDER BY span) % 2 = 1),
    placed AS (
        SELECT counted.*, coalesce(first_id, line_id) AS record_id
        FROM counted LEFT JOIN whole ON whole.file_name = counted.file_name AND line_id BETWEEN first_id AND last_id),
    records(line_id, file_name, line) AS (
        SELECT record_id, file_name, string_agg(line, chr(10) ORDER BY line_id) FROM placed GROUP BY 1, 2),
    {build_typed_ctes(_IS_FIRST_LINE, "records")}
    SELECT * FROM typed"""

DELIVERY_FINGERPRINTS = """
    SELECT file_name, strlen(content) AS size_bytes, sha256(content) AS sha256
    FROM (SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_id) AS content FROM export_lines GROUP BY 1)"""

MALFORMED_CSV_LINES = f"""
    WITH {_TYPED_CTES}
    SELECT line_id, file_name, line FROM lines ANTI JOIN typed USING (line_id) WHERE NOT is_header AND line <> ''"""

CSV_DIALECT_AUDIT = rf"""
    WITH {_TYPED_CTES},
    readings AS (
        SELECT file_name, NOT is_header AND line <> '' AS is_data,
            unnest(['standard', 'no_quoting', 'backslash_escape']) AS dialect,
            unnest([
                regexp_full_match(line, {_RECORD_PATTERN}),
                len(string_split(line, ',')) = 26,
                regexp_full_match(regexp_replace(line, '(?s)\\.', 'x', 'g'), {_RECORD_PATTERN})]) AS parses
        FROM lines)
    SELECT file_name, dialect, count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND parses) AS parsed_lines, data_lines - parsed_lines AS skipped_lines,
        parsed_lines - max(if(dialect = 'standard', parsed_lines, 0)) OVER (PARTITION BY file_name)
            AS delta_vs_standard,
        delta_vs_standard = 0 AS matches_standard
    FROM readings GROUP BY file_name, dialect"""

RAW_RULE_VIOLATIONS = f"""
    WITH {_TYPED_CTES}, counted AS (SELECT *, count(id) OVER (PARTITION BY file_name, id) AS uses FROM typed)
    SELECT line_id, column_name, check_name, file_name, id, failing_number
    FROM counted, LATERAL (VALUES
        ('id', 'not_null', NULL, id IS NULL),
        ('id', 'unique', NULL, uses > 1),
        ('price', 'non_negative', price, price < 0),
        ('odometer', 'non_negative', odometer, odometer < 0),
        ('year', 'in_range', year, year NOT BETWEEN 1900 AND 2023),
        ('lat', 'in_range', lat, abs(lat) > 90),
        ('long', 'in_range', long, abs(long) > 180)) AS checks(column_name, check_name, failing_number, broken)
    WHERE broken"""

LOAD_DIAGNOSIS = f"""
    WITH {_TYPED_CTES},
    quoted AS (
        SELECT *, coalesce(sum(len(string_split(line, '"')) - 1) OVER (
            PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes
        FROM lines)
    SELECT quoted.file_name, count(*) AS physical_lines, sum(strlen(line) + 1)::BIGINT AS size_bytes,
        count(*) FILTER (NOT is_header AND line <> '' AND quotes % 2 = 0) AS records,
        records <> physical_lines - 1 AS embedded_newlines,
        count(typed.line_id) AS typed_rows,
        typed_rows - count(DISTINCT row({CONTENT_COLUMN_LIST})) FILTER (typed.line_id IS NOT NULL) AS duplicates_excluding_identity,
        count(id) - count(DISTINCT id) AS duplicate_ids,
        count(*) FILTER (price > 0 AND price <= 200000) AS price_filter_rows,
        {percent("typed_rows - price_filter_rows", "typed_rows")} AS pct_dropped
    FROM quoted LEFT JOIN typed ON quoted.line_id = typed.line_id GROUP BY 1"""

BRONZE_INGEST = f"WITH {_VALIDATION_CTES} SELECT *, if(accepted, typed_rows, 0) AS bronze_rows FROM verdicts"

BRONZE_REFUSALS = f"""
    WITH {_VALIDATION_CTES},
    cases(file_name, "check", line_id, value) AS (
        SELECT file_name, 'header', line_id, line FROM lines JOIN verdicts USING (file_name)
        WHERE is_header AND NOT header_ok
        UNION ALL SELECT file_name, 'well_formed', line_id, line FROM ({MALFORMED_CSV_LINES})
        UNION ALL SELECT file_name, 'has_rows', NULL, '0' FROM verdicts WHERE typed_rows = 0
        UNION ALL SELECT file_name, 'county_null_pct', NULL, county_null_pct::VARCHAR FROM verdicts
        WHERE county_null_pct < 99.9
        UNION ALL SELECT file_name, column_name || '_' || check_name, line_id, coalesce(failing_number::VARCHAR, id)
        FROM ({RAW_RULE_VIOLATIONS}))
    SELECT file_name, "check", count(*) AS n_failed,
        list({{'line_id': line_id, 'value': value}} ORDER BY line_id)[:10] AS examples
    FROM cases GROUP BY 1, 2"""

RUN_DATA_STAGES = f"""
    WITH {_VALIDATION_CTES},
    bronze AS (SELECT typed.* FROM typed JOIN verdicts USING (file_name) WHERE accepted),
    known AS (FROM bronze WHERE year IS NOT NULL AND odometer IS NOT NULL),
    priced AS (FROM known WHERE price > 0 AND price <= 200000),
    silver AS (FROM priced WHERE year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000 AND state IS NOT NULL),
    stages(position, stage, rows_out) AS (
        SELECT 1, 'ingest_bronze', count(*) FROM bronze
        UNION ALL SELECT 2, 'drop_null_year_odometer', count(*) FROM known
        UNION ALL SELECT 3, 'drop_invalid_price', count(*) FROM priced
        UNION ALL SELECT 4, 'apply_quality_gates', count(*) FROM silver
        UNION ALL SELECT 5, 'build_gold', count(*) FROM silver)
    SELECT position, stage, lag(rows_out, 1, rows_out) OVER (ORDER BY position) AS rows_in, rows_out,
        rows_in - rows_out AS rows_dropped, coalesce({percent("rows_dropped", "rows_in", 4)}, 0) AS pct_dropped,
        position = 3 AS whitelisted
    FROM stages"""
