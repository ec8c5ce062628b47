"""DuckDB SQL equivalents of the ``requests`` queries. Request bodies are assumed to have no duplicate keys."""

from tierline.queries.inputs_sql import (
    FEATURE_LIST,
    build_features_query,
    strip_whitespace,
)
from tierline.sources.schemas import CATEGORY_COLUMNS


def _json_number(name: str) -> str:
    text = f"(document ->> '{name}')"
    is_number = f"json_type(document, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return rf"if({is_number} OR regexp_full_match({text}, '[+-]?\d+(\.\d+)?'), try_cast({text} AS DOUBLE), NULL)"


_CATEGORY_FAILURES = ", ".join(
    f"if(json_type(document, '{name}') NOT IN ('VARCHAR', 'NULL'), '{name}', NULL)"
    for name in CATEGORY_COLUMNS
)
_CATEGORY_VALUES = ", ".join(
    f"if(accepted, nullif({strip_whitespace(f'document ->> {name!r}')}, ''), NULL) AS {name}"
    for name in CATEGORY_COLUMNS
)

VALIDATED_REQUESTS = f"""
    parsed AS (
        SELECT *, {_json_number("year")} AS year, {_json_number("odometer")} AS odometer
        FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM score_requests)),
    judged AS (
        SELECT *, if(json_type(document) = 'OBJECT', list_filter([
                if(year BETWEEN 1900 AND 2022 AND year = floor(year), NULL, 'year'),
                if(odometer BETWEEN 0 AND 500000, NULL, 'odometer'), {_CATEGORY_FAILURES}
            ], lambda field: field IS NOT NULL), ['body']) AS failed_fields,
            len(failed_fields) = 0 AS accepted
        FROM parsed)"""

REQUEST_VALIDATION = f"""
    WITH {VALIDATED_REQUESTS}
    SELECT request_id, accepted, failed_fields, if(accepted, year, NULL)::INT AS year,
        if(accepted, odometer, NULL) AS odometer, {_CATEGORY_VALUES}
    FROM judged"""

REQUEST_REJECTIONS = f"""
    WITH {VALIDATED_REQUESTS} SELECT request_id, received_at, body, failed_fields FROM judged WHERE NOT accepted"""

REQUEST_FEATURES = f"""
    WITH vehicles AS (FROM ({REQUEST_VALIDATION}) WHERE accepted)
    SELECT request_id, [{FEATURE_LIST}] AS features FROM ({build_features_query("vehicles")})"""
