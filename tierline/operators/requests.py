"""Validate scoring requests and derive listing features from them. All operators support streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.balancing import deduplicate_by_key
from tierline.functions.documents import (
    as_number,
    as_string,
    is_missing,
    get_variant_field,
)
from tierline.functions.sql import evaluate_all_once, array, literal, between
from tierline.functions.text import strip_whitespace
from tierline.operators.documents import with_json_document
from tierline.operators.features import derive_features
from tierline.settings import DEFAULTS, FeatureSettings, QualitySettings
from tierline.sources.schemas import CATEGORY_COLUMNS

REQUEST_FIELDS = ("year", "odometer", *CATEGORY_COLUMNS)
_PLAIN_DECIMAL_PATTERN = literal(r"\A[+-]?\d++(?:\.\d++)?\z")


def _parse_number(value: str) -> str:
    """Return a SQL expression that parses a JSON number or a plain decimal string."""
    text = as_string(value)
    return f"coalesce({as_number(value)}, if({text} RLIKE {_PLAIN_DECIMAL_PATTERN}, try_cast({text} AS DOUBLE), NULL))"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, regardless of how late a duplicate arrives."""
    return deduplicate_by_key(requests, "request_id")


def validate_requests(
    requests: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Add ``accepted``, ``failed_fields`` and the typed fields parsed from ``body`` (null for rejected requests)."""
    input_cols = requests.columns
    parse_exprs = {
        "year": _parse_number("year"),
        "odometer": _parse_number("odometer"),
        **{name: as_string(name) for name in CATEGORY_COLUMNS},
        **{f"has_{name}": f"NOT {is_missing(name)}" for name in CATEGORY_COLUMNS},
    }
    checks = {
        "year": f"{between('year', quality.year)} AND year = rint(year)",
        "odometer": between("odometer", quality.odometer),
        **{name: f"{name} IS NOT NULL OR NOT has_{name}" for name in CATEGORY_COLUMNS},
    }
    typed_exprs = {
        "year": "int(year)",
        "odometer": "odometer",
        **{name: f"nullif({strip_whitespace(name)}, '')" for name in CATEGORY_COLUMNS},
    }
    output_exprs = {
        name: f"if(accepted, {expr}, NULL)" for name, expr in typed_exprs.items()
    }
    failures = (
        "flatten("
        + array(
            f"if({check}, array(), array('{name}'))" for name, check in checks.items()
        )
        + ")"
    )
    return (
        with_json_document(requests, "body")
        .selectExpr(
            *input_cols,
            "document IS NOT NULL AS readable",
            *(f"{get_variant_field('document', name)} AS {name}" for name in checks),
        )
        .selectExpr(*input_cols, "readable", evaluate_all_once(**parse_exprs))
        .selectExpr("*", f"if(readable, {failures}, array('body')) AS failed_fields")
        .selectExpr("*", "size(failed_fields) = 0 AS accepted")
        .selectExpr(
            *input_cols,
            evaluate_all_once(
                accepted="accepted", failed_fields="failed_fields", **output_exprs
            ),
        )
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("NOT accepted").select(
        "request_id", "received_at", "body", "failed_fields"
    )


def featurise_requests(
    validated_df: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Return ``request_id`` and the features of each accepted request, using the same definitions as the gold table."""
    vehicles = validated_df.filter("accepted").selectExpr(
        "request_id", "double(year) AS year", *REQUEST_FIELDS[1:]
    )
    return derive_features(vehicles, ["request_id"], settings)
