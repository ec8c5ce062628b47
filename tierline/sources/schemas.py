"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Listing columns, in source file order.
LISTING_COLUMNS = (
    "id",
    "url",
    "region",
    "region_url",
    "price",
    "year",
    "manufacturer",
    "model",
    "condition",
    "cylinders",
    "fuel",
    "odometer",
    "title_status",
    "transmission",
    "vin",
    "drive",
    "size",
    "type",
    "paint_color",
    "image_url",
    "description",
    "county",
    "state",
    "lat",
    "long",
    "posting_date",
)
NUMERIC_COLUMNS = ("price", "year", "odometer", "lat", "long")

# A repost differs from the original listing only in the identity columns.
IDENTITY_COLUMNS = ("id", "url", "image_url")
CONTENT_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name not in IDENTITY_COLUMNS
)

# Empty or large columns that no model uses.
BRONZE_ONLY_COLUMNS = ("county", "description", "url", "image_url", "vin")
SILVER_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name not in BRONZE_ONLY_COLUMNS
)

# Free-text categorical columns used to derive features, in scoring request order.
CATEGORY_COLUMNS = (
    "manufacturer",
    "condition",
    "fuel",
    "transmission",
    "title_status",
    "type",
)

_TEXT = StringType()
_NUMBER = DoubleType()
_WHOLE = LongType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "listings": _build_schema(
        **{
            name: _NUMBER if name in NUMERIC_COLUMNS else _TEXT
            for name in LISTING_COLUMNS
        }
    ),
    "export_lines": _build_schema(line_id=_WHOLE, file_name=_TEXT, line=_TEXT),
    "declared_facts": _build_schema(basis=_TEXT, fact=_TEXT, expected=_NUMBER),
    "score_requests": _build_schema(request_id=_WHOLE, received_at=_TIME, body=_TEXT),
    "model_scores": _build_schema(
        listing_id=_TEXT,
        model_name=_TEXT,
        split=_TEXT,
        predicted_tier=_TEXT,
        probabilities=ArrayType(_NUMBER),
    ),
    "ordinal_scores": _build_schema(
        score_id=_WHOLE,
        listing_id=_TEXT,
        model_name=_TEXT,
        above_budget=_NUMBER,
        above_mid_range=_NUMBER,
        above_premium=_NUMBER,
    ),
    "lineage_log": _build_schema(
        record_id=_WHOLE,
        run_id=_WHOLE,
        stage=_TEXT,
        rows_in=_WHOLE,
        rows_out=_WHOLE,
        declared_rows=_WHOLE,
        reason=_TEXT,
        duration_s=_NUMBER,
        logged_at=_TIME,
    ),
    "run_reports": _build_schema(
        run_id=_WHOLE, rerun_of=_WHOLE, finished_at=_TIME, payload=_TEXT
    ),
}
