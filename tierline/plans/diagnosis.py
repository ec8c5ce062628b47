"""Diagnostics for rows lost during file ingestion or in downstream filters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierline.functions.sql import alias_exprs, percent, between
from tierline.operators.csv_lines import audit_dialects
from tierline.operators.deliveries import diagnose_files
from tierline.operators.facts import fact_aggregates
from tierline.settings import DEFAULTS, QualitySettings
from tierline.sources import storage
from tierline.sources.lake import Lake
from tierline.sources.schemas import LISTING_COLUMNS
from tierline.sources.tables import from_records, nan_as_null, to_records

# Statistics commonly reported for rows with a non-null year and odometer.
_POST_DROPNA_FACTS = (
    "size_null_pct",
    "cylinders_null_pct",
    "condition_null_pct",
    "vin_null_pct",
    "paint_color_null_pct",
    "price_eq_0",
    "price_gt_100k",
    "odometer_gt_500k",
)


def diagnose_load(
    lake: Lake, lines: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Write and return load diagnostics for every delivered file.

    The ``load_diagnosis`` report points to one JSON Lines folder per section, since both grow with the file count.
    File diagnostics are published before the dialect audit starts so that they survive an interruption.
    """
    folder = f"{lake.root}/reports/{storage.unique_name('load_diagnosis')}"
    section_paths = {"files": f"{folder}/files", "dialects": f"{folder}/dialects"}
    diagnostics = diagnose_files(lines, quality)
    diagnostics.write.json(section_paths["files"], ignoreNullFields=False)
    lake.write_report("load_diagnosis", {"files": section_paths["files"]})
    audit_dialects(lines).write.json(section_paths["dialects"])
    lake.write_report("load_diagnosis", section_paths)
    return lake.spark.read.schema(diagnostics.schema).json(section_paths["files"])


def diagnose_row_loss(
    lake: Lake, listings: DataFrame, quality: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Count the rows each filter would retain, in a single scan, and write the ``row_loss_diagnosis`` report."""
    post_dropna = fact_aggregates("post_dropna")
    has_valid_price = between("price", quality.price)
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in LISTING_COLUMNS if name != "county"
    )
    metrics_df = nan_as_null(listings).selectExpr(
        *alias_exprs(
            raw_rows="count(*)",
            post_dropna_rows=post_dropna["rows"],
            **{fact: post_dropna[fact] for fact in _POST_DROPNA_FACTS},
            complete_all_columns=f"count_if(county IS NOT NULL AND {is_complete})",
            complete_excluding_county=f"count_if({is_complete})",
            price_filter_rows=f"count_if({has_valid_price})",
            complete_and_priced=f"count_if({has_valid_price} AND {is_complete})",
            price_filter_pct_dropped=percent(
                f"count(*) - count_if({has_valid_price})", "count(*)"
            ),
        )
    )
    (report,) = to_records(metrics_df)
    lake.write_report("row_loss_diagnosis", report)
    return from_records(lake.spark, [report], metrics_df.schema.simpleString())
