"""Descriptive statistics of raw (bronze) and clean (silver) listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.features import vehicle_age
from tierline.functions.sql import (
    alias_exprs,
    array,
    bucketize,
    columns,
    inline,
    literal,
    percent,
    struct,
)
from tierline.functions.text import normalise_category
from tierline.functions.tiers import CODES, price_to_tier_code, tier_name
from tierline.operators.quantiles import median, rank_distinct_values
from tierline.settings import DEFAULTS, FeatureSettings, Settings
from tierline.sources.tables import nan_as_null

# This approx_percentile accuracy keeps the rank error near 0.1%.
SKETCH_ACCURACY = 1000


def _compute_median_prices(
    silver: DataFrame, key: str, key_expr: str, **extra_aggs: str
) -> DataFrame:
    """Compute the listing count and median price, in whole dollars, per group.

    ``extra_aggs`` are evaluated over (``price``, ``n_rows``) pairs.
    """
    prices = rank_distinct_values(
        silver.selectExpr(f"{key_expr} AS {key}", "price"), [key], "price"
    )
    return prices.groupBy(key).agg(
        *columns(
            n_rows="sum(n_rows)", median_price=f"round({median('price')})", **extra_aggs
        )
    )


def _top_n(
    groups: DataFrame, key: str, order_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` groups by ``order_col``, ranked from 1 in ``rank_col``. Ties go to the lower key."""
    top_groups = groups.orderBy(F.desc(order_col), key).limit(limit)
    sorted_groups = top_groups.selectExpr(
        f"sort_array(collect_list(struct(-{order_col}, {key} AS tie_break, *))) AS listed"
    )
    return sorted_groups.selectExpr("posexplode(listed) AS (ahead, entry)").selectExpr(
        *(f"entry.{name}" for name in groups.columns), f"ahead + 1 AS {rank_col}"
    )


def _mileage_band(features: FeatureSettings) -> str:
    """Build SQL for mileage band labels such as '2 30-60k', which sort in mileage order."""
    edges = [f"{edge / 1000:g}" for edge in features.mileage_edges]
    bands = [
        f"<={edges[0]}",
        *(f"{low}-{high}" for low, high in zip(edges, edges[1:])),
        f">{edges[-1]}",
    ]
    labels = array(literal(f"{number} {band}k") for number, band in enumerate(bands, 1))
    return f"{labels}[{bucketize('odometer', features.mileage_edges)}]"


def summarise_prices(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute row counts and price statistics before and after cleaning."""
    prices = bronze.selectExpr("'bronze' AS layer", "price").union(
        silver.selectExpr("'silver'", "price")
    )
    summary = (
        rank_distinct_values(nan_as_null(prices), ["layer"], "price")
        .groupBy("layer")
        .agg(
            *columns(
                n_rows="sum(n_rows)",
                zero_price="sum(if(price = 0, n_rows, 0))",
                mean_price="round(try_divide(sum(price * n_rows), sum(n_values)), 2)",
                median_price=f"round({median('price')}, 2)",
                max_price="max(price)",
            )
        )
    )
    layers = bronze.sparkSession.sql("VALUES ('bronze'), ('silver') AS layers(layer)")
    return layers.join(summary, "layer", "left").fillna(0, ["n_rows", "zero_price"])


def count_tiers(silver: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the count and percentage of listings in each tier, including empty tiers."""
    counts = array(
        f"count_if({price_to_tier_code('price', settings.tier_edges)} = {code})"
        for code in CODES
    )
    return (
        silver.selectExpr(f"{counts} AS counts", "count(*) AS all_rows")
        .selectExpr("posexplode(counts) AS (tier_code, n_rows)", "all_rows")
        .selectExpr(
            f"{tier_name('tier_code')} AS tier",
            "tier_code",
            "n_rows",
            f"{percent('n_rows', 'all_rows')} AS pct",
        )
    )


def profile_missingness(bronze: DataFrame) -> DataFrame:
    """Rank columns by their number of null or NaN values."""
    null_counts = alias_exprs(
        **{name: f"count_if({name} IS NULL)" for name in bronze.columns}
    )
    entries = array(
        struct(n_values=f"all_rows - {name}", column_name=literal(name))
        for name in bronze.columns
    )
    return (
        nan_as_null(bronze)
        .selectExpr("count(*) AS all_rows", *null_counts)
        .selectExpr("all_rows", f"posexplode(sort_array({entries})) AS (ahead, entry)")
        .selectExpr(
            "entry.column_name",
            "all_rows - entry.n_values AS n_null",
            f"{percent('all_rows - entry.n_values', 'all_rows')} AS pct_null",
            "ahead + 1 AS position",
        )
    )


def correlate_with_price(silver: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of price with age, mileage and year; null if either variable is constant."""

    def correlation_expr(name: str) -> str:
        pearson = f"try_divide(covar_pop({name}, price), stddev_pop({name}) * stddev_pop(price))"
        return f"if(min({name}) < max({name}) AND min(price) < max(price), round({pearson}, 4), NULL)"

    return silver.selectExpr(
        *alias_exprs(
            n_rows="count(*)",
            corr_age_price=f"0 - {correlation_expr('year')}",
            corr_odometer_price=correlation_expr("odometer"),
            corr_year_price=correlation_expr("year"),
        )
    )


def compute_depreciation_curve(
    silver: DataFrame,
    settings: Settings = DEFAULTS,
    min_year: int = 1990,
    min_rows: int = 200,
) -> DataFrame:
    """Compute the median price by vehicle age. An age is ``on_curve`` if it has more than ``min_rows`` listings."""
    curve = _compute_median_prices(
        silver.filter(f"year >= {min_year}"), "age", vehicle_age(settings.features)
    )
    return curve.selectExpr("*", f"n_rows > {min_rows} AS on_curve")


def summarise_mileage_band_prices(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    return _compute_median_prices(
        silver, "mileage_band", _mileage_band(settings.features)
    )


def rank_brands(
    silver: DataFrame,
    settings: Settings = DEFAULTS,
    min_rows: int = 2000,
    limit: int = 15,
) -> DataFrame:
    """Return price statistics for every brand, with a ``top_rank`` for the top ``limit`` by median price.

    Only brands with more than ``min_rows`` listings are ranked.
    """
    luxury_pct = percent(
        f"sum(if(price > {literal(settings.tier_edges[-1])}, n_rows, 0))",
        "sum(n_rows)",
        1,
    )
    branded_listings = silver.filter("manufacturer IS NOT NULL")
    brands = _compute_median_prices(
        branded_listings,
        "brand",
        normalise_category("manufacturer"),
        pct_luxury_tier=luxury_pct,
    )
    top_brands = _top_n(
        brands.filter(f"n_rows > {min_rows}"),
        "brand",
        "median_price",
        limit,
        "top_rank",
    )
    return brands.join(top_brands.select("brand", "top_rank"), "brand", "left")


def rank_states(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` states by listing count, with their median prices."""
    top_states = _top_n(
        _compute_median_prices(silver, "state", "state"),
        "state",
        "n_rows",
        limit,
        "position",
    )
    return top_states.select("state", "position", "n_rows", "median_price")


def estimate_median_prices(
    silver: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate median prices overall and by state, brand and mileage band in one scan, using mergeable sketches."""
    dimensions = {
        "all": "'all'",
        "state": "state",
        "brand": normalise_category("manufacturer"),
        "mileage_band": _mileage_band(settings.features),
    }
    return (
        silver.selectExpr(
            "price",
            inline(
                struct(dimension=literal(name), item=expr)
                for name, expr in dimensions.items()
            ),
        )
        .filter("item IS NOT NULL")
        .groupBy("dimension", "item")
        .agg(
            *columns(
                n_rows="count(*)",
                median_price=f"approx_percentile(price, 0.5, {SKETCH_ACCURACY})",
            )
        )
    )
