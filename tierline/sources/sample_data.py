"""Synthetic listings for trying out the jobs or smoke-testing a cluster without real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import alias_exprs, array, literal
from tierline.sources.schemas import TABLE_SCHEMAS

_CATEGORIES = {
    "manufacturer": ("audi", "chevrolet", "jeep", "lexus", " Mazda", "subaru", None),
    "condition": ("like new", "excellent", "good", "fair", None),
    "fuel": ("gas", "gas", "diesel", "hybrid"),
    "transmission": ("automatic", "automatic", "manual", None),
    "title_status": ("clean", "clean", "clean", "rebuilt"),
    "type": ("hatchback", "pickup", "SUV", "wagon", None),
    "state": ("az", "ca", "co", "oh", "or"),
}


def generate_sample_listings(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate listings whose price decreases with age and mileage.

    About 5% have a price of 0 and 1% a null odometer, as in real scrapes. Values are derived from a hash of the
    row ID, so the output does not depend on partitioning.
    """

    def uniform(salt: str) -> str:
        return f"(pmod(xxhash64(id, {seed}, '{salt}'), 1000000) / 1000000)"

    age = f"floor(25 * {uniform('age')} * {uniform('youth')})"
    odometer = f"round(({age} + 0.5D) * (5000 + 12000 * {uniform('use')}))"
    price = f"52000 * exp(-0.09D * {age} - {odometer} / 400000) * (0.8D + 0.4D * {uniform('haggling')})"
    column_exprs = {
        "id": "id",
        "price": f"if({uniform('no price')} < 0.05, 0, round({price}))",
        "year": f"2021 - {age}",
        "odometer": f"if({uniform('no odometer')} < 0.01, NULL, {odometer})",
        "description": literal('Made up, and "as is"'),
        **{
            name: f"{array(map(literal, choices))}[int({uniform(name)} * {len(choices)})]"
            for name, choices in _CATEGORIES.items()
        },
    }
    cast_exprs = {
        field.name: f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in TABLE_SCHEMAS["listings"]
    }
    return spark.range(n_rows).selectExpr(*alias_exprs(**cast_exprs))


def write_listings_csv(listings: DataFrame, folder: str) -> None:
    """Write listings to a new directory as CSV files in the dialect the ingest stage expects."""
    listings.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
