"""The four price tiers, and expressions that convert scores to tier probabilities."""

from collections.abc import Sequence

from tierline.functions.sql import array, bucketize, literal, map_lookup, total

# Ordered by price; a tier's code is its index.
TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")
CODES = range(len(TIERS))


def price_to_tier_code(price: str, edges: Sequence[float]) -> str:
    """Map an actual or estimated price to its tier code. A price on an edge falls in the lower tier."""
    return bucketize(price, edges)


def tier_name(code: str) -> str:
    return f"get({array(map(literal, TIERS))}, {code})"


def tier_code(name: str) -> str:
    """Map a tier name to its code, or to null if there is no exact match."""
    return map_lookup(name, dict(zip(TIERS, CODES)))


def argmax_tier_code(scores: str) -> str:
    """Return the index of the highest of four scores, breaking ties towards the lower tier."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def normalise_scores(scores: str) -> str:
    """Normalise four scores to probabilities, clipping negatives to 0. The result is uniform if none is positive."""
    clipped = [f"greatest({scores}[{code}], 0D)" for code in CODES]
    return array(
        f"coalesce(try_divide({score}, {total(clipped)}), {literal(1 / len(TIERS))})"
        for score in clipped
    )


def probabilities_from_cumulative(cumulative: str) -> str:
    """Derive raw per-tier probabilities from the probabilities that a price exceeds Budget, Mid-Range and Premium."""
    exceedance = ["1D", *(f"{cumulative}[{code}]" for code in CODES[:-1]), "0D"]
    return array(f"{exceedance[code]} - {exceedance[code + 1]}" for code in CODES)
