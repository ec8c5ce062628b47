"""Normalisation of seller-entered text, and content hashing to detect duplicate listings."""

from tierline.functions.sql import literal, struct
from tierline.sources.schemas import CONTENT_COLUMNS, NUMERIC_COLUMNS

# The characters with the Unicode White_Space property; plain trim() removes only spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_whitespace(value: str) -> str:
    return f"btrim({value}, {literal(WHITE_SPACE)})"


def normalise_category(value: str) -> str:
    """Trim and lowercase a category for matching."""
    return f"lower({strip_whitespace(value)})"


def content_digest() -> str:
    """Hash a listing's content, excluding its id, with SHA-256 so deduplication shuffles 32 bytes, not descriptions.

    JSON preserves field boundaries and distinguishes null from an empty string. Adding 0 normalises -0.0 to 0.0.
    The description is hashed separately, which is cheaper than escaping it.
    """
    fields = {
        name: f"nanvl({name}, NULL) + 0D" if name in NUMERIC_COLUMNS else name
        for name in CONTENT_COLUMNS
    }
    fields["description"] = "sha2(description, 256)"
    return f"unhex(sha2(to_json({struct(**fields)}), 256))"
