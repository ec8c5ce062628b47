"""Typed accessors for JSON values stored in Spark's variant type."""


def parse_json_with_checksum(json_text: str) -> str:
    """Parse ``json_text`` as a ``[value, hash]`` array. The parser ignores trailing content, except inside an array."""
    return f"try_parse_json(concat('[', {json_text}, ',', string(xxhash64({json_text})), ']'))"


def is_json_object(json_text: str, parsed: str) -> str:
    """Check that ``json_text`` is exactly one JSON object. ``parsed`` is its ``parse_json_with_checksum`` result."""
    return rf"{json_text} RLIKE r'\A\s*\{{' AND try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({json_text})"


def get_variant_field(document: str, path: str) -> str:
    """Extract the variant at a dotted path, or null if a field is missing or its parent is not an object."""
    return f"try_variant_get({document}, '$.{path}')"


def elements(document: str, path: str) -> str:
    """Extract the JSON array at a dotted path as variants, or an empty array if the path holds no array."""
    return (
        f"coalesce(try_variant_get({document}, '$.{path}', 'array<variant>'), array())"
    )


def is_missing(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_string(value: str) -> str:
    """Cast a JSON string to STRING; return null for all other types."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_number(value: str) -> str:
    """Cast a JSON number to DOUBLE; return null for all other types, including those that Spark would coerce."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"if({number} IS NULL OR schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, {number})"
