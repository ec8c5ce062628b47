"""Strict parsing of JSON string columns."""

import threading

from pyspark.sql import DataFrame

from tierline.balancing import repartition_if_small
from tierline.functions.documents import is_json_object, parse_json_with_checksum
from tierline.functions.sql import evaluate_once
from tierline.session import default_options

_OPTION_LOCK = threading.Lock()


def with_json_document(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``document``: ``json_col`` parsed as a variant if it is exactly one JSON object, otherwise null.

    Duplicate keys keep their last value. If the session has not set ``allowDuplicateKeys``, it is enabled only
    while this query is analysed.
    """
    with _OPTION_LOCK, default_options(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = repartition_if_small(df).selectExpr(
            "*", f"{evaluate_once(parse_json_with_checksum(json_col))} AS sealed"
        )
        document = evaluate_once(
            f"if({is_json_object(json_col, 'sealed')}, try_variant_get(sealed, '$[0]'), NULL)"
        )
        return parsed.selectExpr(*df.columns, f"{document} AS document")
