"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierline.queries import (
    deliveries,
    evaluation,
    exploration,
    listings,
    models,
    preparation,
    requests,
    runs,
    streams,
    studies,
)

MODULES = (
    deliveries,
    listings,
    exploration,
    preparation,
    models,
    studies,
    evaluation,
    runs,
    requests,
    streams,
)

# A query is a public function defined in one of these modules and annotated to return a DataFrame.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.get_annotations(function, eval_str=True).get("return") is DataFrame
}
