"""Text corpus preparation for language-model training: scoring, filtering, deduplication, tokenisation and packing.

Every operator takes a DataFrame with ``doc_id`` (an integer) and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is a valid id and sorts first;
- each input row produces one output row, including duplicates, and empty input produces an empty result;
- other columns are never read, so their names and nulls do not matter. Filters pass them through unchanged.
"""
