"""Row-level Spark SQL expression builders.

These functions take and return SQL strings, so a fifty-column projection needs one JVM call rather than
thousands. The same expressions work on both batch and streaming DataFrames.
"""
