"""Schema definitions, table and file readers, and data lake storage."""
