"""Readers and writers: catalogue tables, header CSV, text lines, bucket listings."""

from cinesift.sources.tables import (
    CATALOGUE_FIELDS,
    RAW_COLUMNS,
    catalogue_string_schema,
    read_table,
)
from cinesift.sources.storage import materialized, shared_dir

__all__ = [
    "CATALOGUE_FIELDS",
    "RAW_COLUMNS",
    "catalogue_string_schema",
    "materialized",
    "read_table",
    "shared_dir",
]
