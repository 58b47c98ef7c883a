"""Source relations: fixed schemas, Parquet and JDBC readers, lake writers."""

from catchrecon.sources.schemas import SCHEMAS, SOURCE_TABLES
from catchrecon.sources.tables import (MissingColumnsError, SourceTables, conform,
                                       read_jdbc_source, read_source, snake_case)

__all__ = ["SCHEMAS", "SOURCE_TABLES", "MissingColumnsError", "SourceTables", "conform",
           "read_jdbc_source", "read_source", "snake_case"]
