"""Sources: record logs (batch or streaming) and stored tables."""

from docfold.sources.records import HEADER_TYPE, RECORD_COLUMNS, RECORD_SCHEMA, from_kafka, read_records
from docfold.sources.tables import read_table, table_path

__all__ = ["HEADER_TYPE", "RECORD_COLUMNS", "RECORD_SCHEMA", "from_kafka", "read_records",
           "read_table", "table_path"]
