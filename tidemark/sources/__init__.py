"""Readers with explicit schemas for files, warehouse slices and message brokers."""

from tidemark.sources.files import csv_table, read_lines, read_lines_stream
from tidemark.sources.kafka import read_kafka
from tidemark.sources.tables import (
    SCHEMAS,
    read_partition,
    read_table,
    read_table_stream,
)

__all__ = [
    "SCHEMAS",
    "csv_table",
    "read_kafka",
    "read_lines",
    "read_lines_stream",
    "read_partition",
    "read_table",
    "read_table_stream",
]
