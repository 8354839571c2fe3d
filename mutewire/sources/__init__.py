"""Reading and writing record logs: envelope files, Kafka topics and table folders."""

from mutewire.sources.records import (
    ENVELOPE_SCHEMA,
    Location,
    read_records,
    read_table,
    write_records,
)

__all__ = ["ENVELOPE_SCHEMA", "Location", "read_records", "read_table", "write_records"]
