"""Readers, validating loaders and writers for the raw tables."""

from quarry.sources.tables import (
    all_batches,
    attempt_tag,
    fresh_path,
    finished,
    latest_batch,
    latest_table,
    record_finished,
    read_table,
    table_location,
    write_table,
)

__all__ = ["all_batches", "attempt_tag", "fresh_path", "finished", "latest_batch", "latest_table", "record_finished", "read_table", "table_location",
           "write_table"]
