"""Table readers and writers."""

from holdwise.sources.tables import (
    checkpoint_root,
    csv_scan,
    csv_sink,
    job_path,
    materialize,
    path_exists,
    read_channel_codes,
    read_country_codes,
    read_panel,
    read_scoring,
    result_sink,
    stream_panel,
    table_path,
)

__all__ = [
    "checkpoint_root",
    "csv_scan",
    "csv_sink",
    "job_path",
    "materialize",
    "path_exists",
    "read_channel_codes",
    "read_country_codes",
    "read_panel",
    "read_scoring",
    "result_sink",
    "stream_panel",
    "table_path",
]
