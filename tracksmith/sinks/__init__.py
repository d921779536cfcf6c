"""Writing tables and reports."""

from tracksmith.sinks.reports import (
    CSV_OPTIONS,
    export_csv,
    publish_report,
    read_csv_export,
    read_report,
)
from tracksmith.sinks.storage import (
    IncompleteOutputError,
    content_fingerprint,
    is_complete,
    latest_version,
    path_exists,
    publish_version,
    read_latest,
    shared_dir,
    stage_once,
    workspace,
    write_once,
)

__all__ = [
    "CSV_OPTIONS",
    "IncompleteOutputError",
    "content_fingerprint",
    "export_csv",
    "is_complete",
    "latest_version",
    "path_exists",
    "publish_report",
    "publish_version",
    "read_csv_export",
    "read_latest",
    "read_report",
    "shared_dir",
    "stage_once",
    "workspace",
    "write_once",
]
