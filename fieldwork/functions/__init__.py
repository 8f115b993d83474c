"""Column functions of the fieldwork jobs."""

from fieldwork.functions.columns import (
    backfill_id,
    clock_seconds,
    clock_time,
    completion_date,
    count_where,
    export_feed,
    export_name_date,
    file_name,
    folder_of,
    normalize_panel_id,
    normalize_part_code,
    parse_completion_ts,
    snapshot_name,
    snapshot_status_counts,
    vendor_status_counts,
)

__all__ = [
    "backfill_id",
    "clock_seconds",
    "clock_time",
    "completion_date",
    "count_where",
    "export_feed",
    "export_name_date",
    "file_name",
    "folder_of",
    "normalize_panel_id",
    "normalize_part_code",
    "parse_completion_ts",
    "snapshot_name",
    "snapshot_status_counts",
    "vendor_status_counts",
]
