"""Table readers with explicit schemas and the batch ingest jobs."""

from skyfunnel.sources.tables import (
    BOOKING_SCHEMA,
    SETTINGS_SCHEMA,
    TRACKING_SCHEMA,
    read_bookings,
    read_settings,
    read_tracking,
    table_path,
)

__all__ = [
    "BOOKING_SCHEMA",
    "SETTINGS_SCHEMA",
    "TRACKING_SCHEMA",
    "read_bookings",
    "read_settings",
    "read_tracking",
    "table_path",
]
