"""Readers: stored tables, the event topic, the user dimension over JDBC, the lakehouse."""

from clickweave.sources.tables import (
    load_event_messages,
    load_metric_samples,
    load_table,
    load_user_signups,
    load_users,
)

__all__ = [
    "load_event_messages",
    "load_metric_samples",
    "load_table",
    "load_user_signups",
    "load_users",
]
