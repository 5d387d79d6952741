"""Structured Streaming jobs over the change feeds."""

from lendlake.streaming.feeds import (
    collected_by_load_stream,
    daily_decisions_stream,
    latest_status_stream,
)

__all__ = ["collected_by_load_stream", "daily_decisions_stream", "latest_status_stream"]
