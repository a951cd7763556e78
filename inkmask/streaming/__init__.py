"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, and returns a :class:`StreamJob`. Late rows are never
dropped, and results are independent of arrival order, batch boundaries and restarts.
"""

from inkmask.streaming.job import StreamJob, read_stream
from inkmask.streaming.model_join import mask_with_model_stream
from inkmask.streaming.monitoring import count_daily_labels, watch_leaks
from inkmask.streaming.redaction import redact_feed, redact_file_stream, upsert_feed

__all__ = [
    "StreamJob",
    "count_daily_labels",
    "mask_with_model_stream",
    "read_stream",
    "redact_feed",
    "redact_file_stream",
    "upsert_feed",
    "watch_leaks",
]
