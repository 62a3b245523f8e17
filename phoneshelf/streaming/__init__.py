"""Structured Streaming jobs that consume the message topic.

Each job takes ``(spark, data_dir, out_dir, source, progress_dir, run_seconds)``, processes the
messages that have arrived since its last run with the same locations, and stops. If ``run_seconds``
is set, it keeps consuming for that long. ``source`` is the path of a message log or
``kafka://host:port/topic``, and defaults to the log in ``data_dir``. The output and its checkpoint
are coupled: to reprocess from scratch, use a new location for both.
"""

from phoneshelf.streaming.dashboards import stream_daily_brand_prices, stream_top_brands
from phoneshelf.streaming.scoring import stream_predict_prices
from phoneshelf.streaming.staging import stage_raw_messages, stream_drop_repeats

__all__ = [
    "stage_raw_messages",
    "stream_daily_brand_prices",
    "stream_drop_repeats",
    "stream_predict_prices",
    "stream_top_brands",
]
