"""Structured Streaming: continuous ingest and continuously maintained results."""

from orderhouse.streaming.batches import BatchLog
from orderhouse.streaming.ingest import read_arrivals, read_staged, start_ingest
from orderhouse.streaming.quality import StreamingQualityCounts
from orderhouse.streaming.revenue import StreamingMonthlyRevenue

__all__ = [
    "BatchLog",
    "StreamingMonthlyRevenue",
    "StreamingQualityCounts",
    "read_arrivals",
    "read_staged",
    "start_ingest",
]
