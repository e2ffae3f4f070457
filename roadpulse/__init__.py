"""roadpulse: road-traffic event analytics on Apache Spark.

Jam and alert records are captured from live-map responses, published as JSON
topic messages, decoded, deduplicated, filtered and counted in event-time
windows, and kept in raw document collections, keyed history tables and
windowed statistics. Every transform is a DataFrame -> DataFrame function, so
the same logic serves batch backfills and Structured Streaming jobs.
"""

from roadpulse.feeds import ALERTS, JAMS, Feed

__all__ = ["ALERTS", "JAMS", "Feed"]
