"""adpulse: ad impression and click analytics on Spark.

Attributes clicks to impressions, computes exact click-through rate by
campaign and engagement by device over event-time windows, and keeps the
stored metric tables clean, for batch backfills and Structured Streaming
alike.
"""

__version__ = "0.1.0"
