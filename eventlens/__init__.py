"""eventlens: event-time analytics on shop logs, written as Spark DataFrame jobs.

The library turns raw click, access, marketing, ad, login, order and receipt logs
into sliding-window counts, top-N rankings, visitor counts, fraud caps, login
alerts, order settlement and payment reconciliation.  Every function takes and
returns DataFrames, so the same code runs on a laptop and on a cluster; the
streaming jobs in :mod:`eventlens.streaming` wrap the same operators with
Structured Streaming.
"""

__version__ = "0.1.0"
