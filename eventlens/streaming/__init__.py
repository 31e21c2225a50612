"""Structured Streaming jobs.

Each job is built from two queries:

* :mod:`eventlens.streaming.arrival` reads a raw log stream in arrival order.
  In ``foreachBatch`` it sets rejected rows aside and tags every valid row
  with its arrival high-water mark (the greatest event time of all earlier
  rows).  The tagged rows go to a table under the shared checkpoint folder.
* A native Structured Streaming query reads the tagged table, decides
  per row which windows still accept it, and aggregates with a watermark on
  ``window_end``, writing through exactly-once sinks (:mod:`eventlens.streaming.sinks`).

Splitting the work this way makes every result independent of how the input
was cut into micro-batches.  The high-water mark is computed per row, not per
batch, so a replay with a different trigger gives the same rows.
"""
