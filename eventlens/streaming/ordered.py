"""Per-key replay in event-time order inside a stream, for sequence detectors.

Rows of one key arrive in several batches.  :func:`ordered_detector` keeps
each key's rows in its state (:mod:`eventlens.streaming.keyed`) until the
watermark passes them.  No row that is still on time can
then sort before them, so they are handed, in (ts, seq) order, to a small
per-key state machine.  The watermark is the greatest event time of earlier
batches less ``delay_s``.  A row at or before its own high-water mark less
``late_s`` is dropped as late (``None``: never).  The same delay makes every on-time row
arrive after the rows it may precede.  Event-time timeouts call the key
again when its buffer or a pending deadline can be released.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from eventlens.streaming.keyed import keyed_states

MICROS = 1_000_000

# A step takes the machine's state (a dict) and the released events (dicts
# with ts_us, seq and the payload columns, in (ts, seq) order), plus the
# watermark in microseconds.  It returns the new state, output rows (dicts)
# and the earliest deadline in microseconds it still waits for, or None.
Step = Callable[[dict, list, int], tuple[dict, list, int | None]]


def ordered_detector(tagged: DataFrame | list[DataFrame], key: str | list[str], payload: list[str], step: Step,
                     output_schema: str, late_s: float | None, delay_s: int) -> DataFrame:
    """Run ``step`` over each key's on-time rows in (ts, seq) order; returns its output rows.

    Several inputs each keep a watermark of their own.  The slowest counts (Spark's default policy), so an
    input that runs ahead or ends early never closes what another may still complete.

    The state function and ``step`` are shipped to the Python workers by
    value, so executors need only PySpark, pandas and the standard library.
    """
    for module in {__name__, step.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    keys = [key] if isinstance(key, str) else list(key)
    base = [*keys, "seq", "ts", "hw_us", "_marker"]
    cols = [*base, *[p for p in payload if p not in base]]
    inputs = [tagged] if isinstance(tagged, DataFrame) else tagged
    rows = reduce(DataFrame.unionByName, [
        one.select(*cols).withColumn("ts_us", F.unix_micros("ts")).withWatermark("ts", f"{delay_s} seconds")
        for one in inputs])
    late_us = None if late_s is None else int(late_s * MICROS)

    def judge(state, events: list, watermark_us: int, expired: bool):
        machine, pending = state or ({}, [])
        pending = pending + [e for e in events if late_us is None or e["hw_us"] is None or e["ts_us"] > e["hw_us"] - late_us]
        ready = sorted((e for e in pending if e["ts_us"] <= watermark_us), key=lambda e: (e["ts_us"], e["seq"]))
        pending = [e for e in pending if e["ts_us"] > watermark_us]
        machine, outputs, deadline = step(machine, ready, watermark_us)
        waits = [e["ts_us"] for e in pending] + ([deadline] if deadline is not None else [])
        return (machine, pending) if waits or machine else None, outputs, min(waits, default=None)

    return keyed_states(rows, keys, ["ts_us", "seq", "hw_us", *[p for p in payload if p != "hw_us"]], judge, output_schema)


def to_timestamp_us(us: int) -> pd.Timestamp:
    return pd.Timestamp(us, unit="us")
