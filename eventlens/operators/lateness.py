"""Arrival-order lateness: how far behind the newest earlier row each row arrives.

Stream processors judge a row against a watermark: the greatest event time of
the rows that arrived before it, less an allowed delay.  Replaying a log in
arrival order (``seq``) gives each row that high-water mark exactly, as an
exclusive running maximum of ``ts`` over ``seq``.  The running maximum is
computed with :func:`eventlens.operators.scan.running`, bucketed by ``seq``,
so it never funnels the whole log through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.operators.scan import Running, running, seq_bucket

ROWS_PER_BUCKET = 1 << 17


def with_high_water(df: DataFrame, out: str = "hw_us", ts: str = "ts", seq: str = "seq",
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the greatest ``ts`` (epoch microseconds) among rows with a smaller ``seq``.

    It is NULL for the first row.
    """
    return running(df, [], [F.col(seq)], seq_bucket(seq, rows_per_bucket),
                   [Running(out, F.unix_micros(F.col(ts)), "max", "before")])
