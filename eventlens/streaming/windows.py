"""Streaming window counts over tagged rows.

A tagged row counts in a window when it has no earlier row or its arrival
high-water mark ``hw_us`` lies before the window's end (less an allowed
lateness).  Rows are exploded to the ends of their windows, the rows that
count are kept, and the watermark is set on ``window_end`` with a delay of
the window size plus the allowed lateness.  A row's window ends exceed its
event time by at most the window size, so a window is evicted only after a
later-arriving row has passed its end.  No row that should still count can
be behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.operators.windows import floor_div, window_ends_of


def exploded_windows(tagged: DataFrame, size_s: int, slide_s: int, columns: list[str],
                     allowed_us: int = 0) -> DataFrame:
    """One row per (tagged row, window that still accepts it), with a watermark on ``window_end``.

    A row counts in a window ending at ``e`` when ``hw_us < e + allowed_us``.
    End-of-input markers pass through so that they move the watermark.
    """
    rows = tagged.select(*columns, "hw_us", "_marker",
                         F.explode(window_ends_of("ts", size_s, slide_s)).alias("_end"))
    counts_here = (F.col("_marker") | F.col("hw_us").isNull()
                   | (F.col("hw_us") < F.col("_end") + F.lit(allowed_us)))
    delay_s = size_s + allowed_us // MICROS + 1
    return (rows.where(counts_here)
            .withColumn("window_end", F.timestamp_micros("_end"))
            .withWatermark("window_end", f"{delay_s} seconds"))


def window_counts(tagged: DataFrame, keys: list[str], size_s: int, slide_s: int, count_col: str,
                  keep: Column | None = None, keep_columns: tuple[str, ...] = (),
                  allowed_us: int = 0, append: bool = True) -> DataFrame:
    """Streaming counts per (window, keys) of the tagged rows that ``keep`` selects.

    ``keep_columns`` names the extra columns ``keep`` reads.  In append mode
    the end-of-input markers stay in the aggregate.  A filter on them would
    be pushed below the watermark and stop them moving it, and their own
    far-future windows never close, so they are never emitted.
    """
    rows = exploded_windows(tagged, size_s, slide_s, [*keys, *keep_columns], allowed_us)
    marker = F.col("_marker")
    if append:
        rows = rows.where(marker | keep) if keep is not None else rows
    else:
        rows = rows.where(~marker & keep) if keep is not None else rows.where(~marker)
    counts = rows.groupBy("window_end", *keys).agg(F.count(F.lit(1)).alias(count_col))
    return counts.select((F.col("window_end") - F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_start"),
                         "window_end", *keys, count_col)


def window_contributions(tagged: DataFrame, keys: list[str], size_s: int, slide_s: int,
                         keep: Column | None = None, allowed_us: int = 0) -> DataFrame:
    """Partial counts of one batch of tagged rows: ``*keys, _marker, k_lo, k_hi, n``.

    Each row counts in the windows with index ``k_lo..k_hi`` (start = index *
    slide): those holding its event time whose end, plus ``allowed_us``, is
    after its high-water mark.  Rows sharing a key and a range are counted
    once here, in the batch stage, so the stream explodes groups rather than
    rows.  End-of-input markers are kept as their own groups.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    t = F.unix_micros("ts")
    lo = floor_div(t - F.lit(size_us), slide_us) + 1
    hi = floor_div(t, slide_us)
    counted_from = floor_div(F.col("hw_us") - F.lit(size_us + allowed_us), slide_us) + 1
    k_lo = F.when(F.col("hw_us").isNull(), lo).otherwise(F.greatest(lo, counted_from))
    rows = tagged.where(F.col("_marker") | keep) if keep is not None else tagged
    groups = rows.groupBy(*keys, "_marker", k_lo.alias("k_lo"), hi.alias("k_hi")).agg(
        F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("k_lo") <= F.col("k_hi"))


def contribution_counts(contributions: DataFrame, keys: list[str], size_s: int, slide_s: int,
                        count_col: str, allowed_us: int = 0, append: bool = True) -> DataFrame:
    """Streaming window counts from :func:`window_contributions`.

    The watermark rule is that of :func:`exploded_windows`.  In append mode
    marker groups stay in the aggregate and never close; in update mode they
    are dropped first, since every changed group is emitted.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    if not append:
        contributions = contributions.where(~F.col("_marker"))
    rows = contributions.select(*keys, "n", F.explode(F.sequence("k_lo", "k_hi")).alias("_k"))
    delay_s = size_s + allowed_us // MICROS + 1
    rows = (rows.withColumn("window_end", F.timestamp_micros(F.col("_k") * F.lit(slide_us) + F.lit(size_us)))
            .withWatermark("window_end", f"{delay_s} seconds"))
    counts = rows.groupBy("window_end", *keys).agg(F.sum("n").cast("bigint").alias(count_col))
    return counts.select((F.col("window_end") - F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_start"),
                         "window_end", *keys, count_col)
