"""Epoch-aligned tumbling and sliding event-time windows.

Sliding windows are counted by panes.  Rows are first counted per pane of
``gcd(size, slide)``, a partial aggregate that shrinks the data before any
shuffle.  Each pane count then reaches the ``size / slide`` windows that
cover it, either by a sweep over change points or by spreading it over
those windows (:func:`range_sums`).  Catalyst's ``F.window`` instead plans
one ``Expand`` projection per overlapping window for every input row: 720
per row for an hour sliding by five seconds.  Panes do that work once per
(key, pane), and the number of panes is bounded by the time span, not by the
row count.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.operators.ranking import leading_in_ranges
from eventlens.operators.scan import Running, running


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def window_end_of(ts: str | Column, size_s: int) -> Column:
    """End of the epoch-aligned tumbling window of ``size_s`` seconds holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    us = size_s * MICROS
    return F.timestamp_micros((floor_div(F.unix_micros(col), us) + 1) * F.lit(us))


def window_start_of(ts: str | Column, size_s: int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    us = size_s * MICROS
    return F.timestamp_micros(floor_div(F.unix_micros(col), us) * F.lit(us))


def window_ends_of(ts: str | Column, size_s: int, slide_s: int) -> Column:
    """Array of the ends (epoch microseconds) of every sliding window holding ``ts``.

    Windows start at multiples of ``slide_s`` and are half-open, so a row at
    ``t`` lies in the windows starting in ``(t - size, t]``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    t = F.unix_micros(col)
    hi = floor_div(t, slide_us)
    lo = floor_div(t - F.lit(size_us), slide_us) + 1
    return F.transform(F.sequence(lo, hi), lambda k: k * F.lit(slide_us) + F.lit(size_us))


def _pane_sums(df: DataFrame, keys: list[str], pane_us: int, measures: dict[str, Column],
               ts: str) -> DataFrame:
    t = F.unix_micros(F.col(ts))
    names = list(measures)
    return (df.select(*keys, floor_div(t, pane_us).alias("_pane"),
                      *[measures[m].cast("bigint").alias(m) for m in names])
            .groupBy(*keys, "_pane").agg(*[F.sum(m).alias(m) for m in names]))


def _covering(size_us: int, slide_us: int, pane_us: int):
    """First and last window index (start = index * slide) covering a pane."""
    pane_start = F.col("_pane") * F.lit(pane_us)
    pane_end = pane_start + F.lit(pane_us)
    # Window k starts at k * slide and covers the pane when
    # k * slide <= pane_start and k * slide + size >= pane_end.
    hi = floor_div(pane_start, slide_us)
    lo = floor_div(pane_end - F.lit(size_us) + F.lit(slide_us - 1), slide_us)
    return lo, hi


def _finish(sums: DataFrame, keys: list[str], names: list[str], size_us: int, slide_us: int) -> DataFrame:
    start = F.col("_w") * F.lit(slide_us)
    return sums.select(
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(size_us)).alias("window_end"),
        *keys, *[F.col(m).cast("bigint").alias(m) for m in names])


SWEEP_MIN_OVERLAP = 24


def constant_ranges(df: DataFrame, keys: list[str], lo: Column, hi: Column, measures: dict[str, Column],
                    chunk: int = 4096) -> DataFrame:
    """Each key's sums of ``measures`` over the integer indices, as ranges in which they don't change.

    Every row counts at the indices ``lo..hi``.  Returns ``*keys, _w, _next, *measures``: the sums hold from ``_w``
    to before ``_next``.  Indices that no row reaches are in no range.
    """
    names = list(measures)
    rows = "_rows"
    cols = [*names, rows]
    values = {**{m: measures[m].cast("bigint") for m in names}, rows: F.lit(1).cast("bigint")}
    delta = F.explode(F.array(
        F.struct(lo.alias("_w"), *[values[m].alias(m) for m in cols]),
        F.struct((hi + 1).alias("_w"), *[(-values[m]).alias(m) for m in cols])))
    changes = (df.select(*keys, delta.alias("_d")).select(*keys, "_d.*")
               .groupBy(*keys, "_w").agg(*[F.sum(m).alias(m) for m in cols]))
    levels = running(changes, keys, [F.col("_w")], F.floor(F.col("_w") / F.lit(chunk)),
                     [*[Running(f"_lv{i}", F.col(m), "sum", "upto") for i, m in enumerate(cols)],
                      Running("_next", F.col("_w"), "min", "after")])
    live = levels.where(F.col(f"_lv{len(cols) - 1}") > 0)
    return live.select(*keys, "_w", "_next", *[F.col(f"_lv{i}").alias(m) for i, m in enumerate(names)])


def range_sums(df: DataFrame, keys: list[str], lo: Column, hi: Column, measures: dict[str, Column],
               method: str = "sweep", chunk: int = 4096) -> DataFrame:
    """Add each row's ``measures`` to every integer index ``lo..hi`` of its key.

    Returns ``*keys, _w, *measures`` for each index that at least one row
    reaches.

    ``sweep`` turns each row into two change points: the row enters at
    ``lo`` and leaves after ``hi``.  A running sum over each key's change
    points, bucketed by ``chunk`` indices
    (:func:`eventlens.operators.scan.running`), gives the level between
    consecutive change points.  Each constant stretch is expanded into its
    output rows in the last stage.  Only the change points are shuffled, so
    the shuffle does not grow with the range length.  ``spread`` explodes
    every row over its range and sums per index; with its partial
    aggregate it is cheaper when ranges are short or there are no keys.
    """
    names = list(measures)
    if method == "spread":
        spread = df.select(*keys, F.explode(F.sequence(lo, hi)).alias("_w"),
                           *[measures[m].cast("bigint").alias(m) for m in names])
        return spread.groupBy(*keys, "_w").agg(*[F.sum(m).alias(m) for m in names])
    ranges = constant_ranges(df, keys, lo, hi, measures, chunk)
    return ranges.select(*keys, F.explode(F.sequence(F.col("_w"), F.col("_next") - 1)).alias("_w"), *names)


def choose_method(keys: list[str], overlap: int) -> str:
    """Sweep for keyed, high-overlap windows; spread otherwise (see :func:`range_sums`)."""
    return "sweep" if keys and overlap >= SWEEP_MIN_OVERLAP else "spread"


def sliding_sums(df: DataFrame, keys: list[str], size_s: int, slide_s: int,
                 measures: dict[str, Column], ts: str = "ts", method: str = "auto") -> DataFrame:
    """Sums of ``measures`` per (window, keys) for windows of ``size_s`` seconds every ``slide_s``.

    Output columns: ``window_start, window_end, *keys, *measures`` as BIGINT;
    only windows holding at least one row appear.  Rows are first summed per
    (key, pane); each pane then contributes to the window indices covering
    it through :func:`range_sums`.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    pane_us = gcd(size_us, slide_us)
    overlap = size_us // slide_us
    if method == "auto":
        method = choose_method(keys, overlap)
    names = list(measures)
    panes = _pane_sums(df, keys, pane_us, measures, ts)
    lo, hi = _covering(size_us, slide_us, pane_us)
    sums = range_sums(panes, keys, lo, hi, {m: F.col(m) for m in names}, method,
                      chunk=8 * max(1, overlap))
    return _finish(sums, keys, names, size_us, slide_us)


def leading_counts(df: DataFrame, key: str, size_s: int, slide_s: int, n: int, count_col: str = "count",
                   ts: str = "ts") -> DataFrame:
    """:func:`sliding_counts` of the keys that may be among the ``n`` most frequent of a window, and few others.

    Ties go to the smaller key.  Counts are ranked as ranges of windows, so those of all other keys are never
    expanded into rows.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    panes = _pane_sums(df, [key], gcd(size_us, slide_us), {count_col: F.lit(1)}, ts)
    lo, hi = _covering(size_us, slide_us, gcd(size_us, slide_us))
    ranges = constant_ranges(panes, [key], lo, hi, {count_col: F.col(count_col)}, chunk=8 * max(1, size_us // slide_us))
    return _finish(leading_in_ranges(ranges, key, count_col, n), [key], [count_col], size_us, slide_us)


def sliding_counts(df: DataFrame, keys: list[str], size_s: int, slide_s: int,
                   count_col: str = "count", ts: str = "ts", method: str = "auto") -> DataFrame:
    """Rows per (window, keys): ``window_start, window_end, *keys, count_col``."""
    return sliding_sums(df, keys, size_s, slide_s, {count_col: F.lit(1)}, ts, method)


def tumbling(df: DataFrame, size_s: int, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    return df.withColumns({"window_start": window_start_of(ts, size_s),
                           "window_end": window_end_of(ts, size_s)})
