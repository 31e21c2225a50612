"""Page flow: URL hit counts in ten-minute windows sliding by five seconds, late lines and rankings.

The access log arrives out of order.  A watermark one second behind the
newest line decides when a window first reports.  A window then accepts
late lines for one more minute, reporting each as a revision.  A line too
late for every window it belongs to goes to the late-lines output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.text import leaderboard
from eventlens.functions.timefmt import MICROS
from eventlens.operators.lateness import with_high_water
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import Running, running, seq_bucket
from eventlens.operators.windows import floor_div, choose_method, leading_counts, range_sums, sliding_counts, window_end_of
from eventlens.sources.readers import read_access_log
from eventlens.sources.tables import load

SIZE_S, SLIDE_S, TOP = 600, 5, 5
DELAY_S, LATENESS_S = 1, 60
# A window fires when the watermark reaches its end less one millisecond.
FIRE_US = 1000


def page_counts(access: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Requests per URL and window: ``window_start, window_end, url, hits``; every valid line counts."""
    return sliding_counts(access.select("url", "ts"), ["url"], size_s, slide_s, "hits")


def hot_pages(access: DataFrame, n: int = TOP, size_s: int = SIZE_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` URLs per window by hits, ties by URL in binary order."""
    leading = leading_counts(access, "url", size_s, slide_s, n, "hits")
    ranked = top_n(leading, ["window_end"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "url", "hits")


def page_leaderboard_text(ranking: DataFrame) -> DataFrame:
    """Each window's top URLs as one text block: ``window_end, text``."""
    line = F.concat(F.lit("Top"), F.col("rank").cast("string"), F.lit(": url="), F.col("url"),
                    F.lit(" hits="), F.col("hits").cast("string"))
    return leaderboard(ranking, line)


def _window_range(size_s: int, slide_s: int):
    """First and last window index (start = index * slide) of the windows holding ``ts``."""
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    t = F.unix_micros("ts")
    return floor_div(t - F.lit(size_us), slide_us) + 1, floor_div(t, slide_us)


def _first_index_after(bound_us, slide_us: int, size_us: int):
    """Smallest window index whose end exceeds ``bound_us``."""
    return floor_div(bound_us - F.lit(size_us), slide_us) + 1


def classify_lateness(access: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S,
                      delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """Per line, the window-index ranges where it is on time and where it is a revision.

    A line is on time in a window ending at ``e`` when it has no earlier line
    or ``m - delay < e - 1 ms``, with ``m`` the greatest earlier ``ts``.  It
    is a revision there when ``m - delay < e - 1 ms + lateness``.  Both
    conditions hold on a suffix of the line's windows, so two indices
    describe them: ``on_lo`` (first on-time window) and ``rev_lo`` (first
    window not ignored), with ``hi`` the last window.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    lo, hi = _window_range(size_s, slide_s)
    marked = with_high_water(access)
    m = F.col("hw_us") - F.lit(delay_s * MICROS)
    # e - 1 ms > m - delay  <=>  e > m - delay + 1 ms
    on_lo = F.when(F.col("hw_us").isNull(), lo).otherwise(
        F.greatest(lo, _first_index_after(m + F.lit(FIRE_US), slide_us, size_us)))
    rev_lo = F.when(F.col("hw_us").isNull(), lo).otherwise(
        F.greatest(lo, _first_index_after(m + F.lit(FIRE_US - lateness_s * MICROS), slide_us, size_us)))
    return marked.withColumns({"w_lo": lo, "w_hi": hi, "on_lo": on_lo, "rev_lo": rev_lo})


def _end_of(index_col, size_s: int, slide_s: int):
    return F.timestamp_micros(index_col * F.lit(slide_s * MICROS) + F.lit(size_s * MICROS))


def _lateness_parts(access: DataFrame, size_s: int, slide_s: int, delay_s: int, lateness_s: int) -> tuple[DataFrame, DataFrame]:
    """On-time counts per URL and window index ``_w``, and one row per (revising line, window)."""
    lines = classify_lateness(access, size_s, slide_s, delay_s, lateness_s)
    # On-time counts: lines sharing (url, first on-time window, last window) are
    # counted once before spreading over their windows.
    on_time = range_sums(
        lines.where(F.col("on_lo") <= F.col("w_hi"))
        .groupBy("url", "on_lo", "w_hi").agg(F.count(F.lit(1)).alias("_n")),
        ["url"], F.col("on_lo"), F.col("w_hi"), {"on_time": F.col("_n")},
        choose_method(["url"], size_s // slide_s), chunk=8 * (size_s // slide_s))
    revisions = (lines.where(F.col("rev_lo") < F.least(F.col("on_lo"), F.col("w_hi") + 1))
                 .select("url", "seq", F.explode(F.sequence(
                     "rev_lo", F.least(F.col("on_lo"), F.col("w_hi") + 1) - 1)).alias("_w")))
    return on_time, revisions


def page_counts_with_lateness(access: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S,
                              delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """Every count a windowed URL counter emits: ``window_end, url, revision, hits``.

    Revision 0 is the on-time count; revision k adds the k-th late-but-allowed
    line by arrival order.
    """
    on_time, revisions = _lateness_parts(access, size_s, slide_s, delay_s, lateness_s)
    numbered = running(revisions, ["url", "_w"], [F.col("seq")], seq_bucket("seq", 1 << 20),
                       [Running("revision", F.lit(1), "sum", "upto")])
    revised = (numbered.join(on_time, ["url", "_w"], "left")
               .select(_end_of(F.col("_w"), size_s, slide_s).alias("window_end"), "url",
                       F.col("revision").cast("int").alias("revision"),
                       (F.coalesce("on_time", F.lit(0)) + F.col("revision")).cast("bigint").alias("hits")))
    first = on_time.select(_end_of(F.col("_w"), size_s, slide_s).alias("window_end"), "url",
                           F.lit(0).cast("int").alias("revision"),
                           F.col("on_time").cast("bigint").alias("hits"))
    return first.unionByName(revised)


def _revised_rankings(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Rankings after every revision, from a stream sorted by window and revision; only ``n`` URLs are kept in between."""
    out, window, top = [], None, {}
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("_w", "revision", "url", "hits")]))
    for (w, revision), changed in groupby(rows, key=lambda row: row[:2]):
        top = top if w == window else {}
        window = w
        top.update((url, hits) for _, _, url, hits in changed)
        top = dict(sorted(top.items(), key=lambda entry: (-entry[1], entry[0]))[:n])
        out += [(w, revision, rank, url, hits) for rank, (url, hits) in enumerate(top.items(), 1)]
        if len(out) > 10_000:
            yield _ranking_batch(out)
            out = []
    if out:
        yield _ranking_batch(out)


def _ranking_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"_w": pa.int64(), "revision": pa.int32(), "rank": pa.int32(), "url": pa.string(), "hits": pa.int64()}
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))


def page_revision_rankings(access: DataFrame, n: int = TOP, size_s: int = SIZE_S, slide_s: int = SLIDE_S,
                           delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """Every window's top URLs as first published and after each revising line: ``window_end, revision, rank, url, hits``.

    A revision raises one URL by one line, so the ranking after it is found among the ranking before it and
    that URL.  A task passes through the revisions of its windows in order and keeps one ranking.
    """
    on_time, revisions = _lateness_parts(access, size_s, slide_s, delay_s, lateness_s)
    order, bucket = [F.col("seq")], seq_bucket("seq", 1 << 20)
    of_url = running(revisions, ["url", "_w"], order, bucket, [Running("more", F.lit(1), "sum", "upto")])
    numbered = running(of_url, ["_w"], order, bucket, [Running("revision", F.lit(1), "sum", "upto")])
    revised = (numbered.join(on_time, ["url", "_w"], "left")
               .select("_w", F.col("revision").cast("int").alias("revision"), "url", (F.coalesce("on_time", F.lit(0)) + F.col("more")).alias("hits")))
    first = top_n(on_time, ["_w"], [F.desc("on_time"), F.asc("url")], n).select("_w", F.lit(0).alias("revision"), "url", F.col("on_time").alias("hits"))
    rows = first.unionByName(revised).withColumn("hits", F.col("hits").cast("bigint"))
    rankings = (rows.repartition("_w").sortWithinPartitions("_w", "revision")
                .mapInArrow(lambda batches: _revised_rankings(batches, n), "_w BIGINT, revision INT, rank INT, url STRING, hits BIGINT"))
    return rankings.select(_end_of(F.col("_w"), size_s, slide_s).alias("window_end"), "revision", "rank", "url", "hits")


def late_events(access: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S,
                delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """Lines too late for every window holding them: ``seq, ip, user_id, ts, method, url``."""
    lines = classify_lateness(access, size_s, slide_s, delay_s, lateness_s)
    return lines.where(F.col("rev_lo") > F.col("w_hi")).select(
        "seq", "ip", "user_id", "ts", "method", "url")


def counted_page_counts(access: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S,
                        delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """Final per-window URL counts once every allowed late line is in: ``window_start, window_end, url, hits``."""
    lines = classify_lateness(access, size_s, slide_s, delay_s, lateness_s)
    counts = range_sums(
        lines.where(F.col("rev_lo") <= F.col("w_hi"))
        .groupBy("url", "rev_lo", "w_hi").agg(F.count(F.lit(1)).alias("_n")),
        ["url"], F.col("rev_lo"), F.col("w_hi"), {"hits": F.col("_n")},
        choose_method(["url"], size_s // slide_s), chunk=8 * (size_s // slide_s))
    start = F.col("_w") * F.lit(slide_s * MICROS)
    return counts.select(F.timestamp_micros(start).alias("window_start"),
                         _end_of(F.col("_w"), size_s, slide_s).alias("window_end"), "url",
                         F.col("hits").cast("bigint").alias("hits"))


def page_unique_visitors(access: DataFrame, hour_s: int = 3600) -> DataFrame:
    """Distinct client addresses and requests per URL and clock hour."""
    return (access.select("url", "ip", window_end_of("ts", hour_s).alias("window_end"))
            .groupBy("window_end", "url")
            .agg(F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("requests")))


def _access(spark: SparkSession, folder: str) -> DataFrame:
    return read_access_log(load(spark, folder, "access_log"))


def run_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    return page_counts(_access(spark, folder))


def run_hot_pages(spark: SparkSession, folder: str) -> DataFrame:
    return hot_pages(_access(spark, folder))


def run_page_counts_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return page_counts_with_lateness(_access(spark, folder))


def run_late_events(spark: SparkSession, folder: str) -> DataFrame:
    return late_events(_access(spark, folder))


def run_page_leaderboard_text(spark: SparkSession, folder: str) -> DataFrame:
    return page_leaderboard_text(hot_pages(_access(spark, folder)))


def run_page_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return page_unique_visitors(_access(spark, folder))


def run_page_revision_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return page_revision_rankings(_access(spark, folder))
