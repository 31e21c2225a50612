"""Display text for monitoring screens and alert consoles.

Results stay typed columns; these helpers render them as text in a last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.timefmt import utc_text

# Separator line closing each leaderboard block: 21 '=' characters.
LEADERBOARD_RULE = "=" * 21


def leaderboard(ranked: DataFrame, line: Column, time_col: str = "window_end",
                rank_col: str = "rank") -> DataFrame:
    """One text block per window: a time line, one line per rank, a rule.

    ``ranked`` holds at most a handful of rows per window (a top-N), so
    gathering each window's lines into one array stays small.
    """
    lines = ranked.groupBy(time_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l"))))
        .alias("_lines"))
    body = F.transform(F.col("_lines"), lambda x: x["l"])
    head = F.concat(F.lit("time: "), utc_text(time_col))
    text = F.array_join(
        F.concat(F.array(head), body, F.array(F.lit(LEADERBOARD_RULE))), "\n")
    return lines.select(time_col, text.alias("text"))


def login_burst_message(fail_count: Column) -> Column:
    """Alert text of a burst of failed logins."""
    return F.concat(F.lit("login fail in 2s for "), fail_count.cast("string"), F.lit(" times."))


def blacklist_message(cap: int = 100) -> Column:
    """Alert text of a user clicking one ad over the daily cap."""
    return F.lit(f"click over {cap} times today")


def timeout_message(timeout_ts: Column) -> Column:
    """Alert text of an order left unpaid: the expiry as epoch milliseconds."""
    return F.concat(F.lit("timeout at "), F.unix_millis(timeout_ts).cast("string"))
