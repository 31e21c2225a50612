"""Joins of payments with receipts: a time-bounded interval join and a one-to-one reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.timefmt import MICROS


def _bin(us: Column, width_us: int) -> Column:
    return F.floor(us / F.lit(width_us))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  lower_s: float, upper_s: float, left_ts: str, right_ts: str) -> DataFrame:
    """All pairs with equal keys and ``left_ts + lower_s <= right_ts <= left_ts + upper_s``.

    Both ends are inclusive.  The join key is ``key`` plus a time bin of the
    interval's width, and each left row goes to the (at most two) bins its
    interval touches.  A key holding a large share of both sides is thus cut
    into many small time slices instead of one huge sort-merge group.
    """
    lo_us, hi_us = int(lower_s * MICROS), int(upper_s * MICROS)
    width = max(hi_us - lo_us, 1)
    lt = F.unix_micros(F.col(left_ts))
    l_binned = left.withColumn("_bin", F.explode(F.sequence(
        _bin(lt + F.lit(lo_us), width), _bin(lt + F.lit(hi_us), width))))
    r_binned = right.withColumn("_bin", _bin(F.unix_micros(F.col(right_ts)), width))
    rt = F.unix_micros(r_binned[right_ts])
    lts = F.unix_micros(l_binned[left_ts])
    cond = ((l_binned[left_key] == r_binned[right_key]) & (l_binned["_bin"] == r_binned["_bin"])
            & (rt >= lts + F.lit(lo_us)) & (rt <= lts + F.lit(hi_us)))
    return l_binned.join(r_binned, cond, "inner").drop(l_binned["_bin"]).drop(r_binned["_bin"])
