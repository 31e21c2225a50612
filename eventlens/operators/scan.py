"""Running aggregates over an ordered key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one
task.  When one user, order or hour holds a large share of all rows, that task
becomes the whole job.  :func:`running` splits each key's ordered rows into
buckets (a column that never decreases along the order, such as a time bucket
or ``seq`` div a constant).  It aggregates each bucket, carries the result of
all earlier (or later) buckets in with a window over the small per-bucket
table, and finishes inside each (key, bucket) group.  Every task then holds one
bucket of one key, whatever the key's share.

Supported aggregates are ``sum``, ``max`` and ``min``; ``max`` and ``min`` also
work on structs, which turns them into "previous row" and "next row" lookups
when the struct leads with the ordering columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``frame`` is ``before`` (rows strictly earlier in the order), ``upto``
    (earlier rows and this one), ``after`` (strictly later) or ``from`` (this
    row and later ones).
    """

    out: str
    value: Column
    how: str
    frame: str


def _combine(how: str, carried: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(carried, local)
    return F.least(carried, local)


def running(df: DataFrame, partition_by: list[str], order_by: list[Column],
            bucket: Column, specs: list[Running], fan_in: int = 4096) -> DataFrame:
    """Add one column per spec holding its running aggregate.

    A null in a ``partition_by`` column is a key like any other.  ``bucket`` must
    not decrease along ``order_by`` within a partition.  Without ``partition_by`` the
    bucket totals are carried in two levels of ``fan_in`` buckets, so no task
    ever orders more than the bucket table divided by ``fan_in``.
    """
    values = {f"_scan_v{i}": s.value for i, s in enumerate(specs)}
    base = df.withColumn(_BUCKET, bucket).withColumns(values)
    keys = [*partition_by, _BUCKET]

    per_bucket = base.groupBy(*keys).agg(
        *[_AGG[s.how](f"_scan_v{i}").alias(f"_scan_b{i}") for i, s in enumerate(specs)])
    if partition_by:
        carry = _carry(per_bucket, partition_by, _BUCKET, specs, "_scan_b")
    else:
        carry = _global_carry(per_bucket, specs, fan_in)
    # null keys are keys too, so the join must match null with null
    own = carry.select(*[F.col(k).alias(f"_scan_k_{k}") for k in keys], *[f"_scan_c{i}" for i in range(len(specs))])
    same = [F.col(k).eqNullSafe(F.col(f"_scan_k_{k}")) for k in keys]
    joined = base.join(own, same, "inner").drop(*[f"_scan_k_{k}" for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order_by)
    bounds = {
        "before": (Window.unboundedPreceding, -1),
        "upto": (Window.unboundedPreceding, Window.currentRow),
        "after": (1, Window.unboundedFollowing),
        "from": (Window.currentRow, Window.unboundedFollowing),
    }
    outs = {}
    for i, s in enumerate(specs):
        local = _AGG[s.how](f"_scan_v{i}").over(within.rowsBetween(*bounds[s.frame]))
        outs[s.out] = _combine(s.how, F.col(f"_scan_c{i}"), local)
    result = joined.withColumns(outs)
    drop = [_BUCKET, *values, *[f"_scan_c{i}" for i in range(len(specs))]]
    return result.drop(*drop)


def _frame(w, frame: str):
    if frame in ("before", "upto"):
        return w.rowsBetween(Window.unboundedPreceding, -1)
    return w.rowsBetween(1, Window.unboundedFollowing)


def _carry(table: DataFrame, partition_by: list[str], order_col: str, specs: list[Running],
           prefix: str) -> DataFrame:
    """Per row of ``table``, each spec's aggregate over the rows strictly before (or after) it."""
    w = (Window.partitionBy(*partition_by) if partition_by else Window).orderBy(order_col)
    carried = [_AGG[s.how](f"{prefix}{i}").over(_frame(w, s.frame)).alias(f"_scan_c{i}")
               for i, s in enumerate(specs)]
    return table.select(*partition_by, order_col, *carried)


def _global_carry(per_bucket: DataFrame, specs: list[Running], fan_in: int) -> DataFrame:
    """Carry-in per bucket with no partition key, in two levels.

    Buckets are grouped into blocks of ``fan_in``.  The block totals are
    carried first (one small ordered table), then each block carries its own
    buckets in parallel and adds the block's carry-in.
    """
    blocked = per_bucket.withColumn("_scan_block", F.floor(F.col(_BUCKET) / F.lit(fan_in)))
    block_totals = blocked.groupBy("_scan_block").agg(
        *[_AGG[s.how](f"_scan_b{i}").alias(f"_scan_k{i}") for i, s in enumerate(specs)])
    block_carry = _carry(block_totals, [], "_scan_block", specs, "_scan_k").select(
        "_scan_block", *[F.col(f"_scan_c{i}").alias(f"_scan_o{i}") for i in range(len(specs))])
    inner = _carry(blocked.withColumnRenamed(_BUCKET, "_scan_inner"), ["_scan_block"], "_scan_inner",
                   specs, "_scan_b").withColumnRenamed("_scan_inner", _BUCKET)
    joined = inner.join(block_carry, "_scan_block", "left")
    return joined.select(_BUCKET, *[
        _combine_outer(s.how, F.col(f"_scan_o{i}"), F.col(f"_scan_c{i}")).alias(f"_scan_c{i}")
        for i, s in enumerate(specs)])


def _combine_outer(how: str, outer: Column, inner: Column) -> Column:
    """Combine two carry-ins, keeping NULL when both are empty."""
    if how == "sum":
        return F.when(outer.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(outer, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    return F.greatest(outer, inner) if how == "max" else F.least(outer, inner)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-wide slices since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(seconds))


def seq_bucket(seq: str | Column, rows: int) -> Column:
    """Bucket number of an arrival offset: ``rows`` consecutive offsets per bucket."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(rows))
