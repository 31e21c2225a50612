"""Rankings that are revised while their windows are open.

Each micro-batch brings the new counts of the keys it changed.  Counts only
grow, so a key outside a window's ranking that did not change still has
enough keys above it: the new ranking comes from the old one and the changed
keys.  A changed key that enough changed ones are above can't be in it, so each
batch first stores the ranking of the changed keys alone.  The rest reads these
few rows, and the stream's state is updated once.  :class:`OpenRankings` keeps the rankings of the windows that can still
change as one small snapshot per batch, and each batch reads only the
snapshot before it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from eventlens.streaming.corrections import stored_schema
from eventlens.streaming.sinks import BatchTable


class OpenRankings:
    """``rank`` turns candidates (``window_end``, ``key``, ``count``) into ranking rows with the same columns and more."""

    def __init__(self, path: str, key: str, count: str, open_s: int, rank: Callable[[DataFrame], DataFrame]):
        """``open_s``: how far a window's end may lie behind the latest one while the window can still change."""
        self.snapshots, self.changed = BatchTable(path), BatchTable(f"{path}_changed")
        self.key, self.count, self.open_s, self.rank = key, count, open_s, rank

    def advance(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store the snapshot of this batch; returns the old and new rankings of the windows it touched."""
        spark = batch.sparkSession
        columns = ["window_end", self.key, self.count]
        leading = self.rank(batch.select(columns))
        schema = stored_schema(leading)
        self.changed.write(leading, batch_id)
        changed = self.changed.read_batch(spark, schema, batch_id).select(columns)
        old = (self.snapshots.read_batch(spark, schema, batch_id - 1) if self.snapshots.has(spark, batch_id - 1)
               else spark.createDataFrame([], schema)).drop("batch_id")
        touched = changed.select("window_end").distinct()
        before = old.join(touched, "window_end", "left_semi")
        candidates = changed.unionByName(before.select(columns)).groupBy("window_end", self.key).agg(F.max(self.count).alias(self.count))
        if not self.snapshots.has(spark, batch_id):
            rows = self.rank(candidates).unionByName(old.join(touched, "window_end", "left_anti"))
            latest = rows.agg(F.max("window_end").alias("latest"))
            still_open = F.col("window_end") >= F.col("latest") - F.expr(f"INTERVAL {self.open_s} SECONDS")
            # the latest end is one row
            self.snapshots.write(rows.join(F.broadcast(latest), still_open).drop("latest").coalesce(1), batch_id)
        return before, self.rank(candidates)


class ChangeLog:
    """``foreachBatch`` body: the additions and removals that a batch makes to the rankings."""

    def __init__(self, work_dir: str, rankings: OpenRankings):
        self.log = BatchTable(f"{work_dir}/output")
        self.rankings = rankings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.has(batch.sparkSession, batch_id):
            return
        old, new = self.rankings.advance(batch, batch_id)
        old = old.select(new.columns)
        changes = (old.exceptAll(new).withColumn("is_add", F.lit(False))
                   .unionByName(new.exceptAll(old).withColumn("is_add", F.lit(True))))
        self.log.write(changes, batch_id)


class RevisedRankings:
    """``foreachBatch`` body: the rankings of all touched windows, to be upserted by window and rank."""

    def __init__(self, work_dir: str, rankings: OpenRankings):
        self.table = BatchTable(f"{work_dir}/output")
        self.rankings = rankings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch.sparkSession, batch_id):
            return
        self.table.write(self.rankings.advance(batch, batch_id)[1], batch_id)
