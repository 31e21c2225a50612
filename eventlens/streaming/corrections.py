"""Corrections for rows that arrive behind the watermark.

A stateful stream can wait for stragglers only so long.  These jobs wait a few
seconds and leave later rows out.  A second query, :class:`Corrections`, notes
the keys of such rows in a stragglers table.  From then on it judges every key
in that table with the batch operator, over all of the key's stored rows,
whenever a batch holds rows of it.  :func:`corrected` reads the job's output
with the results of these keys replaced, so the outcome equals the batch
operator's however the input was cut and however late its rows came.

Only the keys of late rows are judged twice.  Their rows are found by a
semi join with the tagged rows that the job has stored anyway.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.streaming.sinks import BatchTable


def is_late(late_s: float) -> Column:
    """True for a tagged row at or before its arrival high-water mark less ``late_s``."""
    behind = F.unix_micros("ts") <= F.col("hw_us") - F.lit(int(late_s * MICROS))
    return F.coalesce(behind, F.lit(False))


def on_time(tagged: DataFrame, late_s: float) -> DataFrame:
    return tagged.where(F.col("_marker") | ~is_late(late_s))


class Corrections:
    """``foreachBatch`` body that judges late keys again, each batch exactly once."""

    def __init__(self, work_dir: str, keys: list[str], history: dict[str, tuple[str, str]],
                 judge: Callable[..., DataFrame], keyed: Callable[[DataFrame], DataFrame] | None = None):
        """``history`` gives the folder and schema of each table of tagged rows, in the order ``judge`` takes them.

        ``keyed`` adds key columns that are not stored.
        """
        self.keys = keys
        self.history = history
        self.judge = judge
        self.keyed = keyed or (lambda rows: rows)
        self.stragglers = BatchTable(f"{work_dir}/stragglers")
        self.results = BatchTable(f"{work_dir}/corrections")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.results.has(spark, batch_id):
            return
        self.stragglers.write(batch.where("late").select(self.keys).distinct(), batch_id)
        late = self.stragglers.read(spark).select(self.keys).distinct()
        touched = batch.select(self.keys).distinct().join(late, self.keys, "left_semi").persist()
        try:
            if not touched.isEmpty():
                rows = [self.keyed(BatchTable(folder).read(spark, schema).drop("batch_id").where(~F.col("_marker")))
                        .join(touched, self.keys, "left_semi")
                        for folder, schema in self.history.values()]
                # a key without results keeps a row of nulls, which still replaces what stood before
                self.results.write(touched.join(self.judge(*rows), self.keys, "left"), batch_id)
        finally:
            touched.unpersist()


def corrections_query(inputs: list[DataFrame], late_s: float, corrections: Corrections):
    """The stream writer that feeds ``corrections`` from one or more streams of tagged rows."""
    rows = [one.where(~F.col("_marker")).select(*corrections.keys, is_late(late_s).alias("late")) for one in inputs]
    return reduce(DataFrame.unionByName, rows).writeStream.foreachBatch(corrections)


def standing(spark: SparkSession, work_dir: str, keys: list[str], schema: str) -> tuple[DataFrame, DataFrame]:
    """The keys judged again so far, and the rows of their latest judgements (one row of nulls for none)."""
    table = BatchTable(f"{work_dir}/corrections")
    rows = table.read(spark, schema) if table.batch_ids(spark) else spark.createDataFrame([], schema)
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return latest.drop("batch_id"), rows.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def corrected(spark: SparkSession, output: DataFrame, work_dir: str, keys: list[str], present: str) -> DataFrame:
    """``output`` with the rows of keys that were judged again replaced by their latest judgement.

    ``present`` names a column that is never null in a real result row.
    """
    again, rows = standing(spark, work_dir, keys, stored_schema(output))
    return output.join(again, keys, "left_anti").unionByName(rows.where(F.col(present).isNotNull()))


def stored_schema(rows: DataFrame) -> str:
    """Schema of a batch table that holds ``rows``."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "batch_id"]
    return ", ".join([*fields, "batch_id bigint"])
