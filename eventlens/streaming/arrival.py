"""Arrival tagging: the first stage of every streaming job.

The stage reads a raw log stream whose micro-batches follow arrival order
(``seq``).  Each batch is split into valid rows and rejected rows (the
quarantine).  Every valid row gets ``hw_us``, the greatest event time in
epoch microseconds of the valid rows that arrived before it.  Inside a batch
that is a bucketed running maximum over ``seq``
(:func:`eventlens.operators.lateness.with_high_water`); across batches it is
carried in a one-row-per-batch state table.  Tagged rows, rejects and the
state go through :class:`eventlens.streaming.sinks.BatchTable`, so a replayed
batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.operators.lateness import with_high_water
from eventlens.streaming.sinks import BatchTable

# Event time of the end-of-input marker rows: far beyond any real event.
END_OF_INPUT_TS = "2200-01-01 00:00:00"
#: Files of every tagging batch.  The next stage reads so many per micro-batch, each in a task of its own.
FILES = 16


def in_files(rows: DataFrame) -> DataFrame:
    """Deal the rows of a tagging batch over exactly ``FILES`` files.

    Spark writes no file for an empty task, so each file also gets a marker row without values, which counts
    nowhere.  The next stage reads files by age and thus takes whole batches in arrival order.
    """
    blank = [(F.lit(True) if f.name == "_marker" else F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema.fields]
    blanks = rows.sparkSession.range(FILES).select(*blank, F.col("id").cast("int").alias("_file"))
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.lit(FILES)).cast("int"))
    return dealt.unionByName(blanks).repartitionById(FILES, "_file").drop("_file")


class ArrivalTagger:
    """``foreachBatch`` body that tags valid rows with their arrival high-water mark."""

    def __init__(self, reader: Callable[[DataFrame], DataFrame], work_dir: str,
                 rejects: Callable[[DataFrame], DataFrame] | None = None,
                 shape: Callable[[DataFrame], DataFrame] | None = None):
        self.reader = reader
        self.rejects = rejects
        self.shape = shape
        self.tagged = BatchTable(f"{work_dir}/tagged")
        self.state = BatchTable(f"{work_dir}/high_water")
        self.quarantine = BatchTable(f"{work_dir}/quarantine")
        self.closed = BatchTable(f"{work_dir}/closed")

    def _previous(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return None
        row = (self.state.read(spark, "hw_us BIGINT, batch_id BIGINT")
               .where(F.col("batch_id") < batch_id).agg(F.max("hw_us")).first())
        return row[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.state.has(spark, batch_id):
            return
        if self.closed.exists(spark):
            raise ValueError("The input of this run has ended; start further input with a new work folder.")
        prev = self._previous(spark, batch_id)
        valid = self.reader(batch)
        inside = with_high_water(valid, "_hw")
        hw = F.col("_hw") if prev is None else F.greatest(F.col("_hw"), F.lit(prev))
        tagged = inside.withColumn("hw_us", hw).drop("_hw").withColumn("_marker", F.lit(False))
        if self.shape is not None:
            tagged = self.shape(tagged)
        self.tagged.write(in_files(tagged), batch_id)
        if self.rejects is not None:
            self.quarantine.write(self.rejects(batch), batch_id)
        batch_max = valid.agg(F.max(F.unix_micros("ts")).alias("m"))
        new_hw = batch_max.select(
            (F.col("m") if prev is None else F.greatest(F.col("m"), F.lit(prev))).alias("hw_us"))
        self.state.write(new_hw, batch_id)


def start_tagging(raw_stream: DataFrame, reader: Callable[[DataFrame], DataFrame], work_dir: str,
                  rejects: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
                  interval: str = "10 seconds", shape: Callable[[DataFrame], DataFrame] | None = None):
    """Start the tagging query; its progress lives in ``work_dir/checkpoints/tagging``.

    ``shape``, when given, turns each batch of tagged rows into what the job's
    second query reads, for example per-batch partial counts.
    """
    writer = (raw_stream.writeStream.foreachBatch(ArrivalTagger(reader, work_dir, rejects, shape))
              .option("checkpointLocation", f"{work_dir}/checkpoints/tagging"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _tagged_rows(rows: DataFrame, hw: Column, marker: bool) -> DataFrame:
    return rows.withColumn("hw_us", hw.cast("bigint")).withColumn("_marker", F.lit(marker))


def tagged_schema(reader_output: DataFrame, shape: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """DDL schema of the tagged table for rows shaped like ``reader_output``."""
    empty = _tagged_rows(reader_output, F.lit(None), False)
    if shape is not None:
        empty = shape(empty)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in empty.schema.fields]
    return ", ".join([*fields, "batch_id bigint"])


def close_input(spark: SparkSession, work_dir: str, reader_output: DataFrame, table: str = "tagged",
                shape: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Mark the end of a bounded input so every open window closes.

    Two marker batches follow the last real batch.  The first moves the
    downstream watermark far ahead; the second lets the stateful operators
    evict and emit everything that watermark has closed.  Markers never
    count.  A closed run takes no more input: the tagger refuses it, as every
    window of the second query is over.
    """
    target = BatchTable(f"{work_dir}/{table}")
    base = max(target.batch_ids(spark), default=-1) + 1
    BatchTable(f"{work_dir}/closed").write(spark.range(1), base)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in reader_output.schema.fields
             if f.name != "ts"]
    for k in range(2):
        marker = spark.range(1).select(*nulls, F.to_timestamp(F.lit(END_OF_INPUT_TS)).alias("ts"))
        marker = _tagged_rows(marker.select(*reader_output.columns), F.lit(None), True)
        if shape is not None:
            marker = shape(marker)
        target.write(in_files(marker), base + k)


def read_tagged(spark: SparkSession, work_dir: str, reader_output: DataFrame,
                table: str = "tagged", shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The tagged rows as a stream, one tagging batch after another."""
    return (spark.readStream.schema(tagged_schema(reader_output, shape))
            .option("maxFilesPerTrigger", FILES).parquet(f"{work_dir}/{table}"))
