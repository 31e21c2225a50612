"""Exactly-once batch outputs for ``foreachBatch`` and keyed upsert tables.

A micro-batch can run twice after a failure.  :class:`BatchTable` writes
each batch into its own ``batch_id=N`` folder.  It writes to a staging folder
first and renames it into place, so a batch appears whole or not at all; a
batch already in place is never written again.  An upsert table is such a
batch table read back with the latest batch winning per key.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@contextmanager
def persisted(batch: DataFrame):
    """Keep a micro-batch while it is written to several tables, so it is computed once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


class BatchTable:
    """A Parquet table with one folder per micro-batch id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _final(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def exists(self, spark: SparkSession) -> bool:
        fs, p = _hadoop_path(spark, self.path)
        return fs.exists(p)

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        fs, p = _hadoop_path(spark, self._final(batch_id))
        return fs.exists(p)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """The ids of all batches in place, from the folder names alone."""
        if not self.exists(spark):
            return []
        fs, p = _hadoop_path(spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(p)]
        return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` unless that batch is already in place."""
        spark = df.sparkSession
        if self.has(spark, batch_id):
            return
        staging = f"{self.path}/_staging/{batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging, partitionBy=partition_by)
        fs, src = _hadoop_path(spark, staging)
        _, dst = _hadoop_path(spark, self._final(batch_id))
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            # Another attempt of the same batch won; drop this run's own copy.
            fs.delete(src, True)

    def read_batch(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame:
        """The rows of one batch, without looking at the others."""
        return spark.read.schema(schema).option("basePath", self.path).parquet(self._final(batch_id))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path)


def latest_per_key(table: DataFrame, keys: list[str], batch_col: str = "batch_id", rising: str | None = None) -> DataFrame:
    """The current state of an upsert table: each key's row from its latest batch.

    ``rising`` names a key column that moves on from batch to batch, such as the end of a window, in a table whose
    batches hold every key once.  Only rows where batches overlap in it are then compared.
    """
    if rising is not None:
        spans = table.groupBy(batch_col).agg(F.min(rising).alias("_low"), F.max(rising).alias("_high"))
        # one row per batch
        order = Window.orderBy(batch_col)
        spans = spans.select(batch_col, F.max("_high").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                             F.min("_low").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
        placed = table.join(F.broadcast(spans), batch_col)
        key = F.col(rising)
        alone = key.isNotNull() & (F.col("_before").isNull() | (key > F.col("_before"))) & (F.col("_after").isNull() | (key < F.col("_after")))
        return (placed.where(alone).select(*table.columns).drop(batch_col)
                .unionByName(latest_per_key(placed.where(~alone).select(*table.columns), keys, batch_col)))
    w = Window.partitionBy(*keys).orderBy(F.desc(batch_col))
    return table.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", batch_col)


def print_sink(stream: DataFrame, label: str | None = None, output_mode: str = "append"):
    """A console writer for a stream, each row prefixed by ``label`` (a debugging sink)."""
    rows = stream.select(F.lit(label).alias("label"), "*") if label else stream
    return rows.writeStream.format("console").option("truncate", "false").outputMode(output_mode)
