"""The behaviour message topic: text encoding of behaviour rows, publishing and consuming.

A message value is ``user_id,item_id,category_id,behavior,epoch_s``: five
fields joined by single commas, numbers in plain decimal, the behaviour text
exactly as read, no header, quoting or newline.  Messages carry no key.

Publishing and consuming use Spark's Kafka source and sink; the connector
package (``spark-sql-kafka``) must be on the cluster's classpath.  Broker
address and topic name are required arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")


def behavior_values(behavior: DataFrame) -> DataFrame:
    """``seq, value`` for valid behaviour rows (``ts`` back to epoch seconds)."""
    value = F.concat_ws(",", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
                        F.col("category_id").cast("string"), F.col("behavior"),
                        F.unix_seconds("ts").cast("string"))
    return behavior.select("seq", value.alias("value"))


def _typed(messages: DataFrame, offset_col: str) -> tuple[DataFrame, Column]:
    """Messages with their fields as columns, and whether each is well formed."""
    parts = F.split(F.col("value").cast("string"), ",", -1)
    typed = messages.select(
        F.col("value").cast("string").alias("value"),
        F.size(parts).alias("_n"),
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("item_id"),
        F.get(parts, 2).try_cast("int").alias("category_id"),
        F.get(parts, 3).alias("behavior"),
        F.get(parts, 4).try_cast("bigint").alias("_epoch"),
        F.col(offset_col).cast("bigint").alias("msg_offset"))
    ok = ((F.col("_n") == 5) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("category_id").isNotNull() & (F.col("behavior") != "") & F.col("_epoch").isNotNull())
    return typed, F.coalesce(ok, F.lit(False))


def parse_values(messages: DataFrame, offset_col: str = "offset") -> DataFrame:
    """Parse message values back into behaviour rows, keeping only well-formed ones.

    A value is well formed when it has exactly five fields, the first three
    and the fifth are integers and the fourth is non-empty.  Returns
    ``user_id, item_id, category_id, behavior, ts, msg_offset``.
    """
    typed, ok = _typed(messages, offset_col)
    return typed.where(ok).select(
        "user_id", "item_id", "category_id", "behavior", F.timestamp_seconds("_epoch").alias("ts"),
        "msg_offset")


def unparsable_values(messages: DataFrame, offset_col: str = "offset") -> DataFrame:
    """Messages that :func:`parse_values` rejects: ``msg_offset, value``.

    Judged row by row, since offsets repeat across a topic's partitions; works on streams too.
    """
    typed, ok = _typed(messages, offset_col)
    return typed.where(~ok).select("msg_offset", "value")


def publish(values: DataFrame, brokers: str, topic: str) -> None:
    """Send each ``value`` as one unkeyed message, in ``seq`` order within each partition."""
    (values.sortWithinPartitions("seq").select("value")
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def publish_stream(values: DataFrame, brokers: str, topic: str, checkpoint: str):
    """Continuously publish a stream of ``value`` rows; progress lives in ``checkpoint``."""
    return (values.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def consume(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """The topic as a stream from its earliest message."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())
