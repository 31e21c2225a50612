"""Visitors: exact, bitmap-bounded, running and sketched distinct page viewers per hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.hashing import DEFAULT_BITS, slot
from eventlens.functions.timefmt import utc_day
from eventlens.operators.scan import Running, running, time_bucket
from eventlens.operators.windows import window_end_of
from eventlens.plans.items import views
from eventlens.sources.readers import read_behavior_log
from eventlens.sources.tables import load

HOUR_S = 3600
# Relative standard deviation of the HyperLogLog++ sketch (about 48 KiB per hour).
SKETCH_RSD = 0.02


def _hourly_views(behavior: DataFrame) -> DataFrame:
    return views(behavior).withColumn("window_end", window_end_of("ts", HOUR_S))


def unique_visitors(behavior: DataFrame) -> DataFrame:
    """Distinct viewing users per clock hour: ``window_end, visitors``."""
    return (_hourly_views(behavior).groupBy("window_end")
            .agg(F.count_distinct("user_id").alias("visitors")))


def daily_unique_visitors(behavior: DataFrame) -> DataFrame:
    """Distinct viewing users and view rows per UTC day: ``view_day, visitors, views``."""
    return (views(behavior).groupBy(utc_day("ts").alias("view_day"))
            .agg(F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("views")))


def visitor_hash_slots(behavior: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Each distinct viewing user and its bitmap slot: ``user_id, slot``."""
    users = views(behavior).select("user_id").distinct()
    return users.select("user_id", slot(F.col("user_id"), bits).alias("slot"))


def unique_visitors_bitmap(behavior: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct visitor slots per hour: ``window_end, visitor_slots``.

    Slots are gathered into Spark bitmaps of 32,768 bits, one per (hour,
    bitmap bucket).  The aggregate state per hour is bounded by ``bits / 8``
    bytes however many views arrive, and each bitmap merges partially before
    the shuffle.
    """
    s = slot(F.col("user_id"), bits)
    per_bucket = (_hourly_views(behavior)
                  .select("window_end", F.bitmap_bucket_number(s).alias("_bucket"),
                          F.bitmap_bit_position(s).alias("_pos"))
                  .distinct()  # bitmaps are built by sorting, so only distinct slots reach them
                  .groupBy("window_end", "_bucket")
                  .agg(F.bitmap_count(F.bitmap_construct_agg("_pos")).alias("_n")))
    return per_bucket.groupBy("window_end").agg(F.sum("_n").cast("bigint").alias("visitor_slots"))


def running_visitors(behavior: DataFrame, bits: int = DEFAULT_BITS, bucket_s: int = 60) -> DataFrame:
    """After each view, the distinct slots seen so far in its hour, in (ts, seq) order.

    A view is new when it is its (hour, slot)'s first by (ts, seq); the first
    views are found by aggregation and marked back by ``seq``, a unique key, so
    a hot user never lands in one task.  The running count of new views per
    hour is a bucketed scan (:func:`eventlens.operators.scan.running`).
    """
    v = _hourly_views(behavior).select("seq", "ts", "window_end", "user_id",
                                       slot(F.col("user_id"), bits).alias("_slot"))
    firsts = (v.groupBy("window_end", "_slot")
              .agg(F.min(F.struct("ts", "seq"))["seq"].alias("seq"))
              .select("seq", F.lit(1).alias("_new")))
    marked = v.join(firsts, "seq", "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    counted = running(marked, ["window_end"], [F.col("ts"), F.col("seq")], time_bucket("ts", bucket_s),
                      [Running("visitor_slots_so_far", F.col("_new"), "sum", "upto")])
    return counted.select("seq", "window_end", "user_id",
                          F.col("visitor_slots_so_far").cast("bigint").alias("visitor_slots_so_far"))


def unique_visitors_hll(behavior: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Approximate distinct viewing users per hour with a HyperLogLog++ sketch."""
    return (_hourly_views(behavior).groupBy("window_end")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_visitors")))


def _behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_behavior_log(load(spark, folder, "behavior_log"))


def run_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors(_behavior(spark, folder))


def run_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return daily_unique_visitors(_behavior(spark, folder))


def run_visitor_hash_slots(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_hash_slots(_behavior(spark, folder))


def run_unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_bitmap(_behavior(spark, folder))


def run_running_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return running_visitors(_behavior(spark, folder))


def run_unique_visitors_hll(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visitors_hll(_behavior(spark, folder))
