"""Ad clicks: a daily per-user, per-ad click cap, the blacklist it raises and clicks per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import utc_day
from eventlens.operators.scan import Running, running, time_bucket
from eventlens.operators.windows import sliding_counts
from eventlens.sources.readers import read_ad_log, read_behavior_log
from eventlens.sources.tables import load

CAP = 100
SIZE_S, SLIDE_S = 3600, 5
GROUP = ["user_id", "ad_id", "click_day"]


def number_clicks(clicks: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Number each click within its (user, ad, UTC day) by (ts, seq), from 1.

    Adds ``click_day``, ``click_no`` and ``day_clicks`` (the group's total).
    The numbering is a bucketed running count, so a user who clicks one ad
    all day long is spread over hourly buckets instead of one task.
    """
    dated = clicks.withColumn("click_day", utc_day("ts"))
    numbered = running(dated, GROUP, [F.col("ts"), F.col("seq")], time_bucket("ts", bucket_s),
                       [Running("click_no", F.lit(1), "sum", "upto"),
                        Running("_later", F.lit(1), "sum", "after")])
    return numbered.withColumns({
        "click_no": F.col("click_no").cast("bigint"),
        "day_clicks": (F.col("click_no") + F.col("_later")).cast("bigint"),
    }).drop("_later")


def capped_clicks(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Clicks numbered 1..cap in their (user, ad, day): ``seq, user_id, ad_id, province, city, ts``."""
    return number_clicks(clicks).where(F.col("click_no") <= cap).select(
        "seq", "user_id", "ad_id", "province", "city", "ts")


def dropped_clicks(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """Clicks beyond the cap: ``seq, user_id, ad_id, click_day, click_no, ts``."""
    return number_clicks(clicks).where(F.col("click_no") > cap).select(
        "seq", "user_id", "ad_id", "click_day", "click_no", "ts")


def blacklist_warnings(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    """One warning per (user, ad, day) over the cap, raised by click number cap + 1."""
    return number_clicks(clicks).where(F.col("click_no") == cap + 1).select(
        "user_id", "ad_id", "click_day", F.col("seq").alias("warn_seq"),
        F.col("ts").alias("warned_at"), "day_clicks")


def ad_clicks_by_province(clicks: DataFrame, cap: int = CAP, size_s: int = SIZE_S,
                          slide_s: int = SLIDE_S) -> DataFrame:
    """Capped clicks per province and sliding window: ``window_start, window_end, province, clicks``."""
    return sliding_counts(capped_clicks(clicks, cap).select("province", "ts"), ["province"],
                          size_s, slide_s, "clicks")


def ad_purchases(clicks: DataFrame, behavior: DataFrame, cap: int = CAP) -> DataFrame:
    """Per ad, its capped clicks and the purchases credited to them: each to its user's latest click before it, on any ad."""
    passed = capped_clicks(clicks, cap)
    bought = behavior.where("behavior = 'buy'").select("user_id", "ts", "seq", F.lit(None).cast("bigint").alias("ad_id"), F.lit(1).alias("later"))
    both = passed.select("user_id", "ts", "seq", "ad_id", F.lit(0).alias("later")).unionByName(bought)
    # a click of the same second counts as earlier than the purchase
    credited = running(both, ["user_id"], [F.col("ts"), F.col("later"), F.col("seq")], time_bucket("ts", 3600),
                       [Running("click", F.when(F.col("later") == 0, F.struct("ts", "seq", "ad_id")), "max", "before")])
    purchases = (credited.where("later = 1 AND click IS NOT NULL").groupBy(F.col("click.ad_id").alias("ad_id"))
                 .agg(F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")))
    totals = passed.groupBy("ad_id").agg(F.count("*").alias("clicks"), F.count_distinct("user_id").alias("clickers"))
    return totals.join(purchases, "ad_id", "left").fillna(0, ["purchases", "buyers"]).select(
        "ad_id", "clicks", "clickers", "purchases", "buyers")


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_ad_log(load(spark, folder, "ad_clicks"))


def run_capped_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return capped_clicks(_clicks(spark, folder))


def run_dropped_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_clicks(_clicks(spark, folder))


def run_blacklist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return blacklist_warnings(_clicks(spark, folder))


def run_ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return ad_clicks_by_province(_clicks(spark, folder))


def run_ad_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return ad_purchases(_clicks(spark, folder), read_behavior_log(load(spark, folder, "behavior_log")))
