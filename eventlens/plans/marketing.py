"""App marketing: event counts over hours sliding by five seconds, and the channels that bring in installs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators.scan import Running, running, time_bucket
from eventlens.operators.windows import sliding_counts
from eventlens.sources.readers import read_market_log
from eventlens.sources.tables import load

SIZE_S, SLIDE_S = 3600, 5
TOTAL = "total"


def _kept(market: DataFrame, exclude) -> DataFrame:
    return market.where(~F.col("behavior").isin(*exclude)) if exclude else market


def marketing_by_channel(market: DataFrame, exclude=("UNINSTALL",), size_s: int = SIZE_S,
                         slide_s: int = SLIDE_S) -> DataFrame:
    """Events per (window, channel, behaviour), leaving out the ``exclude`` behaviours."""
    return sliding_counts(_kept(market, exclude).select("channel", "behavior", "ts"),
                          ["channel", "behavior"], size_s, slide_s, "event_count")


def marketing_total(market: DataFrame, exclude=("INSTALL",), size_s: int = SIZE_S,
                    slide_s: int = SLIDE_S) -> DataFrame:
    """One total per window of all events but the ``exclude`` behaviours."""
    counts = sliding_counts(_kept(market, exclude).select("ts"), [], size_s, slide_s, "event_count")
    return counts.select("window_start", "window_end", F.lit(TOTAL).alias("channel"),
                         F.lit(TOTAL).alias("behavior"), "event_count")


def install_attribution(market: DataFrame) -> DataFrame:
    """Every install with the user's latest earlier click, on any channel and however long ago."""
    click = F.when(F.col("behavior") == "CLICK", F.struct("ts", "seq", "channel"))
    linked = running(market.where("behavior IN ('CLICK', 'INSTALL')"), ["user_id"], [F.col("ts"), F.col("seq")],
                     time_bucket("ts", 86_400), [Running("click", click, "max", "before")])
    return linked.where("behavior = 'INSTALL'").select(
        F.col("seq").alias("install_seq"), "user_id", F.col("ts").alias("install_ts"), F.col("channel").alias("install_channel"),
        F.col("click.seq").alias("click_seq"), F.col("click.ts").alias("click_ts"), F.col("click.channel").alias("click_channel"))


def _market(spark: SparkSession, folder: str) -> DataFrame:
    return read_market_log(load(spark, folder, "market_events"))


def run_marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_by_channel(_market(spark, folder))


def run_marketing_total(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_total(_market(spark, folder))


def run_install_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return install_attribution(_market(spark, folder))
