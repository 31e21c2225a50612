"""Console alerts: login bursts, click blacklisting and order timeouts as one-line messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.text import blacklist_message, login_burst_message, timeout_message
from eventlens.plans.ads import blacklist_warnings
from eventlens.plans.logins import login_bursts
from eventlens.plans.orders import order_timeouts
from eventlens.sources.readers import read_ad_log, read_login_log, read_order_log
from eventlens.sources.tables import load


def alert_text(bursts: DataFrame, warnings: DataFrame, timeouts: DataFrame) -> DataFrame:
    """``kind, subject_id, alert_ts, message`` for every burst, warning and timeout."""
    return (bursts.select(F.lit("login_burst").alias("kind"), F.col("user_id").alias("subject_id"),
                          F.col("last_fail_ts").alias("alert_ts"),
                          login_burst_message(F.col("fail_count")).alias("message"))
            .unionByName(warnings.select(F.lit("blacklist").alias("kind"), F.col("user_id").alias("subject_id"),
                                         F.col("warned_at").alias("alert_ts"),
                                         blacklist_message().alias("message")))
            .unionByName(timeouts.select(F.lit("order_timeout").alias("kind"),
                                         F.col("order_id").alias("subject_id"),
                                         F.col("timeout_ts").alias("alert_ts"),
                                         timeout_message(F.col("timeout_ts")).alias("message"))))


def run_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    return alert_text(login_bursts(read_login_log(load(spark, folder, "login_events"))),
                      blacklist_warnings(read_ad_log(load(spark, folder, "ad_clicks"))),
                      order_timeouts(read_order_log(load(spark, folder, "order_events"))))
