"""Loading the raw log tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLES = ("behavior_log", "access_log", "market_events", "ad_clicks",
              "login_events", "order_events", "receipts")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
