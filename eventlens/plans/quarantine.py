"""Typed reads of each log and the quarantine table of rows the readers reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources import readers, topic
from eventlens.sources.tables import LOG_TABLES, load


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected row of the seven logs: ``source, seq, reason, raw``."""
    return readers.rejected_rows({name: load(spark, folder, name) for name in LOG_TABLES})


def write_quarantine(spark: SparkSession, folder: str, target: str) -> None:
    """Append the rejected rows to a Parquet quarantine table at ``target``, by source."""
    rejected_rows(spark, folder).write.mode("append").partitionBy("source").parquet(target)


def _reader(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return readers.READERS[table](load(spark, folder, table))
    run.__name__ = f"read_{table}"
    run.__doc__ = f"Valid rows of ``{table}`` from ``folder``."
    return run


run_read_behavior_log = _reader("behavior_log")
run_read_access_log = _reader("access_log")
run_read_market_log = _reader("market_events")
run_read_ad_log = _reader("ad_clicks")
run_read_login_log = _reader("login_events")
run_read_order_log = _reader("order_events")
run_read_receipt_log = _reader("receipts")


def run_behavior_log_values(spark: SparkSession, folder: str) -> DataFrame:
    """The message value the loader publishes for each valid behaviour row."""
    return topic.behavior_values(readers.read_behavior_log(load(spark, folder, "behavior_log")))
