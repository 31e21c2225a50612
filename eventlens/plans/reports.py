"""Nightly jobs over all logs: the daily report and the archive of the logs without re-deliveries.

Both keep tables that grow by one batch a run.  A run adds its rows under a new batch id, and readers take
each day's latest report row, or the union of all archived batches.  Nothing that stands is rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import utc_day
from eventlens.plans.ads import blacklist_warnings, capped_clicks
from eventlens.plans.logins import login_bursts
from eventlens.plans.orders import order_status
from eventlens.plans.payments import UNMATCHED_PAY, payments_matched
from eventlens.plans.visitors import daily_unique_visitors
from eventlens.session import shared_dir
from eventlens.sources.readers import READERS
from eventlens.sources.tables import LOG_TABLES, load
from eventlens.streaming.sinks import BatchTable, latest_per_key

FIGURES = ("page_views", "visitors", "requests", "installs", "ad_clicks", "blacklisted", "login_alerts", "orders_created",
           "orders_paid", "orders_timed_out", "payments_unconfirmed")
REPORT_SCHEMA = "report_day date, " + ", ".join(f"{name} bigint" for name in FIGURES)


def daily_report(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per UTC day with any figure above 0, from the parsed logs by table name.

    Every figure is counted per day first, so only a row per day and figure is brought together.
    """
    def per_day(rows: DataFrame, day: Column, **figures: Column) -> DataFrame:
        return rows.groupBy(day.alias("report_day")).agg(*[F.count_if(which).alias(name) for name, which in figures.items()])

    every = F.lit(True)
    status = order_status(logs["order_events"]).where("create_ts IS NOT NULL")
    visits = daily_unique_visitors(logs["behavior_log"])
    parts = [
        visits.select(F.col("view_day").alias("report_day"), F.col("views").alias("page_views"), "visitors"),
        per_day(logs["access_log"], utc_day("ts"), requests=every),
        per_day(logs["market_events"], utc_day("ts"), installs=F.col("behavior") == "INSTALL"),
        per_day(capped_clicks(logs["ad_clicks"]), utc_day("ts"), ad_clicks=every),
        per_day(blacklist_warnings(logs["ad_clicks"]), F.col("click_day"), blacklisted=every),
        per_day(login_bursts(logs["login_events"]), utc_day("first_fail_ts"), login_alerts=every),
        per_day(status, utc_day("create_ts"), orders_created=every, orders_paid=F.col("status") == "paid",
                orders_timed_out=F.col("status") == "timed_out"),
        per_day(payments_matched(logs["order_events"], logs["receipts"]).where(F.col("status") == UNMATCHED_PAY),
                utc_day("pay_ts"), payments_unconfirmed=every),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = days.groupBy("report_day").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES])
    return totals.where(reduce(lambda a, b: a | b, [F.col(name) > 0 for name in FIGURES]))


def _next_batch(spark: SparkSession, table: BatchTable) -> int:
    return max(table.batch_ids(spark), default=-1) + 1


def update_report(spark: SparkSession, logs: dict[str, DataFrame], path: str) -> DataFrame:
    """Add today's run to the report table at ``path`` and return the table, one row per day."""
    table = BatchTable(path)
    table.write(daily_report(logs).coalesce(1), _next_batch(spark, table))
    return latest_per_key(table.read(spark, f"{REPORT_SCHEMA}, batch_id bigint"), ["report_day"])


def archive_log(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add the events that are not archived yet to the table at ``path``, split by ``log_day``; returns the table.

    Rows that agree in everything but ``seq`` are deliveries of one event, and the first is kept.  A log only
    grows at its end, so an event's first delivery never changes and its ``seq`` tells whether it is stored.
    """
    table = BatchTable(path)
    fields = [name for name in rows.columns if name != "seq"]
    kept = rows.groupBy(*fields).agg(F.min("seq").alias("seq")).select(rows.columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", log_day date, batch_id bigint"
    if table.batch_ids(spark):
        kept = kept.join(table.read(spark, schema).select("seq"), "seq", "left_anti")
    table.write(kept.withColumn("log_day", utc_day("ts")), _next_batch(spark, table), partition_by=["log_day"])
    return table.read(spark, schema).drop("batch_id")


def archive_logs(spark: SparkSession, logs: dict[str, DataFrame], path: str) -> DataFrame:
    """Archive all logs under ``path`` and report per log and day what is kept and what was re-delivered."""
    reports = []
    for name, rows in logs.items():
        stored = archive_log(spark, rows, f"{path}/{name}").groupBy("log_day").agg(F.count("*").alias("kept"))
        seen = rows.groupBy(utc_day("ts").alias("log_day")).agg(F.count("*").alias("n"))
        reports.append(seen.join(stored, "log_day").select(F.lit(name).alias("log"), "log_day", "kept",
                                                           (F.col("n") - F.col("kept")).alias("redelivered")))
    return reduce(DataFrame.unionByName, reports)


def _logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: READERS[name](load(spark, folder, name)) for name in LOG_TABLES}


def run_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return update_report(spark, _logs(spark, folder), shared_dir(spark, "daily-report"))


def run_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive_logs(spark, _logs(spark, folder), shared_dir(spark, "log-archive"))
