"""Typed readers for the seven shop logs.

Each reader splits its raw table into valid rows, typed and stamped with a UTC
event time ``ts``, and rejected rows, which go to the quarantine
(:func:`rejected_rows`).  Readers never trim or case-fold text: a value such as
``'PV'`` or ``' varnland'`` is kept as it arrived, and later operators decide
what matches.  Re-delivered rows are kept; every row keeps its arrival offset
``seq``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.timefmt import from_epoch_millis, from_epoch_seconds, parse_log_time

MISSING_FIELD = "missing_field"
UNPARSABLE_LINE = "unparsable_line"


def _all_present(*names: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


# Validity rule of each structured log: the columns a row must carry.
REQUIRED = {
    "behavior_log": ("user_id", "item_id", "category_id", "behavior", "epoch_s"),
    "market_events": ("user_id", "behavior", "channel", "epoch_ms"),
    "ad_clicks": ("user_id", "ad_id", "province", "epoch_s"),
    "login_events": ("user_id", "event_type", "epoch_s"),
    "order_events": ("order_id", "event_type", "epoch_s"),
    "receipts": ("tx_id", "epoch_s"),
}


def _valid(name: str) -> Column:
    cond = _all_present(*REQUIRED[name])
    if name == "receipts":
        cond = cond & (F.col("tx_id") != "")
    return cond


def read_behavior_log(raw: DataFrame) -> DataFrame:
    """Page views and cart actions: ``seq, user_id, item_id, category_id, behavior, ts``."""
    return raw.where(_valid("behavior_log")).select(
        "seq", "user_id", "item_id", "category_id", "behavior",
        from_epoch_seconds("epoch_s").alias("ts"))


def read_market_log(raw: DataFrame) -> DataFrame:
    """App-marketing events with a millisecond event time."""
    return raw.where(_valid("market_events")).select(
        "seq", "user_id", "behavior", "channel", from_epoch_millis("epoch_ms").alias("ts"))


def read_ad_log(raw: DataFrame) -> DataFrame:
    """Ad clicks; ``city`` may be null or empty."""
    return raw.where(_valid("ad_clicks")).select(
        "seq", "user_id", "ad_id", "province", "city", from_epoch_seconds("epoch_s").alias("ts"))


def read_login_log(raw: DataFrame) -> DataFrame:
    """Login events; ``ip`` may be null."""
    return raw.where(_valid("login_events")).select(
        "seq", "user_id", "ip", "event_type", from_epoch_seconds("epoch_s").alias("ts"))


def read_order_log(raw: DataFrame) -> DataFrame:
    """Order events; an empty transaction id becomes NULL."""
    return raw.where(_valid("order_events")).select(
        "seq", "order_id", "event_type",
        F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
        from_epoch_seconds("epoch_s").alias("ts"))


def read_receipt_log(raw: DataFrame) -> DataFrame:
    """Payment receipts; ``pay_channel`` may be null."""
    return raw.where(_valid("receipts")).select(
        "seq", "tx_id", "pay_channel", from_epoch_seconds("epoch_s").alias("ts"))


def _access_fields(raw: DataFrame) -> DataFrame:
    """Split each line at every single space; two spaces make an empty field."""
    parts = F.split(F.col("line"), " ", -1)
    return raw.select(
        "seq", "line",
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("ip"), F.get(parts, 1).alias("user_id"),
        F.get(parts, 3).alias("_time"), F.get(parts, 5).alias("method"),
        F.get(parts, 6).alias("url"))


def _access_valid(fields: DataFrame) -> DataFrame:
    ts = parse_log_time(F.col("_time"))
    return fields.withColumn("ts", ts).withColumn(
        "_ok",
        F.coalesce(
            (F.col("_n") >= 7) & (F.col("ip") != "") & (F.col("method") != "")
            & (F.col("url") != "") & F.col("ts").isNotNull(),
            F.lit(False)))


def read_access_log(raw: DataFrame) -> DataFrame:
    """Web-server lines as ``seq, ip, user_id, ts, method, url``.

    Fields 0, 1, 3, 5 and 6 of the space-split line are kept; the zone field
    and anything after the URL are ignored.  The URL is kept byte for byte.
    """
    parsed = _access_valid(_access_fields(raw))
    return parsed.where("_ok").select("seq", "ip", "user_id", "ts", "method", "url")


def _rejects(name: str, raw: DataFrame) -> DataFrame:
    if name == "access_log":
        parsed = _access_valid(_access_fields(raw))
        return parsed.where(~F.col("_ok")).select(
            F.lit(name).alias("source"), "seq", F.lit(UNPARSABLE_LINE).alias("reason"),
            F.col("line").alias("raw"))
    return raw.where(~_valid(name)).select(
        F.lit(name).alias("source"), "seq", F.lit(MISSING_FIELD).alias("reason"),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns])
        .alias("raw"))


def rejected(name: str, raw: DataFrame) -> DataFrame:
    """Rows of one log that its reader rejects: ``source, seq, reason, raw``.

    ``raw`` is the access-log line itself, or the row's fields in table order
    joined by commas, with NULL as an empty field.
    """
    return _rejects(name, raw)


def rejected_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """The quarantine of all given logs, one row per rejected input row."""
    parts = [_rejects(name, df) for name, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, parts)


READERS = {
    "behavior_log": read_behavior_log,
    "access_log": read_access_log,
    "market_events": read_market_log,
    "ad_clicks": read_ad_log,
    "login_events": read_login_log,
    "order_events": read_order_log,
    "receipts": read_receipt_log,
}
