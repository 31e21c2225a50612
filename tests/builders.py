"""Raw log rows built in tests, in the tables' own schemas."""

from __future__ import annotations

from eventlens.sources import readers

SCHEMAS = {
    "behavior_log": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT",
    "access_log": "seq BIGINT, line STRING",
    "market_events": "seq BIGINT, user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT",
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT",
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT",
    "receipts": "seq BIGINT, tx_id STRING, pay_channel STRING, epoch_s BIGINT",
}


def raw(spark, table, rows):
    """A raw table; ``seq`` is added in list order when rows omit it."""
    width = len(SCHEMAS[table].split(","))
    full = [r if len(r) == width else (i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS[table])


def read(spark, table, rows):
    return readers.READERS[table](raw(spark, table, rows))


# A base time on a UTC day boundary (2024-03-04 00:00:00), so small offsets stay in one day and hour.
T0 = 1709510400
