"""Results that must not depend on the session's time zone, and null keys in windowed counts."""

import pytest
from pyspark.sql import functions as F

from eventlens.functions.timefmt import parse_log_time, utc_day, utc_text
from eventlens.operators.windows import sliding_counts


def test_times_are_utc_in_every_session_time_zone(spark):
    lines = spark.createDataFrame([("10/03/2024:02:30:00",), ("10/03/24:23:59:59",), ("31/02/2024:00:00:00",)], "t STRING")
    parsed = lines.select(parse_log_time(F.col("t")).alias("ts"))
    shown = parsed.select(F.unix_seconds("ts"), utc_day("ts").cast("string"), utc_text("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in shown.collect()] == [
                (1710037800, "2024-03-10", "2024-03-10 02:30:00"), (1710115199, "2024-03-10", "2024-03-10 23:59:59"),
                (None, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("slide", [300, 5])
def test_null_keys_are_counted_at_any_overlap(spark, slide):
    rows = spark.createDataFrame([(None, 1709510400), ("a", 1709510400), (None, 1709510401)], "k STRING, s BIGINT")
    counted = sliding_counts(rows.select("k", F.timestamp_seconds("s").alias("ts")), ["k"], 3600, slide)
    name = next(c for c, kind in counted.dtypes if kind == "bigint")
    found = {r.k: r.n for r in counted.groupBy("k").agg(F.sum(name).alias("n")).collect()}
    assert found == {None: 2 * 3600 // slide, "a": 3600 // slide}
