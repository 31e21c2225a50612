"""Properties: panes equal Spark's own windows, bucketed scans equal plain window functions."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from eventlens.operators.scan import Running, running, time_bucket
from eventlens.operators.windows import sliding_counts
from tests.helpers import rows_of

events = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4000)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(events, st.sampled_from([(60, 10), (100, 30), (300, 300), (90, 20)]))
def test_panes_equal_spark_window(spark, rows, shape):
    size, slide = shape
    df = spark.createDataFrame(rows, "k INT, t BIGINT").withColumn("ts", F.timestamp_seconds("t"))
    ours = sliding_counts(df, ["k"], size, slide, "n")
    theirs = (df.groupBy(F.window("ts", f"{size} seconds", f"{slide} seconds"), "k").count()
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "k", F.col("count").alias("n")))
    assert rows_of(ours.toPandas()) == rows_of(theirs.toPandas())


@settings(max_examples=8, deadline=None)
@given(events)
def test_bucketed_scan_equals_plain_window(spark, rows):
    data = [(k, t, i, random.Random(i).randint(0, 5)) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k INT, t BIGINT, seq BIGINT, v INT").withColumn(
        "ts", F.timestamp_seconds("t"))
    event = F.struct("ts", "seq", "v")
    ours = running(df, ["k"], [F.col("ts"), F.col("seq")], time_bucket("ts", 97), [
        Running("s_upto", F.col("v"), "sum", "upto"),
        Running("s_after", F.col("v"), "sum", "after"),
        Running("prev", event, "max", "before"),
        Running("next", event, "min", "after"),
        Running("mx_from", F.col("v"), "max", "from"),
    ])
    w = Window.partitionBy("k").orderBy("ts", "seq")
    plain = df.select(
        "k", "t", "seq", "v", "ts",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s_upto"),
        F.coalesce(F.sum("v").over(w.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("s_after"),
        F.lag(event).over(w).alias("prev"),
        F.lead(event).over(w).alias("next"),
        F.max("v").over(w.rowsBetween(0, Window.unboundedFollowing)).alias("mx_from"))
    cols = ["k", "seq", "s_upto", "s_after", "prev", "next", "mx_from"]
    a = [tuple(r) for r in ours.select(*cols).collect()]
    b = [tuple(r) for r in plain.select(*cols).collect()]
    assert sorted(a, key=str) == sorted(b, key=str)


def test_sliding_sums_total_is_rows_times_overlap(spark):
    rows = [(i % 3, 7 * i) for i in range(200)]
    df = spark.createDataFrame(rows, "k INT, t BIGINT").withColumn("ts", F.timestamp_seconds("t"))
    total = sliding_counts(df, ["k"], 3600, 5, "n").agg(F.sum("n")).first()[0]
    assert total == 200 * 720


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=80), st.integers(1, 7), st.integers(2, 4))
def test_global_scan_in_two_levels_equals_plain_window(spark, times, rows_per_bucket, fan_in):
    data = [(i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "seq BIGINT, t BIGINT")
    ours = running(df, [], [F.col("seq")], F.floor(F.col("seq") / F.lit(rows_per_bucket)), [
        Running("mx_before", F.col("t"), "max", "before"),
        Running("s_upto", F.col("t"), "sum", "upto"),
        Running("mn_after", F.col("t"), "min", "after"),
    ], fan_in=fan_in)
    w = Window.orderBy("seq")
    plain = df.select(
        "seq",
        F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx_before"),
        F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s_upto"),
        F.min("t").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("mn_after"))
    cols = ["seq", "mx_before", "s_upto", "mn_after"]
    assert sorted(tuple(r) for r in ours.select(*cols).collect()) == \
        sorted(tuple(r) for r in plain.select(*cols).collect())
