"""Streaming jobs over small inputs that the tests write."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.streaming import jobs
from eventlens.streaming.arrival import FILES, in_files
from eventlens.streaming.keyed import BUCKETS
from eventlens.streaming.rankings import OpenRankings, RevisedRankings
from eventlens.streaming.settlement import settled_orders
from tests.builders import T0, raw, read


def test_a_finished_run_refuses_more_input_instead_of_losing_it(spark, scratch_dir):
    # logins made up for the test
    first = raw(spark, "login_events", [(1, "192.0.2.1", "fail", T0), (1, "192.0.2.1", "fail", T0 + 1), (2, "192.0.2.2", "fail", T0)])
    first.repartition(1).write.parquet(f"{scratch_dir}/log/part1")
    stream = lambda: spark.readStream.schema(first.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/log/part*")
    run = lambda: jobs.run_bounded(spark, jobs.login_fail_cep_job, stream(), f"{scratch_dir}/work").collect()
    found = [(r.user_id, r.first_seq, r.second_seq) for r in run()]
    assert found == [(1, 0, 1)]
    assert len(run()) == 1  # nothing new: the result stands
    first.repartition(1).write.parquet(f"{scratch_dir}/log/part2")
    with pytest.raises(StreamingQueryException, match="new work folder"):
        run()


def test_every_batch_fills_the_files_that_one_trigger_reads(spark, scratch_dir):
    for n in (0, 1, 1000):
        rows = spark.range(n).select("id", F.lit(False).alias("_marker"))
        in_files(rows).write.parquet(f"{scratch_dir}/rows{n}")
        found = spark.read.parquet(f"{scratch_dir}/rows{n}")
        held = found.groupBy(F.input_file_name()).agg(F.count("id").alias("n")).collect()
        assert len(held) == FILES and found.where("NOT _marker").count() == n
    assert max(r.n for r in held) < 150  # rows are dealt over the files


def test_calls_and_states_are_bounded_whatever_the_number_of_orders(spark, scratch_dir):
    orders = range(3 * BUCKETS)
    rows = read(spark, "order_events", [(o, "create", None, T0 + o) for o in orders] + [(o, "pay", f"t{o}", T0 + o + 60) for o in orders])
    rows.select("*", F.lit(None).cast("bigint").alias("hw_us"), F.lit(False).alias("_marker")).write.parquet(f"{scratch_dir}/tagged")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/tagged").schema).parquet(f"{scratch_dir}/tagged")
    query = (settled_orders(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/progress")
             .trigger(availableNow=True).start(f"{scratch_dir}/settled"))
    query.awaitTermination()
    settled = spark.read.parquet(f"{scratch_dir}/settled")
    assert settled.where("status = 'paid'").select("order_id").distinct().count() == len(orders)
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= BUCKETS


def test_rankings_compare_few_rows_however_many_counts_change(spark, scratch_dir):
    sizes, total, r = [], {}, random.Random(6)

    def rank(counts):
        sizes.append(counts.count())
        return jobs._rank_pages(counts)

    revised = RevisedRankings(scratch_dir, OpenRankings(f"{scratch_dir}/standing", "url", "hits", 86_400, rank))
    for batch in range(4):
        changed = {(r.randrange(3), f"/{r.randrange(60)}") for _ in range(120)}
        total |= {key: total.get(key, 0) + r.randrange(1, 9) for key in changed}
        rows = [(datetime(2024, 3, 4, w), url, total[w, url]) for w, url in sorted(changed)]
        revised(spark.createDataFrame(rows, "window_end timestamp, url string, hits bigint"), batch)
    found = {(x.window_end.hour, x["rank"]): (x.url, x.hits) for x in jobs.hot_pages_job.result(spark, scratch_dir).collect()}
    best = {w: sorted((-n, url) for (v, url), n in total.items() if v == w)[:5] for w in range(3)}
    assert found == {(w, i): (url, -n) for w in best for i, (n, url) in enumerate(best[w], 1)}
    # the changed counts are ranked once a batch, and then only five changed and five old rows of each window
    assert sum(n > 30 for n in sizes) == 4


def test_the_click_cap_works_out_every_batch_once(spark, scratch_dir):
    made = spark.sparkContext.accumulator(0)

    def count(seq):
        made.add(1)
        return seq

    at = datetime(2024, 3, 4, 1)
    rows = [(i, i % 3, 7, at.date(), "pass" if i else "warn", at, "north", None, None) for i in range(20)]
    schema = "seq bigint, user_id bigint, ad_id bigint, click_day date, kind string, ts timestamp, province string, hw_us bigint, day_clicks bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/clicks")
    clicks = spark.readStream.schema(schema).parquet(f"{scratch_dir}/clicks").withColumn("seq", F.udf(count, "bigint")("seq"))
    work = f"{scratch_dir}/work"
    clicks.writeStream.foreachBatch(jobs._CapBatch(work)).option("checkpointLocation", f"{work}/progress").trigger(
        availableNow=True).start().awaitTermination()
    assert spark.read.parquet(f"{work}/passed").agg(F.sum("n")).first()[0] == 19
    assert [x.warn_seq for x in spark.read.parquet(f"{work}/blacklist").collect()] == [0]
    assert made.value == len(rows)
