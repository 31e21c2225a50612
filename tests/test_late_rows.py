"""Streaming jobs correct what late rows change, after the rows they belong to. All rows are made up for the tests."""

import os
import time

from eventlens.session import shared_dir
from eventlens.streaming import jobs
from tests.builders import T0, raw


def stream(spark, table, rows, folder, cuts):
    """A log as a stream with one file per part, oldest first."""
    full = [(i, *row) for i, row in enumerate(rows)]
    ends = [0, *cuts, len(full)]
    for k, (start, end) in enumerate(zip(ends, ends[1:])):
        part = f"{folder}/{table}/part{k}"
        raw(spark, table, full[start:end]).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(f"{part}/{name}", (time.time() - 1000 + k,) * 2)
    schema = raw(spark, table, []).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{table}/part*")


LOGINS = [(1, "a", "fail", T0), (1, "a", "fail", T0 + 1), (2, "a", "fail", T0 + 5), (2, "a", "success", T0 + 90), (3, "a", "fail", T0 + 100),
          (1, "a", "success", T0 + 1), (2, "a", "fail", T0 + 6), (3, "a", "fail", T0 + 101)]


def test_late_logins_cancel_and_add_bursts(spark, scratch_dir):
    logins = stream(spark, "login_events", LOGINS, scratch_dir, (5, 7))
    found = jobs.run_bounded(spark, jobs.login_fail_job, logins, shared_dir(spark, "late-logins"))
    assert sorted((r.user_id, r.first_seq, r.fail_count) for r in found.collect()) == [(2, 2, 2), (3, 4, 2)]


def test_rankings_log_their_removals(spark, scratch_dir):
    views = [(user, item, 1, "pv", T0 + 1) for user, item in enumerate([1, 2, 3, 4, 5, 6, 6])]
    work = shared_dir(spark, "removals")
    found = jobs.run_bounded(spark, jobs.hot_items_sql_job, stream(spark, "behavior_log", views, scratch_dir, (5,)), work)
    assert {(r.item_id, r.cnt, r.row_num) for r in found.collect()} == {(6, 2, 1), (1, 1, 2), (2, 1, 3), (3, 1, 4), (4, 1, 5)}
    removed = jobs.change_log(spark, work).where("NOT is_add AND item_id = 5").count()
    assert removed == found.select("window_end").distinct().count() == 12


def test_orders_are_settled_when_their_time_has_passed(spark, scratch_dir):
    orders = [(1, "create", "", T0), (2, "create", "", T0), (3, "pay", "t3", T0 + 1), (2, "pay", "t2", T0 + 899), (9, "create", "", T0 + 2000),
              (1, "pay", "t1", T0 + 2001), (3, "create", "", T0 + 2002), (2, "pay", "t2", T0 + 2003)]
    work = shared_dir(spark, "orders")
    jobs.run_bounded(spark, jobs.order_status_job, stream(spark, "order_events", orders, scratch_dir, (4, 5)), work)
    main = {(r.order_id, r.status) for r in jobs.settled_side(spark, work, "output").collect()}
    side = {(r.order_id, r.status, r.create_ts is None, r.pay_ts is None) for r in jobs.settled_side(spark, work).collect()}
    assert main == {(2, "paid")}
    assert side == {(1, "timed_out", False, False), (1, "orphan_payment", False, False), (3, "orphan_payment", False, False),
                    (3, "timed_out", False, False), (9, "timed_out", False, True)}
