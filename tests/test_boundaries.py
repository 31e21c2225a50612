"""Small hand-built cases, one per rule of each operator."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from eventlens.operators.windows import leading_counts
from eventlens.plans import ads, items, logins, orders, pages, payments, visitors
from eventlens.sources import readers
from eventlens.streaming.sinks import latest_per_key
from tests.builders import T0, raw, read


def ts(s):
    return datetime.fromtimestamp(s, tz=timezone.utc).replace(tzinfo=None)


def test_one_view_lies_in_twelve_windows(spark):
    b = read(spark, "behavior_log", [(1, 7, 1, "pv", 3600)])
    ends = sorted(r.window_end for r in items.item_view_counts(b).collect())
    assert ends == [ts(3900 + 300 * k) for k in range(12)]


def test_only_exact_pv_counts_as_a_view(spark):
    b = read(spark, "behavior_log", [(1, 7, 1, "pv", 3600), (1, 7, 1, "PV", 3600),
                                     (1, 7, 1, " pv", 3600), (1, 7, 1, "click", 3600)])
    assert {r.view_count for r in items.item_view_counts(b).collect()} == {1}


def test_ties_keep_the_five_smallest_items(spark):
    b = read(spark, "behavior_log", [(1, i, 1, "pv", 3600) for i in (9, 3, 7, 1, 5, 2)])
    ranking = items.hot_items(b).where(F.col("window_end") == ts(3900)).orderBy("rank").collect()
    assert [(r.rank, r.item_id) for r in ranking] == [(1, 1), (2, 2), (3, 3), (4, 5), (5, 7)]


def test_exact_and_bitmap_visitors(spark):
    b = read(spark, "behavior_log", [(1, 1, 1, "pv", T0), (1, 2, 1, "pv", T0 + 1), (5, 1, 1, "pv", T0 + 2)])
    assert [r.visitors for r in visitors.unique_visitors(b).collect()] == [2]
    assert [r.visitor_slots for r in visitors.unique_visitors_bitmap(b).collect()] == [2]
    assert [r.visitor_slots for r in visitors.unique_visitors_bitmap(b, bits=4).collect()] == [1]
    slots = {r.user_id: r.slot for r in visitors.visitor_hash_slots(b).collect()}
    assert slots == {1: 49, 5: 53}
    assert {r.user_id: r.slot for r in visitors.visitor_hash_slots(b, bits=4).collect()} == {1: 1, 5: 1}


def test_slot_hash_wraps_like_32_bit_arithmetic(spark):
    ids = [9000001, 10100017, 2**62 + 12345, 123456789012345]
    b = read(spark, "behavior_log", [(u, 1, 1, "pv", T0) for u in ids])

    def wrapped_hash(u, bits):
        h = 0
        for ch in str(u):
            h = (h * 61 + ord(ch)) & 0xFFFFFFFF
        return h & (bits - 1)

    for bits in (2, 4, 1 << 20, 1 << 30):
        got = {r.user_id: r.slot for r in visitors.visitor_hash_slots(b, bits=bits).collect()}
        assert got == {u: wrapped_hash(u, bits) for u in ids}


def test_running_visitors_counts_new_slots_in_order(spark):
    b = read(spark, "behavior_log", [(1, 1, 1, "pv", T0 + 5), (2, 1, 1, "pv", T0 + 1),
                                     (1, 1, 1, "pv", T0 + 1), (3, 1, 1, "cart", T0 + 2)])
    got = sorted((r.seq, r.visitor_slots_so_far) for r in visitors.running_visitors(b).collect())
    assert got == [(0, 2), (1, 1), (2, 2)]


def _clicks(n, day_offset=0, start=0):
    return [(start + i, 7, 3, "north", "oakton", T0 + day_offset * 86400 + i) for i in range(n)]


def test_exactly_cap_clicks_give_no_warning(spark):
    c = read(spark, "ad_clicks", _clicks(100))
    assert ads.blacklist_warnings(c).count() == 0
    assert ads.capped_clicks(c).count() == 100


def test_over_cap_warns_once_and_next_day_starts_fresh(spark):
    c = read(spark, "ad_clicks", _clicks(102) + _clicks(1, day_offset=1, start=500))
    assert ads.capped_clicks(c).count() == 101
    w = ads.blacklist_warnings(c).collect()
    assert [(r.warn_seq, r.day_clicks) for r in w] == [(100, 102)]
    d = ads.dropped_clicks(c).orderBy("click_no").collect()
    assert [(r.seq, r.click_no) for r in d] == [(100, 101), (101, 102)]


def test_cap_numbers_by_event_time_not_arrival(spark):
    rows = [(i, 7, 3, "north", "", T0 + 200 - i) for i in range(101)]
    c = read(spark, "ad_clicks", rows)
    assert [r.seq for r in ads.dropped_clicks(c).collect()] == [0]


def _logins(events):
    return [(9, "192.0.2.1", kind, T0 + t) for kind, t in events]


def _bursts(spark, events):
    out = logins.login_bursts(read(spark, "login_events", _logins(events))).collect()
    return sorted((r.first_fail_ts.timestamp() - T0, r.last_fail_ts.timestamp() - T0, r.fail_count)
                  for r in out)


def test_bursts_have_a_fixed_horizon(spark):
    assert _bursts(spark, [("fail", t) for t in range(5)]) == [(0, 2, 3), (3, 4, 2)]


def test_a_success_inside_the_horizon_cancels(spark):
    assert _bursts(spark, [("fail", 0), ("fail", 1), ("success", 2)]) == []


def test_a_success_after_the_horizon_does_not_cancel(spark):
    assert _bursts(spark, [("fail", 0), ("fail", 1), ("success", 3)]) == [(0, 1, 2)]


def test_failures_after_a_cancel_start_afresh(spark):
    events = [("fail", 0), ("success", 1), ("fail", 1), ("fail", 2)]
    assert _bursts(spark, events) == [(1, 2, 2)]


def _pairs(spark, events):
    out = logins.login_fail_pairs(read(spark, "login_events", _logins(events))).collect()
    return sorted((r.first_fail_ts.timestamp() - T0, r.second_fail_ts.timestamp() - T0) for r in out)


def test_pairs_follow_event_time(spark):
    assert _pairs(spark, [("fail", 0), ("fail", 2), ("fail", 1)]) == [(0, 1), (1, 2)]


def test_pairs_need_less_than_two_seconds(spark):
    assert _pairs(spark, [("fail", 0), ("fail", 2)]) == []


def test_any_event_between_breaks_a_pair(spark):
    assert _pairs(spark, [("fail", 0), ("success", 0), ("fail", 1)]) == []


def _order_rows(events, order_id=1):
    return [(order_id, kind, tx, T0 + t) for kind, tx, t in events]


def test_pay_within_timeout_and_modify_is_skipped(spark):
    o = read(spark, "order_events", _order_rows([("create", "", 0), ("modify", "t1", 5), ("pay", "t1", 899)]))
    assert orders.orders_paid(o).count() == 1
    assert orders.order_timeouts(o).count() == 0


def test_pay_at_timeout_is_too_late(spark):
    o = read(spark, "order_events", _order_rows([("create", "", 0), ("pay", "t1", 900)]))
    assert orders.orders_paid(o).count() == 0
    assert [r.timeout_ts for r in orders.order_timeouts(o).collect()] == [ts(T0 + 900)]


def test_one_pay_completes_two_creates(spark):
    o = read(spark, "order_events", _order_rows([("create", "", 0), ("create", "", 1), ("pay", "t", 2)]))
    assert orders.orders_paid(o).count() == 2


def test_order_status_outcomes(spark):
    rows = (_order_rows([("create", "", 0), ("pay", "a", 899)], 1)
            + _order_rows([("create", "", 0), ("pay", "b", 900)], 2)
            + _order_rows([("pay", "c", 3), ("create", "", 0)], 3)
            + _order_rows([("create", "", 0)], 4)
            + _order_rows([("pay", "e", 0)], 5))
    got = {r.order_id: r.status for r in orders.order_status(read(spark, "order_events", rows)).collect()}
    assert got == {1: "paid", 2: "paid_late", 3: "paid_before_create", 4: "timed_out", 5: "orphan_payment"}


def _payments(spark, pays, recs):
    o = read(spark, "order_events", [(1, "pay", tx, T0 + t) for tx, t in pays])
    r = read(spark, "receipts", [(tx, "card", T0 + t) for tx, t in recs])
    return o, r


def test_interval_join_bounds_are_inclusive(spark):
    o, r = _payments(spark, [("t", 10)], [("t", 6), ("t", 7), ("t", 15), ("t", 16)])
    got = sorted(x.receipt_ts.timestamp() - T0 for x in payments.payment_interval_join(o, r).collect())
    assert got == [7, 15]


def test_second_payment_is_a_duplicate(spark):
    o, r = _payments(spark, [("t", 10), ("t", 11)], [("t", 12)])
    got = sorted((x.status, x.pay_seq, x.receipt_seq) for x in payments.payments_matched(o, r).collect())
    assert got == [("duplicate", 1, None), ("matched", 0, 0)]


def test_out_of_bounds_gives_one_row_per_side(spark):
    o, r = _payments(spark, [("t", 10)], [("t", 16)])
    got = sorted(x.status for x in payments.payments_matched(o, r).collect())
    assert got == ["unmatched_pay", "unmatched_receipt"]
    by_key = [x.status for x in payments.payments_matched_by_key(o, r).collect()]
    assert by_key == ["matched"]


def _access_line(t, url="/p"):
    stamp = datetime.fromtimestamp(t, tz=timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")
    return f"192.0.2.9 - - {stamp} +0000 GET {url}"


def test_late_line_counts_in_later_windows_only(spark):
    a = read(spark, "access_log", [(_access_line(1000),), (_access_line(900),)])
    counts = pages.page_counts_with_lateness(a).where(F.col("revision") > 0).collect()
    ends = sorted(r.window_end for r in counts)
    assert ends == [ts(e) for e in range(940, 1000, 5)]
    assert pages.late_events(a).count() == 0


def test_too_late_line_goes_to_late_output(spark):
    a = read(spark, "access_log", [(_access_line(1000),), (_access_line(300),)])
    assert [r.seq for r in pages.late_events(a).collect()] == [1]


def test_access_log_rejects(spark):
    lines = ["short", "", "192.0.2.9 - - 31/02/2024:00:00:00 +0000 GET /x",
             "192.0.2.9  - - 04/03/2024:00:00:00 +0000 GET /x",
             "192.0.2.9 - - 04/03/24:10:00:00 +0000 GET /two-digit-year",
             "192.0.2.9 7 - 04/03/2024:25:00:00 +0000 GET /x"]
    r = raw(spark, "access_log", [(x,) for x in lines])
    kept = readers.read_access_log(r).collect()
    assert [(k.seq, k.ts) for k in kept] == [(4, datetime(2024, 3, 4, 10, 0, 0))]
    rej = sorted(x.seq for x in readers.rejected("access_log", r).collect())
    assert rej == [0, 1, 2, 3, 5]


def test_readers_split_rows_without_loss(spark):
    r = raw(spark, "behavior_log", [(1, 2, 3, "pv", T0), (None, 2, 3, "pv", T0), (1, 2, 3, None, T0),
                                    (1, 2, 3, "PV", T0)])
    assert readers.read_behavior_log(r).count() == 2
    assert readers.rejected("behavior_log", r).count() == 2
    o = read(spark, "order_events", [(1, "create", "", T0), (1, "pay", None, T0)])
    assert [x.tx_id for x in o.collect()] == [None, None]


def test_sketch_stays_within_its_error(spark, data_dir):
    import os
    from eventlens.sources.tables import load
    b = readers.read_behavior_log(load(spark, os.path.join(data_dir, "sf0.01"), "behavior_log"))
    exact = {r.window_end: r.visitors for r in visitors.unique_visitors(b).collect()}
    approx = {r.window_end: r.approx_visitors for r in visitors.unique_visitors_hll(b).collect()}
    assert set(exact) == set(approx)
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= max(2, 0.2 * n)


def test_bursts_go_on_across_slices_of_an_endless_run(spark):
    """A failure every second for over two hours, some of them doubled, against a plain loop."""
    times = sorted([*range(3590, 11000), *range(3595, 11000, 7), *range(7195, 7205)])
    expected, burst = [], None
    for seq, t in enumerate(times):
        if burst and t <= times[burst[0]] + 2:
            burst[2] += 1
        else:
            burst = [seq, 0, 1]
            expected.append(burst)
        burst[1] = t - times[burst[0]]
    log = spark.createDataFrame([(seq, 1, "fail", t) for seq, t in enumerate(times)],
                                "seq BIGINT, user_id BIGINT, event_type STRING, t BIGINT").withColumn("ts", F.timestamp_seconds("t"))
    found = [[r.first_seq, (r.last_fail_ts - r.first_fail_ts).seconds, r.fail_count] for r in logins.login_bursts(log).collect()]
    assert sorted(found) == [b for b in expected if b[2] > 1]


def test_only_leading_pages_become_rows(spark):
    seen = spark.range(400).select(F.format_string("/p%03d", "id").alias("url"), F.timestamp_seconds(F.lit(T0)).alias("ts"))
    counts, leading = pages.page_counts(seen), leading_counts(seen, "url", 600, 5, 5)
    assert counts.count() == 400 * 120
    assert leading.count() <= 4 * 5 * 120
    top = pages.hot_pages(seen).groupBy("window_end").agg(F.array_sort(F.collect_list("url")).alias("urls")).collect()
    assert len(top) == 120 and {tuple(r.urls) for r in top} == {tuple(f"/p{k:03d}" for k in range(5))}


def test_batches_are_compared_only_where_they_overlap(spark):
    rows = [(1, "a", 1, 0), (2, "a", 1, 0), (2, "a", 2, 1), (2, "b", 1, 1), (3, "a", 5, 1), (None, "a", 1, 0), (None, "a", 2, 1),
            (1, "b", 9, 2), (7, "a", 3, 2)]
    table = spark.createDataFrame(rows, "k INT, url STRING, hits INT, batch_id INT")
    expected = [(None, "a", 2), (1, "a", 1), (1, "b", 9), (2, "a", 2), (2, "b", 1), (3, "a", 5), (7, "a", 3)]
    for rising in (None, "k"):
        found = latest_per_key(table, ["k", "url"], rising=rising).collect()
        assert sorted(map(tuple, found), key=lambda r: (r[0] or 0, r[1])) == expected
