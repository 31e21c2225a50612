"""The streaming jobs: tagging, the windowed query and its sink, with a runner.

Every job reads one raw log as a stream in arrival order.  It tags the rows
(:mod:`eventlens.streaming.arrival`), then runs its own query over the tagged
rows.  :func:`run_bounded` replays a finite input to the end and closes all
windows; :func:`start` runs both queries continuously.  Progress and state
live under ``work_dir``, which must be on storage shared by the cluster (see
:func:`eventlens.session.shared_dir`).  Restarting with the same ``work_dir``
resumes from saved progress.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.hashing import slot
from eventlens.operators.ranking import top_n
from eventlens.plans.ads import CAP, blacklist_warnings, number_clicks
from eventlens.plans.logins import login_bursts
from eventlens.plans.payments import payment_interval_join, payments_matched
from eventlens.sources import readers
from eventlens.streaming.arrival import close_input, in_files, read_tagged, start_tagging
from eventlens.streaming.corrections import Corrections, corrected, corrections_query, on_time, standing, stored_schema
from eventlens.streaming.ordered import ordered_detector, to_timestamp_us
from eventlens.streaming.rankings import ChangeLog, OpenRankings, RevisedRankings
from eventlens.streaming.settlement import STATUS_SCHEMA, settled_orders
from eventlens.streaming.sinks import BatchTable, latest_per_key, persisted
from eventlens.streaming.windows import (contribution_counts, exploded_windows, window_contributions,
                                          window_counts)

HOUR_S = 3600
MICROS_PER_S = 1_000_000


@dataclass(frozen=True)
class Job:
    """One streaming job over one raw log."""

    table: str
    build: Callable[[DataFrame, str], "object"]
    result: Callable[[SparkSession, str], DataFrame]
    output_mode: str = "append"
    shape: Callable[[DataFrame], DataFrame] | None = None


def _reader(table: str):
    return readers.READERS[table]


def _rejects(table: str):
    return lambda batch: readers.rejected(table, batch)


def _empty_reader_output(spark: SparkSession, table: str, raw_schema) -> DataFrame:
    return _reader(table)(spark.createDataFrame([], raw_schema))


def run_bounded(spark: SparkSession, job: Job, raw_stream: DataFrame, work_dir: str) -> DataFrame:
    """Replay a finite raw stream through ``job`` to its end and return the result table."""
    tagging = start_tagging(raw_stream, _reader(job.table), work_dir, _rejects(job.table), shape=job.shape)
    tagging.awaitTermination()
    rows = _empty_reader_output(spark, job.table, raw_stream.schema)
    close_input(spark, work_dir, rows, shape=job.shape)
    built = job.build(read_tagged(spark, work_dir, rows, shape=job.shape), work_dir)
    for query in _started(built, job.output_mode, work_dir, {"availableNow": True}):
        query.awaitTermination()
    return job.result(spark, work_dir)


def _started(built, mode: str, work_dir: str, trigger: dict) -> list:
    """Start what a job builds: one writer, or a list of (name, writer, output mode) for several queries."""
    named = built if isinstance(built, list) else [("query", built, mode)]
    return [writer.option("checkpointLocation", f"{work_dir}/checkpoints/{name}").outputMode(mode).trigger(**trigger).start()
            for name, writer, mode in named]


def start(spark: SparkSession, job: Job, raw_stream: DataFrame, work_dir: str,
          interval: str = "10 seconds"):
    """Run ``job`` continuously; returns the tagging and the windowed query."""
    tagging = start_tagging(raw_stream, _reader(job.table), work_dir, _rejects(job.table),
                            available_now=False, interval=interval, shape=job.shape)
    rows = _empty_reader_output(spark, job.table, raw_stream.schema)
    built = job.build(read_tagged(spark, work_dir, rows, shape=job.shape), work_dir)
    return tagging, _started(built, job.output_mode, work_dir, {"processingTime": interval})


def quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows the job's reader rejected, as ``source, seq, reason, raw``."""
    return (BatchTable(f"{work_dir}/quarantine")
            .read(spark, "source string, seq bigint, reason string, raw string, batch_id bigint")
            .drop("batch_id"))


def _file_sink(df: DataFrame, work_dir: str):
    return df.writeStream.format("parquet").option("path", f"{work_dir}/output")


def _file_result(schema: str):
    def read(spark: SparkSession, work_dir: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{work_dir}/output")
    return read


def _batch_result(schema: str, keys: list[str] | None = None):
    def read(spark: SparkSession, work_dir: str) -> DataFrame:
        table = BatchTable(f"{work_dir}/output").read(spark, f"{schema}, batch_id bigint")
        return latest_per_key(table, keys, rising=keys[0]) if keys else table.drop("batch_id")
    return read


class _EachBatch:
    """``foreachBatch`` body writing ``transform(batch)`` as one batch of an output table."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame]):
        self.table = BatchTable(path)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.transform(batch), batch_id)


def _each_batch(df: DataFrame, work_dir: str, transform):
    return df.writeStream.foreachBatch(_EachBatch(f"{work_dir}/output", transform))


# --- Hot items -------------------------------------------------------------

ITEM_SIZE_S, ITEM_SLIDE_S, TOP = 3600, 300, 5


def _is_view():
    return F.col("behavior") == "pv"


def _item_contributions(tagged: DataFrame) -> DataFrame:
    return window_contributions(tagged, ["item_id"], ITEM_SIZE_S, ITEM_SLIDE_S, keep=_is_view())


def _item_counts(contributions: DataFrame) -> DataFrame:
    return contribution_counts(contributions, ["item_id"], ITEM_SIZE_S, ITEM_SLIDE_S, "view_count")


ITEM_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, item_id bigint, view_count bigint"

item_view_counts_job = Job(
    "behavior_log",
    lambda tagged, work_dir: _file_sink(_item_counts(tagged), work_dir),
    _file_result(ITEM_COUNTS_SCHEMA), shape=_item_contributions)


def _rank_items(batch: DataFrame) -> DataFrame:
    ranked = top_n(batch, ["window_end"], [F.desc("view_count"), F.asc("item_id")], TOP)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "item_id", "view_count")


hot_items_job = Job(
    "behavior_log",
    lambda tagged, work_dir: _each_batch(_item_counts(tagged), work_dir, _rank_items),
    _batch_result("window_end timestamp, rank int, item_id bigint, view_count bigint"),
    shape=_item_contributions)

# The ranking stated in SQL over a view of counts: those a batch changed and those ranked before.
RANKING_SQL = """
SELECT item_id, cnt, window_end, row_num FROM (
  SELECT item_id, cnt, window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS BIGINT) AS row_num
  FROM {view}
) WHERE row_num <= 5
"""

# Counting stated in SQL over the registered stream of behaviour rows, whose event time is ts.
# A view counts only in windows that end after every event that arrived before it.
COUNTING_SQL = """
SELECT item_id, w.end AS window_end, count(*) AS cnt
FROM (SELECT item_id, hw_us, window(ts, '1 hour', '5 minutes') AS w FROM {view} WHERE behavior = 'pv')
WHERE hw_us IS NULL OR hw_us < unix_micros(w.end)
GROUP BY item_id, w
"""


class _SqlRanking:
    def __init__(self, view: str):
        self.view = view

    def __call__(self, counts: DataFrame) -> DataFrame:
        counts.createOrReplaceTempView(self.view)
        return counts.sparkSession.sql(RANKING_SQL.format(view=self.view))


def _sql_counts(tagged: DataFrame, view: str) -> DataFrame:
    tagged.withWatermark("ts", "0 seconds").createOrReplaceTempView(view)
    return tagged.sparkSession.sql(COUNTING_SQL.format(view=view))


def _item_change_log(counts: DataFrame, work_dir: str, view: str):
    rankings = OpenRankings(f"{work_dir}/standing", "item_id", "cnt", 2 * ITEM_SIZE_S, _SqlRanking(view))
    return counts.writeStream.foreachBatch(ChangeLog(work_dir, rankings))


CHANGELOG_SCHEMA = "item_id bigint, cnt bigint, window_end timestamp, row_num bigint, is_add boolean"


def change_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """Additions and removals of ranking rows, with the batch that made them."""
    return BatchTable(f"{work_dir}/output").read(spark, f"{CHANGELOG_SCHEMA}, batch_id bigint")


def _changelog_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Apply the change log: the ranking rows that stand after all additions and removals."""
    net = change_log(spark, work_dir).groupBy("item_id", "cnt", "window_end", "row_num").agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("_n"))
    return net.where("_n > 0").select("item_id", "cnt", "window_end", "row_num")


hot_items_sql_job = Job(
    "behavior_log",
    lambda tagged, work_dir: _item_change_log(_sql_counts(tagged, "behavior_stream"), work_dir, "item_counts"),
    _changelog_result, output_mode="update")

hot_items_table_job = Job(
    "behavior_log",
    lambda tagged, work_dir: _item_change_log(
        contribution_counts(tagged, ["item_id"], ITEM_SIZE_S, ITEM_SLIDE_S, "cnt", append=False), work_dir, "item_count_table"),
    _changelog_result, output_mode="update", shape=_item_contributions)

# --- Marketing -------------------------------------------------------------

MARKET_SIZE_S, MARKET_SLIDE_S = 3600, 5
MARKET_SCHEMA = ("window_start timestamp, window_end timestamp, channel string, behavior string, "
                 "event_count bigint")


def _channel_contributions(tagged: DataFrame) -> DataFrame:
    return window_contributions(tagged, ["channel", "behavior"], MARKET_SIZE_S, MARKET_SLIDE_S,
                                keep=F.col("behavior") != "UNINSTALL")


def _total_contributions(tagged: DataFrame) -> DataFrame:
    return window_contributions(tagged, [], MARKET_SIZE_S, MARKET_SLIDE_S,
                                keep=F.col("behavior") != "INSTALL")


def _channel_counts(contributions: DataFrame) -> DataFrame:
    counts = contribution_counts(contributions, ["channel", "behavior"], MARKET_SIZE_S, MARKET_SLIDE_S,
                                 "event_count")
    return counts.select("window_start", "window_end", "channel", "behavior", "event_count")


def _total_counts(contributions: DataFrame) -> DataFrame:
    counts = contribution_counts(contributions, [], MARKET_SIZE_S, MARKET_SLIDE_S, "event_count")
    return counts.select("window_start", "window_end", F.lit("total").alias("channel"),
                         F.lit("total").alias("behavior"), "event_count")


# The 720 windows per row are reached from per-batch partial counts, so the
# stream expands (key, window range) groups instead of single rows.
channel_marketing_job = Job(
    "market_events", lambda contributions, work_dir: _file_sink(_channel_counts(contributions), work_dir),
    _file_result(MARKET_SCHEMA), shape=_channel_contributions)

total_marketing_job = Job(
    "market_events", lambda contributions, work_dir: _file_sink(_total_counts(contributions), work_dir),
    _file_result(MARKET_SCHEMA), shape=_total_contributions)

# --- Visitors --------------------------------------------------------------


def _visitor_rows(tagged: DataFrame, with_slot: bool) -> DataFrame:
    """Views per hour that still count; in append mode the end markers pass too (see window_counts)."""
    base = tagged.withColumn("_slot", slot(F.col("user_id"))) if with_slot else tagged
    rows = exploded_windows(base, HOUR_S, HOUR_S, ["user_id", "behavior", *(["_slot"] if with_slot else [])])
    if with_slot:
        return rows.where(~F.col("_marker") & _is_view())
    return rows.where(F.col("_marker") | _is_view())


def _unique_visitors(tagged: DataFrame) -> DataFrame:
    firsts = _visitor_rows(tagged, False).dropDuplicates(["window_end", "user_id"])
    return firsts.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitors"))


unique_visitors_job = Job(
    "behavior_log", lambda tagged, work_dir: _file_sink(_unique_visitors(tagged), work_dir),
    _file_result("window_end timestamp, visitors bigint"))


def _visitor_slots(tagged: DataFrame) -> DataFrame:
    firsts = _visitor_rows(tagged, True).dropDuplicates(["window_end", "_slot"])
    return firsts.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitor_slots"))


bitmap_visitors_job = Job(
    "behavior_log",
    lambda tagged, work_dir: _each_batch(_visitor_slots(tagged), work_dir, lambda b: b),
    _batch_result("window_end timestamp, visitor_slots bigint", ["window_end"]),
    output_mode="update")

# --- Page counts -----------------------------------------------------------

PAGE_SIZE_S, PAGE_SLIDE_S = 600, 5
# A line counts in a window ending at e while its high-water mark, less the
# 1 s delay, is before e - 1 ms + 60 s: hw < e + 60.999 s.
PAGE_ALLOWED_US = 60_999_000


def _page_counts(tagged: DataFrame) -> DataFrame:
    return window_counts(tagged, ["url"], PAGE_SIZE_S, PAGE_SLIDE_S, "hits",
                         allowed_us=PAGE_ALLOWED_US, append=False)


def _page_contributions(tagged: DataFrame) -> DataFrame:
    return window_contributions(tagged, ["url"], PAGE_SIZE_S, PAGE_SLIDE_S, allowed_us=PAGE_ALLOWED_US)


def _page_contribution_counts(contributions: DataFrame) -> DataFrame:
    return contribution_counts(contributions, ["url"], PAGE_SIZE_S, PAGE_SLIDE_S, "hits",
                               allowed_us=PAGE_ALLOWED_US, append=False)


stream_page_counts_job = Job(
    "access_log",
    lambda contributions, work_dir: _each_batch(_page_contribution_counts(contributions), work_dir,
                                                lambda b: b),
    _batch_result("window_start timestamp, window_end timestamp, url string, hits bigint",
                  ["window_end", "url"]),
    output_mode="update", shape=_page_contributions)

# --- Ordered detectors -----------------------------------------------------

ORDER_TIMEOUT_US = 15 * 60 * MICROS_PER_S
LOGIN_WITHIN_US = 2 * MICROS_PER_S


def _pair_step(machine: dict, events: list, watermark_us: int):
    """Adjacent failures less than 2 s apart; the state is the last released event."""
    out = []
    last = machine.get("last")
    for e in events:
        if last and last["fail"] and e["fail"] and e["ts_us"] - last["ts_us"] < LOGIN_WITHIN_US:
            out.append({"user_id": None, "first_seq": last["seq"], "second_seq": e["seq"],
                        "first_fail_ts": to_timestamp_us(last["ts_us"]),
                        "second_fail_ts": to_timestamp_us(e["ts_us"])})
        last = {"ts_us": e["ts_us"], "seq": e["seq"], "fail": e["fail"]}
    return ({"last": last} if last else {}), out, None


PAIRS_SCHEMA = ("user_id bigint, first_seq bigint, second_seq bigint, first_fail_ts timestamp, "
                "second_fail_ts timestamp")


def _login_pairs(tagged: DataFrame) -> DataFrame:
    marked = tagged.withColumn("fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    return ordered_detector(marked, "user_id", ["fail"], _pair_step, PAIRS_SCHEMA, late_s=3, delay_s=3)


login_fail_cep_job = Job(
    "login_events", lambda tagged, work_dir: _file_sink(_login_pairs(tagged), work_dir),
    _file_result(PAIRS_SCHEMA))


def _create_pay_step(machine: dict, events: list, watermark_us: int):
    """Each create takes the first later pay within 15 min; otherwise it times out."""
    open_creates = machine.get("open", [])
    out = []

    def close(create: dict, pay: dict | None) -> None:
        deadline = create["ts_us"] + ORDER_TIMEOUT_US
        paid = pay is not None and pay["ts_us"] < deadline
        out.append({"create_seq": create["seq"], "create_ts": to_timestamp_us(create["ts_us"]),
                    "status": "paid" if paid else "timed_out", "pay_seq": pay["seq"] if paid else None,
                    "pay_ts": to_timestamp_us(pay["ts_us"]) if paid else None,
                    "timeout_ts": None if paid else to_timestamp_us(deadline)})

    for e in events:
        if e["kind"] == "create":
            open_creates.append({"seq": e["seq"], "ts_us": e["ts_us"]})
        elif e["kind"] == "pay":
            for c in open_creates:
                close(c, e)
            open_creates = []
    still = []
    for c in open_creates:
        if c["ts_us"] + ORDER_TIMEOUT_US <= watermark_us:
            close(c, None)
        else:
            still.append(c)
    deadline = min((c["ts_us"] + ORDER_TIMEOUT_US for c in still), default=None)
    return ({"open": still} if still else {}), out, deadline


CREATE_PAY_SCHEMA = ("order_id bigint, create_seq bigint, create_ts timestamp, status string, pay_seq bigint, pay_ts timestamp, "
                     "timeout_ts timestamp")


def _create_pay(tagged: DataFrame) -> DataFrame:
    kinds = tagged.withColumn("kind", F.col("event_type"))
    return ordered_detector(kinds.where(F.col("_marker") | F.col("kind").isin("create", "pay")),
                            "order_id", ["kind"], _create_pay_step, CREATE_PAY_SCHEMA,
                            late_s=3, delay_s=3)


class _SplitByStatus:
    """``foreachBatch`` body: paid creates to the main table, timeouts to the side table."""

    def __init__(self, work_dir: str):
        self.main = BatchTable(f"{work_dir}/output")
        self.side = BatchTable(f"{work_dir}/side_output")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            self.main.write(rows.where(F.col("status") == "paid"), batch_id)
            self.side.write(rows.where(F.col("status") != "paid"), batch_id)


def _create_pay_query(tagged: DataFrame, work_dir: str):
    return _create_pay(tagged).writeStream.foreachBatch(_SplitByStatus(work_dir))


def _create_pay_result(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = f"{CREATE_PAY_SCHEMA}, batch_id bigint"
    main = BatchTable(f"{work_dir}/output").read(spark, schema)
    side = BatchTable(f"{work_dir}/side_output").read(spark, schema)
    return main.unionByName(side).drop("batch_id")


orders_paid_job = Job("order_events", _create_pay_query, _create_pay_result)

# The same detection, each create with the one time that settled it.
order_timeout_cep_job = Job(
    "order_events", _create_pay_query,
    lambda spark, work_dir: _create_pay_result(spark, work_dir).select(
        "order_id", "create_seq", F.col("status").alias("result"), F.coalesce("pay_ts", "timeout_ts").alias("event_ts")))


def _burst_step(machine: dict, events: list, watermark_us: int):
    """Fixed-horizon failure bursts; the state is the open burst, if any."""
    out = []
    burst = machine.get("burst")

    def close(b):
        if b and b["n"] >= 2:
            out.append({"first_seq": b["seq"], "first_fail_ts": to_timestamp_us(b["a"]),
                        "last_fail_ts": to_timestamp_us(b["last"]), "fail_count": b["n"]})

    for e in events:
        inside = burst is not None and e["ts_us"] <= burst["a"] + LOGIN_WITHIN_US
        if e["fail"]:
            if inside:
                burst["n"] += 1
                burst["last"] = e["ts_us"]
            else:
                close(burst)
                burst = {"a": e["ts_us"], "seq": e["seq"], "last": e["ts_us"], "n": 1}
        elif burst is not None:
            if not inside:
                close(burst)
            burst = None
    if burst is not None and burst["a"] + LOGIN_WITHIN_US <= watermark_us:
        close(burst)
        burst = None
    deadline = burst["a"] + LOGIN_WITHIN_US if burst else None
    return ({"burst": burst} if burst else {}), out, deadline


BURSTS_SCHEMA = ("user_id bigint, first_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, "
                 "fail_count bigint")
# Rows at least this far behind are left to the corrections.
LATE_S = 3


def _login_bursts(tagged: DataFrame) -> DataFrame:
    marked = tagged.withColumn("fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
    return ordered_detector(marked, "user_id", ["fail"], _burst_step, BURSTS_SCHEMA, late_s=LATE_S, delay_s=LATE_S)


def _bursts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alert table: bursts as first reported, with those of late users replaced."""
    return corrected(spark, _file_result(BURSTS_SCHEMA)(spark, work_dir), work_dir, ["user_id"], "first_seq")


login_fail_job = Job(
    "login_events",
    lambda tagged, work_dir: [
        ("query", _file_sink(_login_bursts(tagged), work_dir), "append"),
        ("corrections", corrections_query([tagged], LATE_S, Corrections(
            work_dir, ["user_id"], {"login_events": (f"{work_dir}/tagged", stored_schema(tagged))}, login_bursts)), "append"),
    ],
    _bursts_result)

# --- Order status ----------------------------------------------------------

class _RouteSettled:
    """``foreachBatch`` body: paid orders to the main table, the others to the side table."""

    MAIN = ("paid", "paid_before_create")

    def __init__(self, work_dir: str):
        self.main = BatchTable(f"{work_dir}/output")
        self.side = BatchTable(f"{work_dir}/side_output")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as settled:
            self.main.write(settled.where(F.col("status").isin(*self.MAIN)), batch_id)
            self.side.write(settled.where(~F.col("status").isin(*self.MAIN)), batch_id)


def settled_side(spark: SparkSession, work_dir: str, table: str = "side_output") -> DataFrame:
    """The order job's side table (or its main one, ``output``), keyed by order and status."""
    rows = BatchTable(f"{work_dir}/{table}").read(spark, f"{STATUS_SCHEMA}, batch_id bigint")
    return latest_per_key(rows, ["order_id", "status"])


order_status_job = Job(
    "order_events",
    lambda tagged, work_dir: settled_orders(tagged).writeStream.foreachBatch(_RouteSettled(work_dir)),
    lambda spark, work_dir: settled_side(spark, work_dir, "output").unionByName(settled_side(spark, work_dir)))

# --- Payments and receipts: two input streams -------------------------------


@dataclass(frozen=True)
class PairJob:
    """A streaming job over two raw logs, each tagged on its own."""

    tables: tuple[str, str]
    build: Callable[[DataFrame, DataFrame, str], "object"]
    result: Callable[[SparkSession, str], DataFrame]
    output_mode: str = "append"


def run_bounded_pair(spark: SparkSession, job: PairJob, raw_streams: tuple[DataFrame, DataFrame],
                     work_dir: str) -> DataFrame:
    """Replay two finite raw streams through ``job`` and return its result table."""
    tagged = []
    for table, raw in zip(job.tables, raw_streams):
        side_dir = f"{work_dir}/{table}"
        start_tagging(raw, _reader(table), side_dir, _rejects(table)).awaitTermination()
        shape = _empty_reader_output(spark, table, raw.schema)
        close_input(spark, side_dir, shape)
        tagged.append(read_tagged(spark, side_dir, shape))
    for query in _started(job.build(*tagged, work_dir), job.output_mode, work_dir, {"availableNow": True}):
        query.awaitTermination()
    return job.result(spark, work_dir)


def start_pair(spark: SparkSession, job: PairJob, raw_streams: tuple[DataFrame, DataFrame], work_dir: str,
               interval: str = "10 seconds") -> list:
    """Run ``job`` over two endless raw streams; returns its queries, the tagging ones first."""
    tagging, tagged = [], []
    for table, raw in zip(job.tables, raw_streams):
        side_dir = f"{work_dir}/{table}"
        shape = _empty_reader_output(spark, table, raw.schema)
        tagging.append(start_tagging(raw, _reader(table), side_dir, _rejects(table), available_now=False, interval=interval))
        tagged.append(read_tagged(spark, side_dir, shape))
    return [*tagging, *_started(job.build(*tagged, work_dir), job.output_mode, work_dir, {"processingTime": interval})]


def _pair_corrections(orders: DataFrame, receipts: DataFrame, work_dir: str, judge: Callable[..., DataFrame]):
    """Judge transactions with a late row again, from all their stored order events and receipts."""
    history = {name: (f"{work_dir}/{name}/tagged", stored_schema(rows))
               for name, rows in (("order_events", orders), ("receipts", receipts))}
    return corrections_query([orders.where(F.col("_marker") | F.col("tx_id").isNotNull()), receipts], LATE_S,
                             Corrections(work_dir, ["tx_id"], history, judge))


PAY_BEFORE_US, PAY_AFTER_US = 3 * MICROS_PER_S, 5 * MICROS_PER_S
INTERVAL_SCHEMA = ("tx_id string, order_id bigint, event_type string, pay_seq bigint, pay_ts timestamp, "
                   "receipt_seq bigint, receipt_ts timestamp")


def _interval_pairs(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    pays = (on_time(orders, LATE_S).where(F.col("_marker") | F.col("tx_id").isNotNull())
            .select("tx_id", "order_id", "event_type", F.col("seq").alias("pay_seq"),
                    F.col("ts").alias("pay_ts"))
            .withWatermark("pay_ts", f"{LATE_S} seconds"))
    recs = (on_time(receipts, LATE_S)
            .select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
                    F.col("ts").alias("receipt_ts"))
            .withWatermark("receipt_ts", f"{LATE_S} seconds"))
    cond = ((F.col("tx_id") == F.col("r_tx"))
            & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr("INTERVAL 3 SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr("INTERVAL 5 SECONDS")))
    return pays.join(recs, cond, "inner").select(*[c.split()[0] for c in INTERVAL_SCHEMA.split(", ")])


def _all_pairs(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    return payment_interval_join(orders, receipts).drop("pay_channel")


tx_match_join_job = PairJob(
    ("order_events", "receipts"),
    lambda orders, receipts, work_dir: [
        ("query", _file_sink(_interval_pairs(orders, receipts), work_dir), "append"),
        ("corrections", _pair_corrections(orders, receipts, work_dir, _all_pairs), "append"),
    ],
    lambda spark, work_dir: corrected(spark, _file_result(INTERVAL_SCHEMA)(spark, work_dir), work_dir, ["tx_id"], "pay_seq"))


def _reconcile_step(machine: dict, events: list, watermark_us: int):
    """One-to-one reconciliation of a transaction's first payment-side row and first receipt."""
    out = []
    pay, rec = machine.get("pay"), machine.get("rec")

    def row(status, p=None, r=None):
        return {"status": status,
                "pay_seq": p["seq"] if p else None, "pay_ts": to_timestamp_us(p["ts_us"]) if p else None,
                "receipt_seq": r["seq"] if r else None,
                "receipt_ts": to_timestamp_us(r["ts_us"]) if r else None}

    def settle_pair():
        nonlocal pay, rec
        if pay["ts_us"] - PAY_BEFORE_US <= rec["ts_us"] <= pay["ts_us"] + PAY_AFTER_US:
            out.append(row("matched", pay, rec))
        else:
            if not pay.get("done"):
                out.append(row("unmatched_pay", p=pay))
            if not rec.get("done"):
                out.append(row("unmatched_receipt", r=rec))
        pay["done"] = rec["done"] = True

    for e in events:
        if e["side"] == "pay":
            if pay is not None:
                out.append(row("duplicate", p=e))
                continue
            pay = {"seq": e["seq"], "ts_us": e["ts_us"]}
            if rec is not None:
                settle_pair()
        else:
            if rec is not None:
                out.append(row("duplicate", r=e))
                continue
            rec = {"seq": e["seq"], "ts_us": e["ts_us"]}
            if pay is not None:
                settle_pair()
    # A lone first row is settled once no partner within bounds can still be released.
    if pay is not None and rec is None and not pay.get("done") and pay["ts_us"] + PAY_AFTER_US <= watermark_us:
        out.append(row("unmatched_pay", p=pay))
        pay["done"] = True
    if rec is not None and pay is None and not rec.get("done") and rec["ts_us"] + PAY_BEFORE_US <= watermark_us:
        out.append(row("unmatched_receipt", r=rec))
        rec["done"] = True
    waiting = [x["ts_us"] + (PAY_AFTER_US if x is pay else PAY_BEFORE_US)
               for x in (pay, rec) if x is not None and not x.get("done")]
    return {"pay": pay, "rec": rec}, out, min(waiting, default=None)


RECON_SCHEMA = ("tx_id string, status string, pay_seq bigint, pay_ts timestamp, receipt_seq bigint, "
                "receipt_ts timestamp")


def _reconciled(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    pays = orders.where(F.col("_marker") | F.col("tx_id").isNotNull()).select(
        "tx_id", "seq", "ts", "hw_us", "_marker", F.lit("pay").alias("side"))
    recs = receipts.select("tx_id", "seq", "ts", "hw_us", "_marker", F.lit("receipt").alias("side"))
    return ordered_detector([pays, recs], "tx_id", ["side"], _reconcile_step, RECON_SCHEMA,
                            late_s=LATE_S, delay_s=LATE_S)


class _RouteByStatus:
    """``foreachBatch`` body: matched rows to the main table, each other status to its side table."""

    STATUSES = ("matched", "unmatched_pay", "unmatched_receipt", "duplicate")

    def __init__(self, work_dir: str):
        self.tables = {s: BatchTable(f"{work_dir}/{s}") for s in self.STATUSES}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            for status, table in self.tables.items():
                table.write(rows.where(F.col("status") == status), batch_id)


def _routed_result(spark: SparkSession, work_dir: str) -> DataFrame:
    parts = [BatchTable(f"{work_dir}/{s}").read(spark, f"{RECON_SCHEMA}, batch_id bigint")
             for s in _RouteByStatus.STATUSES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return corrected(spark, out.drop("batch_id"), work_dir, ["tx_id"], "status")


tx_match_job = PairJob(
    ("order_events", "receipts"),
    lambda orders, receipts, work_dir: [
        ("query", _reconciled(orders, receipts).writeStream.foreachBatch(_RouteByStatus(work_dir)), "append"),
        ("corrections", _pair_corrections(orders, receipts, work_dir, payments_matched), "append"),
    ],
    _routed_result)


# --- Hot pages with revisions and a late-lines table ------------------------

PAGE_RANK_SCHEMA = "window_end timestamp, rank int, url string, hits bigint"


def _rank_pages(counts: DataFrame) -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.desc("hits"), F.asc("url")], TOP)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "url", "hits")


def _page_rankings(tagged: DataFrame, work_dir: str):
    """Revise the ranking of every window whose counts changed."""
    open_s = 2 * PAGE_SIZE_S + PAGE_ALLOWED_US // MICROS_PER_S
    rankings = OpenRankings(f"{work_dir}/standing", "url", "hits", open_s, _rank_pages)
    return _page_counts(tagged).writeStream.foreachBatch(RevisedRankings(work_dir, rankings))


def _late_lines(tagged: DataFrame) -> DataFrame:
    """Lines every window ignores: high-water mark past the last window's end plus the allowed lateness."""
    last_end = (F.floor(F.unix_micros("ts") / F.lit(PAGE_SLIDE_S * MICROS_PER_S)) * F.lit(PAGE_SLIDE_S * MICROS_PER_S)
                + F.lit(PAGE_SIZE_S * MICROS_PER_S))
    late = ~F.col("_marker") & F.col("hw_us").isNotNull() & (F.col("hw_us") >= last_end + F.lit(PAGE_ALLOWED_US))
    return tagged.where(late).select("seq", "ip", "user_id", "ts", "method", "url")


hot_pages_job = Job(
    "access_log",
    lambda tagged, work_dir: [
        ("rankings", _page_rankings(tagged, work_dir), "update"),
        ("late_lines", _late_lines(tagged).writeStream.format("parquet")
         .option("path", f"{work_dir}/late_lines"), "append"),
    ],
    _batch_result(PAGE_RANK_SCHEMA, ["window_end", "rank"]),
    output_mode="update")


def late_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The hot-pages job's table of lines too late for every window."""
    return spark.read.schema("seq bigint, ip string, user_id string, ts timestamp, method string, url string") \
        .parquet(f"{work_dir}/late_lines")

# --- Ad clicks: daily cap, blacklist and province counts --------------------

DAY_US = 86400 * MICROS_PER_S
CAPPED_SCHEMA = ("user_id bigint, ad_id bigint, click_day date, kind string, seq bigint, ts timestamp, "
                 "province string, hw_us bigint, day_clicks bigint")


def _cap_step(machine: dict, events: list, watermark_us: int):
    """Number a (user, ad, day)'s clicks in (ts, seq) order; pass the first 100, warn at day end."""
    n = machine.get("n", 0)
    warn = machine.get("warn")
    day_end = machine.get("day_end")
    out = []
    for e in events:
        n += 1
        if day_end is None:
            day_end = (e["ts_us"] // DAY_US + 1) * DAY_US
        if n <= CAP:
            out.append({"kind": "pass", "seq": e["seq"], "ts": to_timestamp_us(e["ts_us"]),
                        "province": e["province"], "hw_us": e["hw_us"], "day_clicks": None})
        elif n == CAP + 1:
            warn = {"seq": e["seq"], "ts_us": e["ts_us"]}
    if day_end is not None and watermark_us >= day_end:
        if warn:
            out.append({"kind": "warn", "seq": warn["seq"], "ts": to_timestamp_us(warn["ts_us"]),
                        "province": None, "hw_us": None, "day_clicks": n})
        return {}, out, None
    return ({"n": n, "warn": warn, "day_end": day_end} if day_end else {}), out, day_end


class _CapBatch:
    """``foreachBatch`` body: passed clicks feed the province counts; warnings go to the blacklist."""

    def __init__(self, work_dir: str):
        self.passed = BatchTable(f"{work_dir}/passed")
        self.blacklist = BatchTable(f"{work_dir}/blacklist")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            passed = rows.where(F.col("kind") == "pass").select(
                "seq", "ts", "province", "hw_us", F.lit(False).alias("_marker"))
            self.passed.write(in_files(_province_contributions(passed)), batch_id)
            self.blacklist.write(rows.where(F.col("kind") == "warn").select(
                "user_id", "ad_id", "click_day", F.col("seq").alias("warn_seq"), F.col("ts").alias("warned_at"),
                "day_clicks"), batch_id)


PROVINCE_SCHEMA = "window_end timestamp, province string, clicks bigint"
CLICK_GROUP = ["user_id", "ad_id", "click_day"]
BLACKLIST = ["user_id", "ad_id", "click_day", "warn_seq", "warned_at", "day_clicks"]
# What the late clicks of a (user, ad, day) change: counts to add per province and window range, and its warning.
CLICK_CHANGES_SCHEMA = ("user_id bigint, ad_id bigint, click_day date, province string, k_lo bigint, k_hi bigint, n bigint, "
                        "warn_seq bigint, warned_at timestamp, day_clicks bigint, batch_id bigint")


def _province_contributions(passed: DataFrame) -> DataFrame:
    return window_contributions(passed, ["province"], MARKET_SIZE_S, MARKET_SLIDE_S)


def _dated(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("click_day", F.to_date("ts"))


def _click_changes(clicks: DataFrame) -> DataFrame:
    """Judge groups of clicks as a whole, and take off what the stream passed without their late clicks."""
    def passed(rows: DataFrame, sign: int) -> DataFrame:
        first = number_clicks(rows).where(F.col("click_no") <= CAP).withColumn("_marker", F.lit(False))
        counts = window_contributions(first, [*CLICK_GROUP, "province"], MARKET_SIZE_S, MARKET_SLIDE_S)
        return counts.withColumn("n", F.col("n") * sign)

    changes = passed(clicks, 1).unionByName(passed(on_time(clicks.withColumn("_marker", F.lit(False)), LATE_S), -1))
    changes = changes.groupBy(*CLICK_GROUP, "province", "k_lo", "k_hi").agg(F.sum("n").alias("n")).where("n != 0")
    return changes.unionByName(blacklist_warnings(clicks, CAP), allowMissingColumns=True)


def _capped(tagged: DataFrame, work_dir: str) -> list:
    """The cap, and its corrections for late clicks."""
    capped = ordered_detector(_dated(tagged), CLICK_GROUP, ["province", "hw_us"], _cap_step, CAPPED_SCHEMA,
                              late_s=LATE_S, delay_s=LATE_S)
    history = {"ad_clicks": (f"{work_dir}/tagged", stored_schema(tagged))}
    return [("cap", capped.writeStream.foreachBatch(_CapBatch(work_dir)), "append"),
            ("corrections", corrections_query([_dated(tagged)], LATE_S, Corrections(
                work_dir, CLICK_GROUP, history, _click_changes, _dated)), "append")]


def _passed_shape(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "seq bigint, ts timestamp, province string")


def _province_query(spark: SparkSession, work_dir: str) -> list:
    """Counts over the passed clicks; a windowed aggregate cannot follow the stateful cap in one query."""
    passed = read_tagged(spark, work_dir, _passed_shape(spark), table="passed", shape=_province_contributions)
    counts = contribution_counts(passed, ["province"], MARKET_SIZE_S, MARKET_SLIDE_S, "clicks")
    return [("provinces", _file_sink(counts.select("window_end", "province", "clicks"), work_dir), "append")]


def run_ad_province(spark: SparkSession, raw_stream: DataFrame, work_dir: str) -> DataFrame:
    """Replay finite ad clicks: cap, blacklist, then capped clicks per province and sliding hour.

    The cap drops a (user, ad, day)'s state when the day is over.  Its passed clicks go through a table as
    partial counts per (province, window range) to the province counts.  Late clicks have their whole day
    judged again, and correct the counts of windows that are closed.
    """
    table = "ad_clicks"
    start_tagging(raw_stream, _reader(table), work_dir, _rejects(table)).awaitTermination()
    shape = _empty_reader_output(spark, table, raw_stream.schema)
    close_input(spark, work_dir, shape)
    for query in _started(_capped(read_tagged(spark, work_dir, shape), work_dir), "append", work_dir, {"availableNow": True}):
        query.awaitTermination()
    close_input(spark, work_dir, _passed_shape(spark), table="passed", shape=_province_contributions)
    for query in _started(_province_query(spark, work_dir), "append", work_dir, {"availableNow": True}):
        query.awaitTermination()
    return province_clicks(spark, work_dir)


def start_ad_province(spark: SparkSession, raw_stream: DataFrame, work_dir: str, interval: str = "10 seconds") -> list:
    """Run the ad job over an endless stream of clicks; returns its queries.

    Read its tables with :func:`province_clicks` and :func:`blacklist`.
    """
    table = "ad_clicks"
    tagging = start_tagging(raw_stream, _reader(table), work_dir, _rejects(table), available_now=False, interval=interval)
    tagged = read_tagged(spark, work_dir, _empty_reader_output(spark, table, raw_stream.schema))
    built = [*_capped(tagged, work_dir), *_province_query(spark, work_dir)]
    return [tagging, *_started(built, "append", work_dir, {"processingTime": interval})]


def province_clicks(spark: SparkSession, work_dir: str) -> DataFrame:
    """The ad job's counts of closed windows, with the changes that late clicks made since."""
    counts = _file_result(PROVINCE_SCHEMA)(spark, work_dir)
    _, changes = standing(spark, work_dir, CLICK_GROUP, CLICK_CHANGES_SCHEMA)
    changes = changes.where("n IS NOT NULL").select("n", "province", F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
    end = F.timestamp_seconds(F.col("k") * MARKET_SLIDE_S + MARKET_SIZE_S)
    both = counts.unionByName(changes.select(end.alias("window_end"), "province", F.col("n").alias("clicks")))
    return both.groupBy("window_end", "province").agg(F.sum("clicks").alias("clicks")).where("clicks != 0")


def blacklist(spark: SparkSession, work_dir: str) -> DataFrame:
    """The ad job's blacklist table, as blacklist warnings."""
    schema = ("user_id bigint, ad_id bigint, click_day date, warn_seq bigint, warned_at timestamp, "
              "day_clicks bigint, batch_id bigint")
    warned = BatchTable(f"{work_dir}/blacklist").read(spark, schema).drop("batch_id")
    again, changes = standing(spark, work_dir, CLICK_GROUP, CLICK_CHANGES_SCHEMA)
    return warned.join(again, CLICK_GROUP, "left_anti").unionByName(changes.where("warn_seq IS NOT NULL").select(BLACKLIST)).select(BLACKLIST)
