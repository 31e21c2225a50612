"""Logins: bursts of failures, adjacent failure pairs, accounts that share addresses, and accounts taken over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.operators.components import connected_components
from eventlens.operators.scan import Running, running, time_bucket
from eventlens.operators.sequences import BUCKET_S, consecutive_pairs, with_neighbours
from eventlens.session import use_checkpoint_dir
from eventlens.sources.readers import read_behavior_log, read_login_log
from eventlens.sources.tables import load

FAIL = "fail"
HORIZON_S = 2
MIN_FAILS = 2

# Runs of failures are folded in slices of this many seconds.
SLICE_S = 3600
_BURST = "struct<a:bigint,seq:bigint,last:bigint,n:bigint,stop:bigint>"


def login_fail_pairs(logins: DataFrame, within_s: float = HORIZON_S) -> DataFrame:
    """Neighbouring events of a user that are both failures less than ``within_s`` apart."""
    pairs = consecutive_pairs(logins, "user_id", F.col("event_type") == FAIL, within_s)
    return pairs.select("user_id", "first_seq", "second_seq",
                        F.col("first_ts").alias("first_fail_ts"),
                        F.col("second_ts").alias("second_fail_ts"))


def _next_entry(times: Column, begin: Column, entry: int, horizon_s: int) -> Column:
    """How long before the next slice the burst open at its begin started (0: none), given the same for this slice."""
    anchor = F.aggregate(times, begin - F.lit(entry or horizon_s + 1),
                         lambda a, x: F.when(x["t"] <= a + horizon_s, a).otherwise(x["t"]))
    ago = begin + F.lit(SLICE_S) - anchor
    return F.when(ago <= horizon_s, ago).otherwise(F.lit(0)).cast("int")


def _slice_bursts(times: Column, begin: Column, entry: Column, horizon_s: int) -> Column:
    """The bursts of one slice; the first may go on from the slice before, then its ``seq`` is null."""
    def burst(a, seq, last, n, stop):
        return F.struct(a.alias("a"), seq.alias("seq"), last.alias("last"), n.alias("n"), stop.alias("stop")).cast(_BURST)

    nothing = F.lit(None).cast("bigint")
    start = F.struct(burst(F.when(entry > 0, begin - entry), nothing, nothing, F.lit(0), nothing).alias("cur"),
                     F.array().cast(f"array<{_BURST}>").alias("done"))

    def step(acc, x):
        cur = acc["cur"]
        inside = F.coalesce(x["t"] <= cur["a"] + horizon_s, F.lit(False))
        grown = burst(cur["a"], cur["seq"], x["t"], cur["n"] + x["n"], x["stop"])
        fresh = burst(x["t"], x["seq"], x["t"], x["n"], x["stop"])
        closed = F.when(cur["n"] > 0, F.array_append(acc["done"], cur)).otherwise(acc["done"])
        return F.struct(F.when(inside, grown).otherwise(fresh).alias("cur"),
                        F.when(inside, acc["done"]).otherwise(closed).alias("done"))

    return F.aggregate(times, start, step, lambda acc: F.array_append(acc["done"], acc["cur"]))


def login_bursts(logins: DataFrame, horizon_s: int = HORIZON_S, min_fails: int = MIN_FAILS,
                 bucket_s: int = BUCKET_S) -> DataFrame:
    """Bursts of failures per user: ``user_id, first_seq, first_fail_ts, last_fail_ts, fail_count``.

    In (ts, seq) order a failure opens a burst anchored at its time ``a``; the
    burst takes the failures up to ``a + horizon``.  Any other event after the
    anchor and inside the horizon cancels it.  Otherwise a burst with at least
    ``min_fails`` failures is reported.  Event times are whole seconds.

    Every non-failure ends whatever burst is open, and so does a gap longer
    than the horizon.  The log therefore cuts into independent runs of
    failures, and only a run's last burst can be cancelled.  A run may never
    end, so its failures are counted per second and folded in slices of an
    hour.  A burst open at a slice's begin started at most ``horizon`` seconds
    before; each slice is tried with all of these starts, and the right one
    follows from the slices before it.
    """
    is_fail = F.coalesce(F.col("event_type") == FAIL, F.lit(False))
    linked = with_neighbours(logins.withColumn("_fail", is_fail), "user_id",
                             [F.col("_fail").alias("fail")], "prev", "next", bucket_s)
    fails = linked.where("_fail")
    gap = F.unix_micros("ts") - F.unix_micros(F.col("prev.ts"))
    starts_run = F.col("prev").isNull() | ~F.col("prev.fail") | (gap > F.lit(horizon_s * MICROS))
    keyed = running(fails.withColumn("_start", starts_run), ["user_id"], [F.col("ts"), F.col("seq")],
                    time_bucket("ts", bucket_s),
                    [Running("_run", F.when(F.col("_start"), F.struct("ts", "seq")), "max", "upto")])
    stop = F.when(~F.col("next.fail"), F.unix_seconds(F.col("next.ts")))
    seconds = keyed.groupBy("user_id", "_run", F.unix_seconds("ts").alias("t")).agg(
        F.min("seq").alias("seq"), F.count("*").alias("n"), F.max(stop).alias("stop"))
    begin = F.col("t") - F.pmod("t", F.lit(SLICE_S))
    slices = seconds.groupBy("user_id", "_run", begin.alias("begin")).agg(
        F.array_sort(F.collect_list(F.struct("t", "seq", "n", "stop"))).alias("times"))
    tried = slices.withColumn("next_entry", F.array(*[
        _next_entry(F.col("times"), F.col("begin"), entry, horizon_s) for entry in range(horizon_s + 1)]))
    before = Window.partitionBy("user_id", "_run").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.aggregate(F.collect_list("next_entry").over(before), F.lit(0), lambda entry, tries: F.get(tries, entry))
    bursts = (tried.withColumn("entry", entry)
              .select("user_id", "_run", F.explode(_slice_bursts(F.col("times"), F.col("begin"), F.col("entry"), horizon_s)).alias("b"))
              .groupBy("user_id", "_run", "b.a").agg(F.max("b.seq").alias("first_seq"), F.max("b.last").alias("last"),
                                                     F.sum("b.n").alias("fail_count"), F.max("b.stop").alias("stop")))
    cancelled = F.coalesce(F.col("stop") <= F.col("a") + horizon_s, F.lit(False))
    return bursts.where(~cancelled & (F.col("fail_count") >= min_fails)).select(
        "user_id", "first_seq", F.timestamp_seconds("a").alias("first_fail_ts"),
        F.timestamp_seconds("last").alias("last_fail_ts"), "fail_count")


def account_groups(logins: DataFrame) -> DataFrame:
    """Users linked by shared addresses, directly or over others: ``user_id, group_id, group_users``.

    Addresses are nodes beside the users, so an address shared by very many users has one link to each of
    them and not one per pair.  Users sort before addresses, so a group's smallest node is a user.
    """
    def node(user: Column, address: Column) -> Column:
        return F.struct(address.isNotNull().alias("address_node"), user.alias("user_id"), address.alias("ip"))

    nobody, nowhere = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    links = logins.where("ip != ''").select(node(nobody, F.col("ip")).alias("a"), node(F.col("user_id"), nowhere).alias("b"))
    linked = connected_components(links).where("NOT node.address_node").select("node.user_id", F.col("component.user_id").alias("group_id"))
    groups = logins.select("user_id").distinct().join(linked, "user_id", "left").withColumn("group_id", F.coalesce("group_id", "user_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_users"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_users")


def account_takeovers(logins: DataFrame, behavior: DataFrame) -> DataFrame:
    """Logins that succeeded after a burst of failures since the user's login before, with what was bought until the next.

    Purchases meet logins through a scan over both, in the order of time, so a busy user is spread over hours.
    """
    order, bucket = [F.col("ts"), F.col("seq")], time_bucket("ts", BUCKET_S)
    is_login = F.col("event_type") == "success"
    moment = F.struct("ts", "seq")
    linked = running(logins, ["user_id"], order, bucket, [Running("login", F.when(is_login, moment), "min", "from")])
    bursts = login_bursts(logins).select(F.col("first_seq").alias("seq"), F.lit(1).alias("burst"))
    stretches = (linked.where("login IS NOT NULL").join(bursts, "seq", "left").groupBy("user_id", "login")
                 .agg(F.count_if(F.col("event_type") == FAIL).alias("failures"), F.max("burst").alias("burst")).where("burst = 1"))
    known = logins.where(is_login & F.col("ip").isNotNull()).groupBy("user_id", "ip").agg(F.min(moment).alias("first"))
    suspects = (stretches.join(logins.where(is_login).select("user_id", "seq", "ip"), [F.col("login.seq") == F.col("seq")], "left_outer")
                .select(stretches["user_id"], "login", "ip", "failures").join(known, ["user_id", "ip"], "left"))

    # purchases belong to the latest second with a login at or before them
    purchases = behavior.where("behavior = 'buy'").select("user_id", "ts", F.lit(False).alias("login_here"))
    seconds = logins.where(is_login).select("user_id", "ts", F.lit(True).alias("login_here")).distinct()
    both = running(purchases.unionByName(seconds).withColumn("later", (~F.col("login_here")).cast("int")), ["user_id"],
                   [F.col("ts"), F.col("later")], time_bucket("ts", BUCKET_S),
                   [Running("since", F.when(F.col("login_here"), F.col("ts")), "max", "upto")])
    bought = both.where("NOT login_here AND since IS NOT NULL").groupBy("user_id", "since").agg(F.count("*").alias("purchases"))
    return suspects.join(bought, (suspects["user_id"] == bought["user_id"]) & (F.col("login.ts") == F.col("since")), "left").select(
        suspects["user_id"], F.col("login.seq").alias("login_seq"), F.col("login.ts").alias("login_ts"), "ip", "failures",
        F.when(F.col("ip").isNotNull(), F.col("first") == F.col("login")).alias("new_address"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"))


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_login_log(load(spark, folder, "login_events"))


def run_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return login_bursts(_logins(spark, folder))


def run_login_fail_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return login_fail_pairs(_logins(spark, folder))


def run_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    use_checkpoint_dir(spark)
    return account_groups(_logins(spark, folder))


def run_account_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    return account_takeovers(_logins(spark, folder), read_behavior_log(load(spark, folder, "behavior_log")))
