"""Orders: payment within fifteen minutes of creation, timeouts and the settlement status of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.operators.sequences import next_matching
from eventlens.sources.readers import read_order_log
from eventlens.sources.tables import load

CREATE, PAY = "create", "pay"
TIMEOUT_S = 15 * 60


def _creates_with_next_pay(orders: DataFrame) -> DataFrame:
    kinds = orders.where(F.col("event_type").isin(CREATE, PAY))
    linked = next_matching(kinds, "order_id", F.col("event_type") == PAY, "next_pay")
    return linked.where(F.col("event_type") == CREATE)


def _in_time(timeout_s: int):
    return (F.col("next_pay").isNotNull()
            & (F.unix_micros(F.col("next_pay.ts")) < F.unix_micros("ts") + F.lit(timeout_s * MICROS)))


def orders_paid(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Creates whose first later pay (by ts, seq) comes within the timeout.

    Returns ``order_id, create_seq, create_ts, pay_seq, pay_ts``; one pay may
    complete several creates.
    """
    creates = _creates_with_next_pay(orders)
    return creates.where(_in_time(timeout_s)).select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
        F.col("next_pay.seq").alias("pay_seq"), F.col("next_pay.ts").alias("pay_ts"))


def order_timeouts(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Creates with no pay in time: ``order_id, create_seq, create_ts, timeout_ts``."""
    creates = _creates_with_next_pay(orders)
    return creates.where(~_in_time(timeout_s)).select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
        (F.col("ts") + F.expr(f"INTERVAL {timeout_s} SECONDS")).alias("timeout_ts"))


def first_create_and_pay(orders: DataFrame) -> DataFrame:
    """Per order, its first create and first pay by arrival (``seq``), as structs."""
    def first(kind):
        return F.min(F.when(F.col("event_type") == kind, F.struct("seq", "ts", "tx_id"))).alias(kind)
    return (orders.where(F.col("event_type").isin(CREATE, PAY))
            .groupBy("order_id").agg(first(CREATE), first(PAY)))


def order_status(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Settle each order from its first create and first pay by arrival.

    ``paid`` / ``paid_late`` when the create arrived first (pay before or at
    least ``timeout_s`` after creation), ``paid_before_create`` when the pay
    arrived first, ``timed_out`` for a create only and ``orphan_payment`` for
    a pay only.  Returns ``order_id, status, create_ts, pay_ts`` and the first
    pay's ``pay_seq`` and ``tx_id`` for callers that link payments.
    """
    firsts = first_create_and_pay(orders)
    c, p = F.col(CREATE), F.col(PAY)
    late = F.unix_micros(p["ts"]) >= F.unix_micros(c["ts"]) + F.lit(timeout_s * MICROS)
    status = (F.when(p.isNull(), F.lit("timed_out"))
              .when(c.isNull(), F.lit("orphan_payment"))
              .when(p["seq"] < c["seq"], F.lit("paid_before_create"))
              .when(late, F.lit("paid_late"))
              .otherwise(F.lit("paid")))
    return firsts.select("order_id", status.alias("status"), c["ts"].alias("create_ts"),
                         p["ts"].alias("pay_ts"), p["seq"].alias("pay_seq"), p["tx_id"].alias("tx_id"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_log(load(spark, folder, "order_events"))


def run_orders_paid(spark: SparkSession, folder: str) -> DataFrame:
    return orders_paid(_orders(spark, folder))


def run_order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    return order_timeouts(_orders(spark, folder))


def run_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return order_status(_orders(spark, folder)).select("order_id", "status", "create_ts", "pay_ts")
