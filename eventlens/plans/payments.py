"""Payments and receipts: interval pairs, one-to-one reconciliation and order settlement.

The payment side is every order event that carries a transaction id, not
only ``pay`` rows.  A ``modify`` that reuses a transaction takes part too,
and shows up as a duplicate or an extra pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import MICROS
from eventlens.operators.joins import interval_join
from eventlens.plans.orders import order_status
from eventlens.sources.readers import read_order_log, read_receipt_log
from eventlens.sources.tables import load

BEFORE_S, AFTER_S = 3, 5
MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT, DUPLICATE = (
    "matched", "unmatched_pay", "unmatched_receipt", "duplicate")
COLUMNS = ["tx_id", "status", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts"]


def payment_side(orders: DataFrame) -> DataFrame:
    """Order events with a transaction id, any event type."""
    return orders.where(F.col("tx_id").isNotNull())


def payment_interval_join(orders: DataFrame, receipts: DataFrame, before_s: float = BEFORE_S,
                          after_s: float = AFTER_S) -> DataFrame:
    """Every (payment-side event, receipt) pair of a transaction with the receipt from
    ``before_s`` before to ``after_s`` after the event, both ends included."""
    pays = payment_side(orders).select("tx_id", "order_id", "event_type",
                                       F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    recs = receipts.select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
                           F.col("ts").alias("receipt_ts"), "pay_channel")
    pairs = interval_join(pays, recs, "tx_id", "r_tx", -before_s, after_s, "pay_ts", "receipt_ts")
    return pairs.select("tx_id", "order_id", "event_type", "pay_seq", "pay_ts",
                        "receipt_seq", "receipt_ts", "pay_channel")


def reconcile(orders: DataFrame, receipts: DataFrame, before_s: float | None = BEFORE_S,
              after_s: float | None = AFTER_S) -> DataFrame:
    """One-to-one reconciliation per transaction, labelling every input row once.

    Per transaction and side the first row by (ts, seq) takes part.  The two
    give one ``matched`` row when the receipt lies within the bounds (or
    always, with ``None`` bounds); otherwise each gives its own
    ``unmatched_pay`` / ``unmatched_receipt`` row.  Every other row is a
    ``duplicate``.  Firsts come from a partial aggregate per transaction, and
    duplicates are found by an anti join on the unique ``seq``, so a hot
    transaction never gathers in one task.

    Returns :data:`COLUMNS` plus ``order_id, event_type, pay_channel`` of the
    rows involved.
    """
    pays = payment_side(orders)
    first_pay = pays.groupBy("tx_id").agg(
        F.min(F.struct("ts", "seq", "order_id", "event_type")).alias("p"))
    first_rec = receipts.groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "pay_channel")).alias("r"))
    both = first_pay.join(first_rec, "tx_id", "full_outer")
    p, r = F.col("p"), F.col("r")
    if before_s is None:
        in_bounds = p.isNotNull() & r.isNotNull()
    else:
        rt, pt = F.unix_micros(r["ts"]), F.unix_micros(p["ts"])
        in_bounds = (p.isNotNull() & r.isNotNull()
                     & (rt >= pt - F.lit(int(before_s * MICROS))) & (rt <= pt + F.lit(int(after_s * MICROS))))

    def row(status, with_pay, with_rec):
        def side(cond, field):
            return F.when(F.lit(cond), field)
        return F.struct(
            F.lit(status).alias("status"),
            side(with_pay, p["seq"]).alias("pay_seq"), side(with_pay, p["ts"]).alias("pay_ts"),
            side(with_rec, r["seq"]).alias("receipt_seq"), side(with_rec, r["ts"]).alias("receipt_ts"),
            side(with_pay, p["order_id"]).alias("order_id"),
            side(with_pay, p["event_type"]).alias("event_type"),
            side(with_rec, r["pay_channel"]).alias("pay_channel"))

    outcomes = F.filter(F.array(
        F.when(in_bounds, row(MATCHED, True, True)),
        F.when(p.isNotNull() & ~in_bounds, row(UNMATCHED_PAY, True, False)),
        F.when(r.isNotNull() & ~in_bounds, row(UNMATCHED_RECEIPT, False, True))), lambda x: x.isNotNull())
    firsts = both.select("tx_id", F.explode(outcomes).alias("o")).select("tx_id", "o.*")

    pay_dups = (pays.join(first_pay.select(F.col("p.seq").alias("seq")), "seq", "left_anti")
                .select("tx_id", F.lit(DUPLICATE).alias("status"), F.col("seq").alias("pay_seq"),
                        F.col("ts").alias("pay_ts"), F.lit(None).cast("bigint").alias("receipt_seq"),
                        F.lit(None).cast("timestamp").alias("receipt_ts"), "order_id", "event_type",
                        F.lit(None).cast("string").alias("pay_channel")))
    rec_dups = (receipts.join(first_rec.select(F.col("r.seq").alias("seq")), "seq", "left_anti")
                .select("tx_id", F.lit(DUPLICATE).alias("status"), F.lit(None).cast("bigint").alias("pay_seq"),
                        F.lit(None).cast("timestamp").alias("pay_ts"), F.col("seq").alias("receipt_seq"),
                        F.col("ts").alias("receipt_ts"), F.lit(None).cast("bigint").alias("order_id"),
                        F.lit(None).cast("string").alias("event_type"), "pay_channel"))
    return firsts.unionByName(pay_dups).unionByName(rec_dups)


def payments_matched(orders: DataFrame, receipts: DataFrame, before_s: float | None = BEFORE_S,
                     after_s: float | None = AFTER_S) -> DataFrame:
    """Reconciliation rows: ``tx_id, status, pay_seq, pay_ts, receipt_seq, receipt_ts``."""
    return reconcile(orders, receipts, before_s, after_s).select(*COLUMNS)


def payments_matched_by_key(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconciliation on the transaction id alone, for a complete day-end batch."""
    return payments_matched(orders, receipts, None, None)


def unmatched_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """First payment-side rows of transactions with no receipt in time."""
    rows = reconcile(orders, receipts).where(F.col("status") == UNMATCHED_PAY)
    return rows.select("tx_id", "order_id", "event_type", "pay_seq", "pay_ts")


def unmatched_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """First receipts of transactions with no payment in time."""
    rows = reconcile(orders, receipts).where(F.col("status") == UNMATCHED_RECEIPT)
    return rows.select("tx_id", "receipt_seq", "receipt_ts", "pay_channel")


def order_settlement(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each order's status with the receipt matched to its first pay row, if any."""
    status = order_status(orders)
    matched = (reconcile(orders, receipts).where(F.col("status") == MATCHED)
               .select("pay_seq", "receipt_seq", "receipt_ts"))
    return status.join(matched, "pay_seq", "left").select(
        "order_id", "status", "tx_id", "receipt_seq", "receipt_ts")


def _inputs(spark: SparkSession, folder: str):
    return (read_order_log(load(spark, folder, "order_events")),
            read_receipt_log(load(spark, folder, "receipts")))


def run_payment_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    return payment_interval_join(*_inputs(spark, folder))


def run_payments_matched(spark: SparkSession, folder: str) -> DataFrame:
    return payments_matched(*_inputs(spark, folder))


def run_payments_matched_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return payments_matched_by_key(*_inputs(spark, folder))


def run_unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_payments(*_inputs(spark, folder))


def run_unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_receipts(*_inputs(spark, folder))


def run_order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return order_settlement(*_inputs(spark, folder))
