"""Order settlement with event-time timers.

Each order keeps its first create and first pay, in arrival order, as
state.  A create waits for its pay until the watermark has passed 15 minutes
after it, a pay for its create until the watermark has passed the pay.  A row
is only written once it is final, so no order is ever reported as timed out
and later as paid.  When the other side comes after all, the order gets both
``timed_out`` and ``orphan_payment``, and the row that stood alone is written
again with both times.

The watermark follows ``seen``, the greatest event time up to and including
each row.  It never falls in arrival order, so Spark drops no row as late.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from eventlens.streaming.keyed import keyed_states
from eventlens.streaming.ordered import to_timestamp_us

MICROS = 1_000_000
DELAY_US = 3 * MICROS
TIMEOUT_US = 15 * 60 * MICROS
#: Settled orders are remembered this long, so that a repeated create or pay adds nothing.
KEEP_US = 30 * 86_400 * MICROS
STATUS_SCHEMA = "order_id bigint, status string, create_ts timestamp, pay_ts timestamp"
NEVER = -(1 << 62)


def final_statuses(create: tuple | None, pay: tuple | None, watermark_us: int) -> tuple[list[str], int | None]:
    """The statuses that are final at a watermark, and when to look again.

    ``create`` and ``pay`` are (event time, seq, watermark met on arrival), in microseconds.
    """
    if pay is None:
        deadline = create[0] + TIMEOUT_US
        return (["timed_out"], None) if watermark_us >= deadline else ([], deadline)
    if create is None:
        return (["orphan_payment"], None) if watermark_us >= pay[0] else ([], pay[0])
    deadline = create[0] + TIMEOUT_US
    if create[1] < pay[1]:
        if pay[2] >= deadline:
            return ["timed_out", "orphan_payment"], None
        return ["paid" if pay[0] < deadline else "paid_late"], None
    if create[2] < pay[0]:
        return ["paid_before_create"], None
    if watermark_us >= deadline:
        return ["orphan_payment", "timed_out"], None
    return ["orphan_payment"], deadline


def settled_orders(tagged: DataFrame) -> DataFrame:
    """Final statuses of orders as a stream; of two rows with one (order_id, status), the later one holds."""
    for module in (__name__, to_timestamp_us.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    rows = (tagged.where(F.col("_marker") | F.col("event_type").isin("create", "pay"))
            .select("order_id", "event_type", "seq", F.unix_micros("ts").alias("ts_us"), "hw_us", "_marker",
                    F.timestamp_micros(F.greatest(F.unix_micros("ts"), "hw_us")).alias("seen"))
            .withWatermark("seen", f"{DELAY_US // MICROS} seconds"))

    def settle(state, events: list, watermark_us: int, expired: bool):
        # per side its event time, place in arrival order and the watermark it met; then how many rows are written
        create, pay, written = state or (None, None, 0)
        known = {"create": create, "pay": pay}
        sides = dict(known)
        for e in events:
            kind = e["event_type"]
            if known[kind] is None and (sides[kind] is None or e["seq"] < sides[kind][1]):
                sides[kind] = (e["ts_us"], e["seq"], NEVER if e["hw_us"] is None else e["hw_us"] - DELAY_US)
        statuses, again = final_statuses(sides["create"], sides["pay"], watermark_us)
        if expired and again is None and len(statuses) == written:
            return None, [], None
        rows = []
        if statuses and (sides != known or len(statuses) != written):
            times = {f"{kind}_ts": side and to_timestamp_us(side[0]) for kind, side in sides.items()}
            rows = [{"status": status, **times} for status in statuses]
        latest = max(watermark_us, *(side[0] for side in sides.values() if side is not None))
        return (sides["create"], sides["pay"], len(statuses)), rows, again or latest + KEEP_US

    return keyed_states(rows, ["order_id"], ["event_type", "seq", "ts_us", "hw_us"], settle, STATUS_SCHEMA)
