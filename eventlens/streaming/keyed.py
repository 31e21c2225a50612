"""State per key inside a stream, handed to Python for many keys at once.

A Python call for every key takes some milliseconds, however few rows the key has.  Keys are therefore
dealt over ``BUCKETS`` groups by their hash.  A group is one call per micro-batch and keeps the states of
its open keys in one value, so the calls of a batch are bounded however many keys it holds.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKETS = 96
WHOLE_NUMBERS = {"tinyint", "smallint", "int", "bigint"}

# A judge takes a key's state (None at first), its new rows (dicts), the watermark in microseconds and
# whether the key is called because its time has come.  It returns the new state (None: forget the key),
# output rows (dicts) and the time in microseconds after which to call again without rows, or None.
Judge = Callable[[object, list, int, bool], tuple[object, list, int | None]]


def keyed_states(rows: DataFrame, keys: list[str], columns: list[str], judge: Judge, output_schema: str) -> DataFrame:
    """Run ``judge`` over the rows of each key; returns its output rows with the key's values.

    ``rows`` has a watermark.  Its end-of-input markers and rows without a key only move that.  What ``judge``
    uses besides the standard library, PySpark and pandas must be registered for pickling by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    # a null would turn the whole numbers beside it into floating-point ones
    filled = [F.coalesce(k, F.lit("1970-01-01" if kinds[k] == "date" else "0").cast(kinds[k])).alias(f"_key{i}") for i, k in enumerate(keys)]
    skipped = F.col("_marker")
    for k in keys:
        skipped = skipped | F.col(k).isNull()
    others = [c for c in rows.columns if c not in keys and c != "_marker"]
    dealt = rows.select(F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("_bucket"), *filled, skipped.alias("_skipped"), *others)
    out = [field.split() for field in output_schema.split(",")]

    def values(chunk: pd.DataFrame, name: str, kind: str) -> list:
        column = chunk[name]
        if not column.isna().any():
            return column.astype("int64").tolist() if kind in WHOLE_NUMBERS else column.tolist()
        convert = int if kind in WHOLE_NUMBERS else lambda value: value
        return [None if pd.isna(value) else convert(value) for value in column.tolist()]

    def run(bucket, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark_ms = max(state.getCurrentWatermarkMs(), 0)
        known = pickle.loads(state.get[0]) if state.exists else {}
        events = {key: [] for key, (_, wake_ms) in known.items() if wake_ms is not None and wake_ms < watermark_ms}
        for chunk in chunks:
            chunk = chunk[~chunk["_skipped"].astype(bool)]
            named = [values(chunk, c, kinds[c]) for c in columns]
            for key, *row in zip(zip(*[values(chunk, f"_key{i}", kinds[k]) for i, k in enumerate(keys)]), *named):
                events.setdefault(key, []).append(dict(zip(columns, row)))
        found = []
        for key, new in events.items():
            kept, outputs, wake_us = judge(known.get(key, (None, None))[0], new, watermark_ms * 1000, not new)
            found += [{**row, **dict(zip(keys, key))} for row in outputs]
            if kept is None:
                known.pop(key, None)
            else:
                known[key] = (kept, None if wake_us is None else max(wake_us // 1000, watermark_ms) + 1)
        if known:
            state.update((pickle.dumps(known),))
            if wakes := [wake_ms for _, wake_ms in known.values() if wake_ms is not None]:
                state.setTimeoutTimestamp(min(wakes))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame({name: pd.Series([row[name] for row in found], dtype="datetime64[us]" if kind == "timestamp" else object)
                                for name, kind in out})

    return dealt.groupBy("_bucket").applyInPandasWithState(
        run, output_schema, "known BINARY", "append", GroupStateTimeout.EventTimeTimeout)
