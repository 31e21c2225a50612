"""Typed rows from logs kept as text: one event a line, fields joined by commas, no header and no quoting.

A line is valid when it has all fields of its log, whole numbers where numbers belong, and nothing empty but
what may be missing.  Other lines go to a quarantine.  The parsers work on batches and streams of lines alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventlens.functions.timefmt import from_epoch_seconds

FIELDS = {
    "behavior_log": ("user_id", "item_id", "category_id", "behavior", "epoch_s"),
    "ad_clicks": ("user_id", "ad_id", "province", "city", "epoch_s"),
    "login_events": ("user_id", "ip", "event_type", "epoch_s"),
    "order_events": ("order_id", "event_type", "tx_id", "epoch_s"),
    "receipts": ("tx_id", "pay_channel", "epoch_s"),
}
MAY_BE_EMPTY = {"ad_clicks": "city", "login_events": "ip", "order_events": "tx_id", "receipts": "pay_channel"}
NUMBERS = {"user_id": "bigint", "item_id": "bigint", "category_id": "int", "ad_id": "bigint", "order_id": "bigint",
           "epoch_s": "bigint"}
COLUMNS = ("log", "user_id", "item_id", "category_id", "behavior", "ad_id", "province", "city", "ip", "event_type",
           "order_id", "tx_id", "pay_channel", "ts")
# Times beyond this many seconds don't fit a timestamp.
MAX_EPOCH_S = 9_000_000_000_000


def _parsed(lines: DataFrame, log: str) -> DataFrame:
    """Each line (``value``) with its fields and whether it is ``valid``."""
    names, parts = FIELDS[log], F.split("value", ",", -1)

    def field(place: int, name: str) -> Column:
        text = F.get(parts, F.lit(place))
        if name in NUMBERS:
            return F.when(text.rlike("^-?[0-9]+$"), text.try_cast(NUMBERS[name]))
        return F.when(text != "", text)

    fields = lines.select("value", F.size(parts).alias("n_fields"), *[field(i, n).alias(n) for i, n in enumerate(names)])
    present = [F.col(n).isNotNull() for n in names if n != MAY_BE_EMPTY.get(log)]
    valid = reduce(Column.__and__, present, F.col("n_fields") == len(names))
    return fields.withColumn("valid", valid & F.coalesce(F.abs("epoch_s") <= MAX_EPOCH_S, F.lit(False)))


def typed_lines(lines: DataFrame, log: str) -> DataFrame:
    """The valid lines of one log as rows with a UTC event time ``ts``; repeated lines stay repeated."""
    names = [n for n in FIELDS[log] if n != "epoch_s"]
    return _parsed(lines, log).where("valid").select(*names, from_epoch_seconds("epoch_s").alias("ts"))


def broken_lines(lines: DataFrame, log: str) -> DataFrame:
    """The other lines of one log, as they are: ``log, line``."""
    return _parsed(lines, log).where("NOT valid").select(F.lit(log).alias("log"), F.col("value").alias("line"))


def load_text_logs(spark: SparkSession, paths: dict[str, str], quarantine: str) -> DataFrame:
    """All valid lines of the given text logs in one table; fields that a log lacks are null.

    ``paths`` maps log names to files or folders.  Broken lines are written to ``quarantine``, a new folder.
    """
    lines = {log: spark.read.text(path) for log, path in paths.items()}
    reduce(DataFrame.union, [broken_lines(df, log) for log, df in lines.items()]).write.parquet(quarantine)
    rows = [typed_lines(df, log).withColumn("log", F.lit(log)) for log, df in lines.items()]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return table.select(*[F.col(c) if c in table.columns else F.lit(None).cast(NUMBERS.get(c, "string")).alias(c) for c in COLUMNS])
