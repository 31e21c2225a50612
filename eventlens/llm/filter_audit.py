"""How filters of a collection overlap: what each removes after any others, from tables of failing ids.

Every filter has a table of the ids that fail it. For every set of filters that may have run before,
a left-anti join with these tables gives the documents still there, and a left-semi join those that
the next filter takes from them. All other figures follow from these removals.

Null texts count as empty. Rows that share an id fail together, and each counts. Documents without an
id are in no table of failing ids, so every filter keeps them. An empty collection has no parts and no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shared_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = r"[\x20\x09-\x0D]+"


def text_rules(text: Column) -> dict[str, Column]:
    """The filters that need one text only, each true where the text fails it.

    A: under 200 words; B: under half of the words distinct; C: over 3 % capitals A-Z; D: holds one of #$%&*|.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(documents: DataFrame) -> DataFrame:
    """Store one table of failing ids per filter, and return them as ``doc_id`` and ``filter``.

    Beside the rules of ``text_rules``, E fails every document whose text a smaller id has too.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rules = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in text_rules(text).items()]))
    facts = (documents.where("doc_id IS NOT NULL")
             .select("doc_id", rules.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")).checkpoint())
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = facts.join(firsts, "doc_id", "left_anti").select("doc_id", F.lit("E").alias("filter"))
    folder = shared_dir(spark, "failing-ids")
    (facts.select("doc_id", F.explode("failed").alias("filter")).union(copies).distinct()
     .write.partitionBy("filter").parquet(folder))
    return spark.read.schema("doc_id BIGINT, filter STRING").parquet(folder)


def removals(documents: DataFrame, failing: DataFrame, names: str) -> DataFrame:
    """Per part, set of earlier filters (``before``, one bit each) and next filter: what the next one removes.

    ``documents`` has ``doc_id``, ``part``, ``good`` and ``toxic``. Only documents that fail something take part.
    """
    bit = F.expr(f"shiftleft(1, instr('{names}', filter) - 1)")
    failing = failing.select(F.col("doc_id").alias("failing_id"), bit.alias("fails"))
    same = F.col("doc_id") == F.col("failing_id")
    suspects = documents.join(failing, same, "left_semi")
    # filters are compared as bits and not as a second key, so that the joins leave all rows where their ids put them
    prefixes = suspects.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    survivors = prefixes.join(failing, same & (F.col("before").bitwiseAND(F.col("fails")) != 0), "left_anti")
    nexts = survivors.withColumn("next", F.explode(F.array(*[F.lit(1 << i) for i in range(len(names))])))
    removed = nexts.join(failing, same & (F.col("next").bitwiseAND(F.col("fails")) != 0), "left_semi")
    return removed.groupBy("part", "before", "next").agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))


def audited_orders(documents: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, for each language (``part``; null: empty).

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that fail its filter
    but went earlier, ``unique_fails`` those that fail no other filter. ``good_lost`` and ``toxic_lost`` are
    removed documents with these labels. ``shapley`` sums what the filter removes over all orders.
    """
    failing = failing_ids(documents)
    marks = labels.groupBy("doc_id").agg(*[
        F.coalesce(F.max(F.when(F.col(column) == 1, 1)), F.lit(0)).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))])
    parts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"))
    marked = parts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    removed = removals(marked, failing, names).checkpoint()

    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = (parts.groupBy("part").agg(F.count("*").alias("total")).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("next", F.expr(f"shiftleft(1, instr('{names}', substr(filter_order, step, 1)) - 1)"))
             .withColumn("before", sum(F.when(F.expr(f"instr(filter_order, '{name}') < step"), 1 << i).otherwise(0)
                                       for i, name in enumerate(names))))
    alone = removed.where(F.col("before") + F.col("next") == 2 ** len(names) - 1).select("part", "next", F.col("removed").alias("unique_fails"))
    failed = removed.where("before = 0").select("part", "next", F.col("removed").alias("failed"))
    counts = (steps.join(removed, ["part", "before", "next"], "left").join(alone, ["part", "next"], "left")
              .join(failed, ["part", "next"], "left").fillna(0))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return counts.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "next")).alias("shapley"))
