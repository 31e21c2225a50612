"""Mixing sources to target weights by hash thresholds, without sorting the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Each level splits the boundary bucket of a source into 2 ** BITS; 4 levels reach single hashes of 48 bits.
BITS, LEVELS = 12, 4
WEIGHTS = (3, 1, 2)
MOST_BROADCAST = 10_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted from each source (columns ``source``, ``source_size``, ``weight``).

    The sources share ``share`` times all words by weight.  None gets over ``most`` times its own size; what
    it leaves is shared again by weight.  Sources fill up in order of capacity by weight, so running sums tell
    where filling stops.  This window runs over one row per source, not over documents.
    """
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    filled = (sizes.withColumn("room", most * F.col("source_size")).withColumn("level", level)
              .withColumn("full", F.col("level") * F.col("weight") >= F.col("room")))
    # the first source that isn't filled sets the level for itself and all behind it
    final = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    return filled.select("source", "source_size",
                         F.least("room", F.coalesce(final * F.col("weight"), F.col("room"))).alias("target"))


def rotating_weights(sizes: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def hash_thresholds(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the hash prefix below which documents add up to the wanted words.

    ``docs`` has ``source``, ``size`` and a uniform ``hash``; ``wanted`` has ``source`` and ``rest``.  Words
    are summed by source and hash bucket, and only the bucket in which the budget runs out is split again.
    """
    cut = wanted.select("source", "rest", F.lit(0).cast("bigint").alias("prefix"))
    for level in range(LEVELS):
        inside = docs if level == 0 else docs.join(
            cut.select(F.col("source").alias("cut_source"), F.col("prefix").alias("cut_prefix")),
            F.col("source").eqNullSafe(F.col("cut_source"))
            & (F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("cut_prefix")), "left_semi")
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("upto", upto).select(F.col("source").alias("s"), "bucket", "words", "upto")
        # the buckets that fit whole: the budget runs out in the one behind them
        fits = (cut.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("upto") <= F.col("rest")), "left")
                .groupBy("source", "rest", "prefix")
                .agg(F.coalesce(F.max("bucket") + 1, F.lit(0)).alias("next"), F.coalesce(F.max("upto"), F.lit(0)).alias("used")))
        cut = fits.select("source", (F.col("rest") - F.col("used")).alias("rest"),
                          (F.col("prefix") * (1 << BITS) + F.col("next")).alias("prefix")).checkpoint()
    return cut.select("source", F.col("prefix").alias("threshold"))


def sizes_and_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the words of the text as ``size``, and the hash that decides on the document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "source", size.alias("size"), document_hash().alias("hash"))


def document_hash() -> Column:
    return F.xxhash64("doc_id", F.xxhash64("text"))


def source_limits(sized: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source (``of``): its size, target, how often it is taken whole, and the hash threshold."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(rotating_weights(totals, weights), share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).checkpoint()
    wanted = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    thresholds = hash_thresholds(sized, wanted).withColumnRenamed("source", "of")
    limits = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).drop("source").checkpoint()
    # a few sources reach every task with the plan; more are joined as any other table
    return F.broadcast(limits) if limits.count() <= MOST_BROADCAST else limits


def copies(hash: Column) -> Column:
    """How often the mix takes a document, given its source's limits."""
    below = F.shiftrightunsigned(hash, 64 - BITS * LEVELS) < F.col("threshold")
    return (F.col("whole") + below.cast("int")).cast("int")


def mixed_words(docs: DataFrame) -> DataFrame:
    """One row per document with the words that the mix takes from it, repeats counted.

    Every source comes near its target; it is missed by no more than the text at the boundary.  A source whose
    target is above its size is taken whole first.  The same documents are chosen in every run, and a larger
    target only adds to them.  A null source is a source; null and empty texts have size 0.  Rows with equal
    id and text stand or fall together.
    """
    sized = sizes_and_hashes(docs).checkpoint()
    mixed = sized.join(source_limits(sized), F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("hash"))).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns and how often it takes them as ``copies``."""
    limits = source_limits(sizes_and_hashes(docs).checkpoint())
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("its_source"), document_hash().alias("its_hash"))
    mixed = rows.join(limits, F.col("its_source").eqNullSafe(F.col("of"))).withColumn("times", copies(F.col("its_hash")))
    return mixed.where("times > 0").select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copies"], F.col("times").alias("copies"))
