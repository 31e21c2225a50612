"""Near-duplicate lines across documents, in Spark expressions only.

A line's shingles are the five characters from every place in it; a shorter line is one shingle.  One 64-bit
hash per shingle and three MinHash values gives values of 21 bits, and lines that agree in all five of a band are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.grouping import shared_buckets, verified_components
from eventlens.session import free_unused_shuffles

SHINGLE = 5
#: Pieces of a line in which 60 shingles start, as finding a place in a text takes time for all characters before it.
PIECES = r"(?s)(?=(.{5,64}|^.{1,4}\z)).{1,60}"
SIMILARITY = 0.8
#: Lines of similarity 0.8 share one of the bands with probability 0.99, those of similarity 0.1 in one case of 8,000.
BANDS, ROWS = 12, 5
FIELDS, FIELD_BITS = 3, 21
#: Lines of a crowded bucket that are compared with as many others in one block.
PART = 600


def line_id(line: Column) -> Column:
    """A 64-bit hash of the line without white space around it; null for a blank line."""
    bare = F.btrim(line)
    return F.when(bare != "", F.xxhash64(bare))


def pieces(line: Column) -> Column:
    return F.regexp_extract_all(F.btrim(line), F.lit(PIECES), F.lit(1))


def places(piece: Column) -> Column:
    """Where the shingles of a piece start, from 1."""
    return F.sequence(F.lit(1), F.greatest(F.char_length(piece) - (SHINGLE - 1), F.lit(1)))


def shingle_hashes(line: Column) -> Column:
    """The distinct shingles of a line as hashes."""
    of_piece = lambda piece: F.transform(places(piece), lambda i: F.xxhash64(F.substring(piece, i, F.lit(SHINGLE))))
    return F.array_distinct(F.flatten(F.transform(pieces(line), of_piece)))


def line_bands(lines: DataFrame) -> DataFrame:
    """Per distinct line that isn't blank: the smallest ``doc_id`` that has it and its bands."""
    once = lines.groupBy("line_id").agg(F.min("doc_id").alias("doc"), F.min(F.btrim("line")).alias("line"))
    each = once.select("line_id", "doc", F.explode(pieces(F.col("line"))).alias("piece"))
    each = each.select("line_id", "doc", "piece", F.explode(places(F.col("piece"))).alias("i"))
    each = each.select("line_id", "doc", F.xxhash64(F.substring("piece", F.col("i"), F.lit(SHINGLE))).alias("h"))
    n = BANDS * ROWS
    hashed = each.select("line_id", "doc", *[F.xxhash64("h", F.lit(k)).alias(f"h{k}") for k in range(n // FIELDS)])
    field = lambda k: F.shiftrightunsigned(f"h{k // FIELDS}", FIELD_BITS * (k % FIELDS)).bitwiseAND((1 << FIELD_BITS) - 1)
    least = hashed.groupBy("line_id").agg(F.min("doc").alias("doc"), *[F.min(field(k)).alias(f"m{k}") for k in range(n)])
    bands = [F.xxhash64(F.lit(band), *[f"m{k}" for k in range(band * ROWS, (band + 1) * ROWS)]) for band in range(BANDS)]
    return least.select("line_id", "doc", F.array(*bands).alias("bands"))


def may_match(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The rows whose hash ``name`` is wanted and few others, to use before an exact join.

    The leading 23 bits of the wanted hashes are marked in a table of at most 131,072 numbers, small enough for
    every task however many there are.
    """
    word, bit = F.shiftrightunsigned(name, 47), F.shiftrightunsigned(name, 41).bitwiseAND(63).cast("int")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("marks"))
    return rows.join(F.broadcast(marks), word == F.col("word")).where(F.getbit("marks", bit) == 1).drop("word", "marks")


def similar(one: Column, other: Column) -> Column:
    """Whether two arrays of distinct shingles have a Jaccard similarity of at least ``SIMILARITY``."""
    return F.size(F.array_intersect(one, other)) * (1 + SIMILARITY) >= SIMILARITY * (F.size(one) + F.size(other)) - 1e-9


def parity_marks(shingles: Column) -> Column:
    """256 bits, each the parity of the shingles that fall on it.

    Two lines differ in at least as many shingles as their marks differ in bits, which rules out most pairs
    without comparing their shingles.
    """
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63).cast("int"))
    of_word = lambda word: lambda marks, h: F.when(F.shiftrightunsigned(h, 6).bitwiseAND(3) == word, marks.bitwiseXOR(bit(h))).otherwise(marks)
    return F.array(*[F.aggregate(shingles, F.lit(0).cast("bigint"), of_word(word)) for word in range(4)])


def may_be_similar(one: Column, other: Column) -> Column:
    """False for members whose marks differ too much for a similarity of ``SIMILARITY``."""
    apart = sum(F.bit_count(one["marks"][word].bitwiseXOR(other["marks"][word])) for word in range(4))
    return apart * (1 + SIMILARITY) <= (1 - SIMILARITY) * (F.size(one["shingles"]) + F.size(other["shingles"])) + 1e-9


def merged_labels(members: Column) -> Column:
    """The label of every member of a block once all similar members are joined.

    Members (``component``, ``marks``, ``shingles``) start with their component as label.  Each in turn is
    compared with those before it whose label it has not met, and all labels it meets become the smallest.
    """
    def join_in(labels: Column, i: Column) -> Column:
        one = F.get(members, i)

        def meet(met: Column, j: Column) -> Column:
            other, label = F.get(members, j), F.get(labels, j)
            new = ~F.array_contains(met, label) & may_be_similar(one, other) & similar(one["shingles"], other["shingles"])
            return F.when(new, F.array_append(met, label)).otherwise(met)

        met = F.aggregate(F.sequence(F.lit(0), i), F.array(F.get(labels, i)), meet)
        return F.transform(F.array(met), lambda met: F.when(F.size(met) == 1, labels).otherwise(F.transform(
            labels, lambda label: F.when(F.array_contains(met, label), F.array_min(met)).otherwise(label))))[0]

    return F.aggregate(F.sequence(F.lit(0), F.size(members) - 1), members["component"], join_in)


def line_groups(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Components of distinct lines linked at Jaccard similarity 0.8 or more (``node``, ``component``)."""
    buckets = distinct.select(F.col("line_id").alias("node"), "doc", F.explode("bands").alias("bucket"))
    # most buckets hold one line, so their hashes alone are counted first
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket").checkpoint()
    free_unused_shuffles(lines.sparkSession)
    members = shared_buckets(may_match(buckets, shared, "bucket"))
    free_unused_shuffles(lines.sparkSession)
    wanted = members.select(F.col("node").alias("line_id"), F.col("doc").alias("doc_id")).distinct()
    # shingles take eight times the room of their line, so they are made where they are compared
    texts = (may_match(lines, wanted, "line_id").join(wanted, ["line_id", "doc_id"])
             .select(F.col("line_id").alias("node"), "line").dropDuplicates(["node"]).checkpoint())

    def verify(pairs: DataFrame) -> DataFrame:
        free_unused_shuffles(pairs.sparkSession)
        side = lambda name: texts.select(F.col("node").alias(name), F.col("line").alias(f"of_{name}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        both = both.select("a", "b", *[shingle_hashes(F.col(f"of_{name}")).alias(f"of_{name}") for name in "ab"])
        return both.where(similar(F.col("of_a"), F.col("of_b"))).select("a", "b")

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        filled = blocks.join(texts, "node").groupBy("block").agg(F.collect_list(F.struct("component", "line")).alias("members"))
        filled = filled.select(F.transform("members", lambda m: F.struct(
            m["component"].alias("component"), shingle_hashes(m["line"]).alias("shingles"))).alias("members"))
        filled = filled.select(F.transform("members", lambda m: F.struct(
            m["component"].alias("component"), parity_marks(m["shingles"]).alias("marks"), m["shingles"].alias("shingles"))).alias("members"))
        merged = filled.select(F.explode(F.arrays_zip(F.col("members.component").alias("a"), merged_labels(F.col("members")).alias("b"))).alias("link"))
        return merged.select("link.*").where("a != b").distinct()

    return verified_components(members, verify, verify_blocks, PART)


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """Every document with the lines it keeps: all columns of ``docs``, ``text`` replaced, and two counts.

    Of equal and similar lines over all documents one stays: the line of the smallest ``doc_id``, at its first
    place there.  ``n_lines`` counts a document's lines and ``n_dropped`` those taken out.  Blank lines stay.  A
    null text stays null, a document without an id keeps all its lines, and rows that repeat an id are changed
    alike.  A text may become empty.
    """
    lines = (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line_id", line_id(F.col("line"))))
    filled = lines.where("line_id IS NOT NULL")
    free_unused_shuffles(docs.sparkSession)
    distinct = line_bands(filled).checkpoint()
    groups = line_groups(filled, distinct)
    free_unused_shuffles(docs.sparkSession)
    winners = (distinct.select("line_id", "doc").join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
               .groupBy(F.coalesce("component", "line_id").alias("component"))
               .agg(F.min(F.struct("doc", "line_id")).alias("first")).select("first.doc", "first.line_id"))
    kept = (filled.select("doc_id", "place", "line_id").join(winners.withColumnRenamed("doc", "doc_id"), ["line_id", "doc_id"])
            .groupBy("doc_id", "line_id").agg(F.min("place").alias("place")).select("doc_id", "place")
            .union(lines.where("line_id IS NULL").select("doc_id", "place").distinct()))
    places = kept.groupBy(F.col("doc_id").alias("kept_id")).agg(F.array_sort(F.collect_list("place")).alias("kept_places"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    # split after the join, which would otherwise move every text twice
    joined = rows.join(places, F.col("row_id") == F.col("kept_id"), "left").withColumn("parts", F.split("row.text", "\n"))
    kept = F.transform(F.coalesce("kept_places", F.array().cast("array<int>")), lambda i: F.get("parts", i))
    same = F.col("row_id").isNull() | F.col("parts").isNull()
    n_lines = F.when(F.col("parts").isNull(), 0).otherwise(F.size("parts"))
    text = F.when(same, F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.cast("bigint").alias("n_lines"), F.when(same, 0).otherwise(n_lines - F.size(kept)).cast("bigint").alias("n_dropped"))
