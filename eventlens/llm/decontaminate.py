"""Passages of benchmark items in training documents, found by a positional inverted index.

The index has the positions of every query term in every text.  For each window of an item its two rarest
terms are looked up; their positions, less their offsets, tell where the item would begin.  Where both agree
the lists of the other terms are intersected, and runs of a window's length or more are exact occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import byte_slices, mix, word_hashes
from eventlens.llm.id_filter import is_marked, leading_bits, may_match
from eventlens.session import shared_dir

WINDOW = 10


def item_words(items: DataFrame) -> DataFrame:
    """Distinct item texts as word hashes: ``item`` (a hash of the text) and ``words``."""

    @F.arrow_udf("array<bigint>")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([word_hashes(texts.slice(k, 1))[0].view(np.int64) for _, texts in byte_slices(batch)
                            for k in range(len(texts))], pa.list_(pa.int64()))

    texts = items.select("text").where("text IS NOT NULL").distinct()
    return texts.select(F.xxhash64("text").alias("item"), words(F.col("text")).alias("words")).where(F.size("words") > 0)


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Write the index of all documents to shared storage and read it back.

    A posting has ``key`` (a hash of the text), ``term`` and its ``places``.  Each document also has a row
    without a term, with its ``doc_id`` and ``n_words``.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(leading_bits(items.select(F.explode("words").alias("hash"))))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_slices(batch.column("text")):
                rows = batch.slice(first, len(texts))
                words, begins = word_hashes(texts)
                counts, none = np.diff(begins), pa.nulls(len(texts), pa.int64())
                yield pa.record_batch([rows.column("doc_id"), rows.column("key"), none, pa.nulls(len(texts), pa.list_(pa.int32())),
                                       pa.array(counts)], names)
                at = np.flatnonzero(is_marked(words, wanted.value))
                owner = np.repeat(np.arange(len(texts)), counts)[at]
                codes, _ = pd.factorize(words[at] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
                order = np.argsort(codes, kind="stable")
                heads = np.flatnonzero(np.diff(codes[order], prepend=-1))
                places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)), pa.int32()),
                                                  pa.array((at - begins[owner])[order], pa.int32()))
                lead = order[heads]
                none = pa.nulls(len(lead), pa.int64())
                yield pa.record_batch([none, rows.column("key").take(pa.array(owner[lead])), pa.array(words[at[lead]].view(np.int64)),
                                       places, none], names)

    names = ["doc_id", "key", "term", "places", "n_words"]
    folder = shared_dir(docs.sparkSession, "positional-index")
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("key"), "text")
     .mapInArrow(postings, "doc_id bigint, key bigint, term bigint, places array<int>, n_words bigint").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def rarest_terms(items: DataFrame, postings: DataFrame) -> DataFrame:
    """For every window that can occur, its two rarest terms and their offsets in the item (``length``)."""
    counts = postings.groupBy("term").agg(F.sum(F.size("places")).alias("n"))
    terms = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term"))
    terms = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, WINDOW - 1)
    windows = terms.withColumn("rarest", F.array_sort(F.collect_list(F.struct("n", "offset", "term")).over(ahead)))
    starts = (F.col("offset") == 0) | (F.col("offset") <= F.col("length") - WINDOW)
    return (windows.where(starts & (F.col("rarest")[0]["n"] > 0)).select("item", "length", F.explode(F.slice("rarest", 1, 2)).alias("r"))
            .select("item", "length", "r.offset", "r.term").distinct())


def possible_beginnings(items: DataFrame, postings: DataFrame) -> DataFrame:
    """Where an item may begin in a text (``key``, ``item``, ``begin``): two of its rare terms are in place."""
    rare = rarest_terms(items, postings).checkpoint()
    found = postings.where(may_match(F.col("term"), rare.select(F.col("term").alias("hash")))).join(rare, "term")
    found = found.select("key", "item", "length", "offset", F.explode("places").alias("place"))
    return (found.groupBy("key", "item", "length", (F.col("place") - F.col("offset")).alias("begin"))
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).where("first < last OR length = 1")
            .select("key", "item", "begin"))


def occurrences(terms: list, begins: list) -> tuple[int, list[int]]:
    """Words hit in one text and the items found, from its postings and the places where items may begin."""
    last = max(place for _, places in terms for place in places)
    words = np.zeros(last + 1, np.int64)
    for term, places in terms:
        words[places] = term
    hit, found = np.zeros(last + 2, np.int64), set()
    for item, begin, wanted in begins:
        low, high = max(begin, 0), min(begin + len(wanted), last + 1)
        same = np.concatenate([[False], words[low:high] == np.asarray(wanted)[low - begin:high - begin], [False]])
        edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        runs = edges[edges[:, 1] - edges[:, 0] >= min(WINDOW, len(wanted))]
        if len(runs):
            found.add(item)
            np.add.at(hit, low + runs[:, 0], 1)
            np.add.at(hit, low + runs[:, 1], -1)
    return int((np.cumsum(hit) > 0).sum()), sorted(found)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, the words inside a benchmark passage, and the items found.

    A passage is ten consecutive words of an item, or a shorter item as a whole; case and punctuation don't
    count.  Null texts have no words.  Rows with equal texts get equal results, whatever their ids.  ``items``
    has the distinct ids that aren't null; ``key`` is a hash of the text.
    """
    items = item_words(benchmark).checkpoint()
    index = build_index(docs, items)
    postings = index.where("term IS NOT NULL")
    begins = possible_beginnings(items, postings).checkpoint()
    # equal texts share a key, and keys are hashes already
    postings = postings.where(may_match(F.col("key"), begins.select(F.col("key").alias("hash"))))
    places = begins.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item", "begin", "words")).alias("begins"))
    # equal texts have equal postings, so one list per term is enough
    terms = (postings.join(begins.select("key").distinct(), "key", "left_semi").select("key", "term", "places").dropDuplicates(["key", "term"])
             .groupBy("key").agg(F.collect_list(F.struct("term", "places")).alias("terms")))

    @F.arrow_udf("n_hit bigint, found array<bigint>")
    def check(terms: pa.Array, begins: pa.Array) -> pa.Array:
        results = []
        for one, other in zip(terms, begins):
            hit, found = occurrences([(t["term"], t["places"]) for t in one.as_py()],
                                     [(b["item"], b["begin"], b["words"]) for b in other.as_py()])
            results.append({"n_hit": hit, "found": found})
        return pa.array(results, pa.struct([("n_hit", pa.int64()), ("found", pa.list_(pa.int64()))]))

    hits = terms.join(places, "key").select("key", check("terms", "begins").alias("hit")).where("hit.n_hit > 0").checkpoint()
    ids = benchmark.select(F.xxhash64("text").alias("item"), F.col("item_id").cast("string").alias("item_id"))
    named = (hits.select("key", F.explode("hit.found").alias("item")).join(ids, "item")
             .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = hits.select("key", "hit.n_hit").join(named, "key")
    return (index.where("term IS NULL").select("doc_id", "key", "n_words").join(found, "key", "left")
            .select("doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the items as a count and a digest of their ids."""
    found = contamination(docs, benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = contamination(docs, benchmark).where("n_hit > 0").select("key").distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_key"))
    return rows.join(found, F.col("row_key") == F.col("key"), "left_anti").select("row.*")
