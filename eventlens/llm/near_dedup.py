"""Near-duplicate documents by DartMinHash over weighted word shingles.

Hashed darts fall on every element's region, as wide as its weight, at random ranks.  A document sees the
darts below a rank that leaves it about ``DARTS`` of them however long it is, and keeps the earliest per
coordinate.  Two documents agree in a coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventlens.llm.arrow_text import SLICE_BYTES, byte_slices, mix, word_hashes
from eventlens.llm.grouping import lowest_linked, shared_buckets, verified_components
from eventlens.llm.id_filter import may_match

SHINGLE = 5
SIMILARITY = 0.8
#: Documents of similarity 0.8 share one of the bands with probability 0.9996.
BANDS, ROWS = 20, 5
COORDINATES = BANDS * ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, the text of each, their weights, and a digest of each text's words.

    A weight is how often the shingle occurs.  Texts of fewer words have one shingle of all their words.
    """
    words, begins = word_hashes(texts)
    n = np.diff(begins)
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - begins[owner]
    digest = np.zeros(len(n), np.uint64)
    np.add.at(digest, owner, mix(words + mix(place.astype(np.uint64))))
    whole = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        end = len(words) - k
        inside = place[:end] + k < n[owner[:end]]
        whole[:end] += np.where(inside, words[k:] * np.uint64(2 * k + 0x9E3779B97F4A7C15), 0)
    first = (place == 0) | (place + SHINGLE <= n[owner])
    keys, owner = mix(whole[first]), owner[first]
    codes, _ = pd.factorize(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    at = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)) if len(codes) else codes
    return keys[at], owner[at], np.bincount(codes, minlength=len(at)), digest


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``COORDINATES`` hashes per text (``EMPTY`` without words), and the digests."""
    keys, owner, weights, digest = shingles(texts)
    best = np.full(len(texts) * COORDINATES, EMPTY)
    total = np.bincount(owner, weights, len(texts))
    # a region of integer weight is that many cells of width one, each with its own stream of darts
    cells = np.repeat(mix(keys), weights) + np.arange(weights.sum(), dtype=np.uint64) - np.repeat(
        (np.cumsum(weights) - weights).astype(np.uint64), weights)
    owners = np.repeat(owner, weights)
    low, high = np.zeros(len(texts)), DARTS / np.maximum(total, 1)
    while len(cells):
        seeds, of, rank, dart = cells, owners, np.zeros(len(cells)), 0
        while len(seeds):
            dart += 1
            h = mix(seeds + np.uint64(dart << 40))
            rank = rank - np.log(((h >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            seen = rank < high[of]
            seeds, of, rank, h = seeds[seen], of[seen], rank[seen], mix(h[seen])
            new = rank >= low[of]
            # ranks are positive, so their bits order like the numbers; the low bits tell darts apart
            packed = rank[new].view(np.uint64) & ~np.uint64(0xFFFFFF) | h[new] >> np.uint64(40)
            np.minimum.at(best, of[new] * COORDINATES + (h[new] % np.uint64(COORDINATES)).astype(np.int64), packed)
        # the few texts with a coordinate that no dart has hit look further
        short = (best.reshape(-1, COORDINATES) == EMPTY).any(axis=1)
        more = short[owners]
        cells, owners = cells[more], owners[more]
        low, high = np.where(short, high, low), np.where(short, high * 2, high)
    return best.reshape(-1, COORDINATES), digest


def band_hashes(text: Column) -> Column:
    """A struct of the words' ``digest`` and the hashes of all ``bands``; null for texts without words."""

    @F.arrow_udf("digest bigint, bands array<bigint>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [(np.zeros((0, BANDS), np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool))]
            for _, texts in byte_slices(batch):
                found, digest = signatures(texts)
                rows = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(texts), 0)
                for k in range(ROWS):
                    rows = mix(rows * np.uint64(31) + found[:, k * BANDS:(k + 1) * BANDS])
                out.append((rows, digest, (found == EMPTY).all(axis=1)))
            rows, digest, empty = map(np.concatenate, zip(*out))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(rows.ravel().view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array(digest.view(np.int64)), lists], ["digest", "bands"], mask=pa.array(empty))

    return bands(text)


def similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the shingles of each pair of texts; 0 for pairs without words."""
    out = [np.zeros(0)]
    for first, texts in byte_slices(ones, SLICE_BYTES // 4):
        sides = [shingles(texts), shingles(others.slice(first, len(texts)).fill_null(""))]
        owner = np.concatenate([side[1] for side in sides])
        codes, found = pd.factorize(np.concatenate([side[0] for side in sides]) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        weights = np.zeros((2, len(found)))
        split = len(sides[0][0])
        weights[0, codes[:split]], weights[1, codes[split:]] = sides[0][2], sides[1][2]
        pair = np.zeros(len(found), np.int64)
        pair[codes] = owner
        shared, joint = (np.bincount(pair, f(axis=0), len(texts)) for f in (weights.min, weights.max))
        out.append(shared / np.maximum(joint, 1))
    return pa.array(np.concatenate(out), pa.float64())


def links_within(block: pa.Table) -> pa.Table:
    """Links that connect the similar documents of one block (``node`` and ``text``) to their smallest node."""
    nodes = block.column("node").to_numpy()
    block = block.take(np.argsort(nodes))
    nodes, first = np.sort(nodes), 0
    parts = []
    for first, texts in byte_slices(block.column("text").combine_chunks()):
        keys, owner, weights, _ = shingles(texts)
        # an element of weight n is n elements, so shared weights add up to shared elements
        turns = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        parts.append((np.repeat(keys, weights) ^ mix(turns.astype(np.uint64)), np.repeat(owner + first, weights)))
    keys, owner = map(np.concatenate, zip(*parts))
    total = np.bincount(owner, minlength=len(nodes))
    codes, found = pd.factorize(keys)
    common = np.bincount(codes, minlength=len(found)) > 1
    codes, owner = codes[common[codes]], owner[common[codes]]
    order = np.argsort(codes, kind="stable")
    codes, owner = np.unique(codes[order], return_inverse=True)[1], owner[order]
    shared = np.zeros((len(nodes), len(nodes)), np.float32)
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        at = slice(*np.searchsorted(codes, [low, low + 4096]))
        present = np.zeros((len(nodes), 4096), np.float32)
        present[owner[at], codes[at] - low] = 1
        shared += present @ present.T
    linked = shared >= SIMILARITY * (total[:, None] + total[None] - shared)
    return pa.table({"a": nodes, "b": nodes[lowest_linked(linked)]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``component`` (smallest id in it) and ``kept``.

    Documents are linked at weighted Jaccard similarity 0.8 or more of their five-word shingles.  Texts of
    equal words are one class, represented by its smallest id, and only classes are compared.  Null texts and
    texts without words are linked with nothing.  Rows with a null id get no group and are kept; rows that
    repeat an id count as one document.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hashed = texts.select("doc_id", band_hashes(F.col("text")).alias("h")).select("doc_id", "h.digest", "h.bands").checkpoint()
    classes = hashed.where("bands IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node")).checkpoint()
    buckets = (hashed.join(classes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"])
               .select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).distinct())
    similarity = F.arrow_udf(similarities, DoubleType())

    def texts_of(nodes: DataFrame, name: str) -> DataFrame:
        """The texts of the given ids; nearly all others are left out before they are shuffled."""
        wanted = may_match(F.xxhash64("doc_id"), nodes.select(F.xxhash64(name).alias("hash")))
        return texts.where(wanted).select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts_of(pairs, "a"), "a").join(texts_of(pairs, "b"), "b")
        return both.where(similarity("text_a", "text_b") >= SIMILARITY).select("a", "b").distinct()

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        members = blocks.join(texts_of(blocks, "node"), "node").select("block", "node", F.col("text_node").alias("text"))
        return members.groupBy("block").applyInArrow(links_within, "a bigint, b bigint")

    groups = verified_components(shared_buckets(buckets), verify, verify_blocks)
    member = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = (hashed.join(member, "digest", "left").groupBy("doc_id").agg(F.min("component").alias("component"))
             .select("doc_id", F.coalesce("component", "doc_id").alias("component")))
    found = found.withColumn("kept", F.col("doc_id") == F.col("component"))
    missing = docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("bigint").alias("component"), F.lit(True).alias("kept"))
    return found.union(missing)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, with all its columns; of rows that repeat an id one stays."""
    groups = near_duplicates(docs).checkpoint()
    kept = groups.where("kept").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    rows = rows.join(kept, F.col("row_id").eqNullSafe(F.col("doc_id")), "left_semi")
    if docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").isEmpty():
        return rows.select("row.*")
    return rows.where("row_id IS NOT NULL").dropDuplicates(["row_id"]).union(rows.where("row_id IS NULL")).select("row.*")
