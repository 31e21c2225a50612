"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines.

Normalised vectors are projected on random directions and the projections cut into steps; vectors that fall
into the same steps in all projections of a table are compared exactly.  Pairs of a crowded bucket never
become rows: its vectors meet in blocks of bounded size, and only counts and connecting links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventlens.llm.arrow_text import mix
from eventlens.llm.grouping import components, lowest_linked, ordered_pairs

COSINE = 0.93
#: Vectors of cosine 0.93 meet in one of the tables with probability 0.97, nearer ones more often.
TABLES, PROJECTIONS, STEP = 24, 12, 2.0
#: Buckets of more vectors are crowded and cut into parts of about ``PART``; a block holds two of them.
CROWD, PART = 100, 500


@cache
def directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(size))
    return random.standard_normal((size, TABLES * PROJECTIONS)), random.uniform(0, STEP, TABLES * PROJECTIONS)


def rows_of(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components of the vectors as doubles (null: not a number), and where each vector begins."""
    begins = np.concatenate([[0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())])
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), begins


def table_hashes(vector: Column) -> Column:
    """The vector's bucket in every table; null for a vector that is null, zero or not finite throughout."""

    @F.arrow_udf("array<bigint>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, begins = rows_of(batch)
            sizes = np.diff(begins)
            out, valid = np.zeros((len(batch), TABLES), np.uint64), np.zeros(len(batch), bool)
            for size in set(sizes.tolist()) - {0}:
                at = np.flatnonzero(sizes == size)
                rows = values[begins[at][:, None] + np.arange(size)]
                top = np.abs(rows).max(axis=1)
                good = np.isfinite(top) & (top > 0)
                at, rows = at[good], rows[good] / top[good, None]
                lines, shifts = directions(size)
                steps = np.floor((rows / np.linalg.norm(rows, axis=1)[:, None] @ lines + shifts) / STEP).astype(np.int64)
                h = np.repeat(np.arange(TABLES, dtype=np.uint64)[None] + np.uint64(size << 8), len(at), 0)
                for k in range(PROJECTIONS):
                    h = mix(h + steps[:, k * TABLES:(k + 1) * TABLES].astype(np.uint64))
                out[at], valid[at] = h, True
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * TABLES),
                                           pa.array(out.ravel().view(np.int64)), mask=pa.array(~valid))

    return hashes(vector)


def cosines(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Cosine of each pair of vectors of equal size, in double precision."""
    (a, begins), (b, _) = rows_of(ones), rows_of(others)
    if not len(ones):
        return pa.array([], pa.float64())
    dot, aa, bb = (np.add.reduceat(x, begins[:-1]) for x in (a * b, a * a, b * b))
    return pa.array(dot / np.sqrt(aa) / np.sqrt(bb), pa.float64())


def links_within(block: pa.Table) -> pa.Table:
    """Per vector of a block: how many others it links to here (``n``), and the smallest it is connected to.

    A pair counts in one place only: in the smallest crowded bucket that it shares, between its two parts.
    """
    block = block.take(np.argsort(block.column("node").to_numpy()))
    nodes, part, bucket = (block.column(c).to_numpy() for c in ("node", "part", "bucket"))
    rows = rows_of(block.column("embedding").combine_chunks())[0].reshape(len(nodes), -1)
    size = np.sqrt((rows * rows).sum(axis=1))
    linked = rows @ rows.T / size[:, None] / size >= COSINE
    if not block.column("own")[0].as_py():
        linked &= part[:, None] != part
    crowds = block.column("crowds").combine_chunks()
    owner, values = np.repeat(np.arange(len(nodes)), crowds.value_lengths().to_numpy()), crowds.flatten().to_numpy()
    smaller = values < bucket[0]
    names, codes = np.unique(values[smaller], return_inverse=True)
    present = np.zeros((len(nodes), len(names)), np.float32)
    present[owner[smaller], codes] = 1
    linked &= present @ present.T == 0
    np.fill_diagonal(linked, False)
    n = linked @ block.column("size").to_numpy()
    return pa.table({"node": nodes, "n": n, "low": nodes[lowest_linked(linked)]})


def class_links(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between different vectors: counts (``node``, ``n``) to be summed, and pairs that connect them."""
    buckets = (classes.select("node", "label", F.explode("tables").alias("bucket"))
               .select("node", F.xxhash64("label", "bucket").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = buckets.join(shared, "bucket").checkpoint()
    crowded, few = buckets.where(F.col("members") > CROWD), buckets.where(F.col("members") <= CROWD).select("bucket", "node")
    crowds = crowded.groupBy("node").agg(F.collect_list("bucket").alias("crowds"))
    known = classes.select("node", "embedding", "size").join(crowds, "node", "left")

    pairs = ordered_pairs(few.withColumnRenamed("node", "a").join(few.withColumnRenamed("node", "b"), "bucket").where("a > b"))
    side = lambda name: known.select(*[F.col(c).alias(f"{c}_{name}") for c in ("embedding", "size", "crowds")], F.col("node").alias(name))
    links = (pairs.join(side("a"), "a").join(side("b"), "b").where("NOT coalesce(arrays_overlap(crowds_a, crowds_b), false)")
             .where(F.arrow_udf(cosines, DoubleType())("embedding_a", "embedding_b") >= COSINE)
             .select("a", "b", "size_a", "size_b").checkpoint())

    parts = F.ceil(F.col("members") / PART)
    placed = crowded.withColumn("part", F.pmod(F.xxhash64("node"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    blocks = placed.join(known, "node").select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "part",
        (F.col("part") == F.col("other")).alias("own"), "embedding", "size", "crowds")
    within = blocks.groupBy("bucket", "low", "high").applyInArrow(links_within, "node bigint, n bigint, low bigint").checkpoint()

    counts = links.select(F.col("a").alias("node"), F.col("size_b").alias("n")).union(links.select("b", "size_a")).union(within.select("node", "n"))
    return counts, links.select("a", "b").union(within.select("node", "low"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors (``vec_id``, ``embedding``, ``label``): one row per ``vec_id``.

    Vectors of one label are linked at cosine 0.93 or more.  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks it.  Vectors that are null,
    zero or hold null or non-finite parts, and those without a label, are linked with nothing.  Equal vectors
    are one class, so a thousand copies cost as much as one.  Of rows that repeat an id the vector with the
    smallest hash counts; rows with a null id are one vector without links.
    """
    only = vectors.groupBy("vec_id").agg(F.min_by(F.struct("label", "embedding"), F.xxhash64("label", "embedding")).alias("v"))
    hashed = only.select("vec_id", "v.label", "v.embedding").withColumn("tables", F.when(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull(), table_hashes(F.col("embedding")))).checkpoint()
    usable = hashed.where("tables IS NOT NULL")
    classes = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size"), F.min_by("tables", "vec_id").alias("tables")).checkpoint()
    counts, links = class_links(classes)
    linked = counts.groupBy("node").agg(F.sum("n").alias("n"))
    groups = (classes.join(linked, "node", "left").join(components(links), "node", "left")
              .select("label", "embedding", (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    found = usable.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = hashed.where("tables IS NULL").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
