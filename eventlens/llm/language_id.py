"""Language identification by interpolated Kneser-Ney character models.

Letters fold into 63 classes (a-z, and 37 classes for all other letters), everything else into one
boundary, so a model of order four has at most 64 ** 4 keys per language whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import byte_slices, spans_sum

ORDER = 4
BITS = 6
UNKNOWN = "und"
#: Characters' worth of evidence that turn cross-entropies into the score.
EVIDENCE = 20
#: A text is rejected when its cross-entropy exceeds its language's own by this share and these deviations.
SLACK, DEVIATIONS = 0.35, 6


@cache
def letter_classes() -> np.ndarray:
    """The class of every code point: 0 for what is no letter."""
    classes = np.zeros(0x110000, np.int32)
    letters = np.flatnonzero(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000))
    classes[letters] = [27 + ord(chr(c).lower()[0]) % 37 for c in letters.tolist()]
    classes[97:123] = classes[65:91] = np.arange(1, 27)
    return classes


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams of all texts in order, where each text's begin (one entry more), and letters per text.

    A gram packs the classes of a character and the three before it; texts begin after a boundary.
    """
    pad = ORDER - 1
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join("\n" * pad + text for text in texts.to_pylist())
    codes = letter_classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    begins = np.concatenate([[0], np.cumsum(lengths + pad)])
    padding = np.zeros(len(codes), bool)
    for k in range(pad):
        padding[begins[:-1] + k] = True
    keep = padding | (codes > 0)
    keep[1:] |= codes[:-1] > 0
    letters = spans_sum(codes > 0, begins)
    codes, real = codes[keep], ~padding[keep]
    gram = codes.copy()
    for k in range(1, ORDER):
        gram[k:] |= codes[:-k] << (BITS * k)
    return gram[real], np.concatenate([[0], np.cumsum(keep & ~padding, dtype=np.int32)])[begins], letters


def gram_counts(docs: DataFrame) -> DataFrame:
    """Counts of every gram per language over all given rows (columns ``lang`` and ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            langs = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.int64)
            for first, texts in byte_slices(batch.column("text")):
                grams, begins, _ = character_grams(texts)
                owner = np.repeat(langs[first:first + len(texts)], np.diff(begins))
                codes, found = pd.factorize(grams | owner << (BITS * ORDER))
                keys, inverse = np.unique(np.concatenate([keys, found]), return_inverse=True)
                sums = np.bincount(inverse, np.concatenate([sums, np.bincount(codes, minlength=len(found))]),
                                   len(keys)).astype(np.int64)
        values = pa.array(list(names), pa.string())
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.record_batch({"lang": values.take(pa.array(part >> (BITS * ORDER))),
                                   "gram": pa.array(part & ((1 << BITS * ORDER) - 1)),
                                   "n": pa.array(sums[at:at + 100_000])})

    partial = docs.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys in a sorted array, 0 where a key is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class KneserNey:
    """One language's model: per order, sorted arrays of grams and contexts with their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            contexts, inverse = np.unique(grams >> BITS, return_inverse=True)
            ones, twos = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            self.levels.append((grams, counts, contexts, np.bincount(inverse, counts), np.bincount(inverse), discount))
            # below the top order a gram counts once for each different character seen before it
            grams, counts = np.unique(grams & ((1 << BITS * (order - 1)) - 1), return_counts=True)

    def log_probability(self, wanted: np.ndarray) -> np.ndarray:
        p = np.full(len(wanted), 1 / (1 << BITS))
        for order, (grams, counts, contexts, totals, kinds, discount) in enumerate(reversed(self.levels), 1):
            gram = wanted & ((1 << BITS * order) - 1)
            total = lookup(contexts, totals, gram >> BITS)
            seen = np.maximum(lookup(grams, counts, gram) - discount, 0)
            mixed = (seen + discount * lookup(contexts, kinds, gram >> BITS) * p) / np.maximum(total, 1)
            p = np.where(total > 0, mixed, p)
        return np.log(p)


class LanguageModels:
    """Models of all languages; log probabilities of known grams are kept in one sorted table."""

    def __init__(self, counts: pa.Table):
        langs = np.array(counts.column("lang").to_pylist(), object)
        grams, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
        self.names = sorted(set(langs.tolist()))
        self.models, self.limits = [], []
        self.known = np.unique(grams)
        for name in self.names:
            own = np.flatnonzero(langs == name)
            own = own[np.argsort(grams[own])]
            model = KneserNey(grams[own], n[own])
            surprise = -model.log_probability(grams[own])
            mean = np.average(surprise, weights=n[own])
            self.limits.append((mean * (1 + SLACK), DEVIATIONS * np.sqrt(np.average((surprise - mean) ** 2, weights=n[own]))))
            self.models.append(model)
        self.table = np.array([m.log_probability(self.known) for m in self.models]).reshape(len(self.names), len(self.known))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """One row per language, one column per gram."""
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        out = self.table[:, at]
        new = np.flatnonzero(self.known[at] != grams)
        if len(new):
            out[:, new] = [m.log_probability(grams[new]) for m in self.models]
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language (-1: none), score and whether the text is rejected."""
        grams, begins, letters = character_grams(texts)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.names or not len(grams):
            return best, score, np.ones(len(texts), bool)
        codes, found = pd.factorize(grams)
        n = np.maximum(np.diff(begins), 1)
        entropy = np.array([-spans_sum(row[codes], begins) / n for row in self.log_probabilities(found)])
        lowest = entropy.min(axis=0)
        some = letters > 0
        best[some] = entropy.argmin(axis=0)[some]
        score[some] = (1 / np.exp((lowest - entropy) * EVIDENCE).sum(axis=0))[some]
        mean, deviation = np.array(self.limits)[best].T
        return best, score, ~some | (lowest > mean + deviation / np.sqrt(n))


def train(docs: DataFrame) -> LanguageModels:
    """Fit on every row with a text and a ``lang``; other columns are not read."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return LanguageModels(gram_counts(labelled).toArrow())


def identify(text: Column, models: LanguageModels, spark) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    A null text or one without a letter gives ``und``, score 0, rejected.  Otherwise the language of lowest
    cross-entropy per character is named, also when the text is rejected as unlike every learned language.
    With nothing learned every text is ``und``.  Of equal languages the first by name wins.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*shared.value.names, UNKNOWN], pa.string())
        for batch in batches:
            parts = [shared.value.predict(texts) for _, texts in byte_slices(batch)]
            best, score, rejected = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, int),) * 3
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(best < 0, len(names) - 1, best), pa.int64())),
                 pa.array(score, pa.float64()), pa.array(rejected.astype(bool))], ["lang_pred", "score", "rejected"])

    return predict(text)


def predicted_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """One row per document: language and score, learned from the documents outside the held-out fold.

    The held-out fold has ``crc32(doc_id) % folds = 0``; a null id is never held out nor learned from.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    models = train(docs.where(fold != 0))
    guess = identify(F.col("text"), models, docs.sparkSession)
    return (docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", "guess.lang_pred", "guess.score", "guess.rejected"))


def recognised_documents(docs: DataFrame) -> DataFrame:
    """The documents whose text is like a learned language, with all their columns.

    Learned from all rows with a ``lang``; a missing ``lang`` is filled in.  Texts without letters go too.
    """
    guess = identify(F.col("text"), train(docs), docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), guess.alias("guess")).where("NOT guess.rejected")
    return rows.select(*[(F.coalesce("row.lang", "guess.lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])
