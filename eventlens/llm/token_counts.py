"""Token counts of whole texts under a public tokenizer."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import byte_slices

PIECE_CHARS = 2000
#: A space between two letters or digits: beside other characters, normalisation may add or take spaces.
SAFE_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


@cache
def encoder(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether a text may be cut at single spaces.

    In a ``.model`` file the space belongs to the word behind it and is put before every text, so the
    parts on both sides of a space between letters keep their tokens, unless a piece has a space within.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        whole = len(model.encode("a b")) == 2 * len(model.encode("a")) == 2 * len(model.encode("b"))
        return (lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)],
                whole and not any("▁" in piece.lstrip("▁") for piece in pieces))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)], False


def pieces(text: str, size: int) -> Iterator[str]:
    """The parts of a text between safe cuts at least ``size`` characters apart."""
    begin = 0
    while len(text) - begin > size and (cut := SAFE_CUT.search(text, begin + size)):
        yield text[begin:cut.start()]
        begin = cut.end()
    yield text[begin:]


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text, without added special tokens; null counts as empty.

    ``tokenizer`` is the path of a ``.model`` or ``.json`` file that every executor can read.  Batches are
    encoded by bytes, not by rows, and only lengths leave the function.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, can_cut = encoder(tokenizer)
        for batch in batches:
            out = [np.zeros(0, np.int64)]
            for _, texts in byte_slices(batch):
                parts, begins = [], []
                for value in texts.to_pylist():
                    begins.append(len(parts))
                    parts.extend(pieces(value, PIECE_CHARS) if can_cut else [value])
                out.append(np.add.reduceat(np.array(encode(parts), np.int64), begins))
            yield pa.array(np.concatenate(out), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    Null and empty texts have no bytes and no tokens.  Repeated rows stay repeated.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          n_tokens(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
