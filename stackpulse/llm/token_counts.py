"""Token counts of whole texts, without keeping the tokens.

Only texts go to the Python workers and only lengths come back. A worker regroups the texts
it receives into batches of about equal bytes, so that neither many short texts nor a few
long ones make a batch that is slow or large. A long text is split where the model can't
merge across, and the lengths of its parts add up to the length of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackpulse.llm.corpus import id_and_text
from stackpulse.llm.sentencepiece_tokens import MARK, parse_model

#: Bytes that one call of the tokenizer gets, and from which a text is split.
BATCH_BYTES = 1 << 18
#: A single space between two words. Where words are encoded apart, what follows it gives
#: the same tokens on its own, as the encoder puts one space before every text.
BETWEEN_WORDS = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")


def parts(text: str, size: int) -> Iterator[str]:
    """Cut a text at spaces between words into parts of ``size`` characters or a little more."""
    start = 0
    while space := BETWEEN_WORDS.search(text, start + size):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


class TokenCounter:
    """Numbers of tokens that a SentencePiece model's own library gives for texts."""

    def __init__(self, model_data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model_data)
        model = parse_model(model_data)
        self.splits = model.words_part and model.escape_spaces and model.dummy_prefix and not model.char_map

    def batches(self, texts: pa.Array, size: int) -> Iterator[tuple[list[int], list[str]]]:
        """Parts of the texts, and the place of each one's text, by ``size`` bytes or a little more."""
        rows, batch, held = [], [], 0
        for row, n_bytes in enumerate(pc.binary_length(texts).to_pylist()):
            text = texts[row].as_py()
            for part in parts(text, size) if self.splits and n_bytes > size else [text]:
                rows.append(row)
                batch.append(part)
                held += min(n_bytes, size)
                if held >= size:
                    yield rows, batch
                    rows, batch, held = [], [], 0
        if batch:
            yield rows, batch

    def __call__(self, texts: pa.Array, size: int = BATCH_BYTES) -> np.ndarray:
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows, batch in self.batches(texts, size):
            # Spark runs a task on each core, so a task encodes on one thread.
            np.add.at(counts, rows, [len(ids) for ids in self.processor.encode(batch, num_threads=1)])
        return counts


@lru_cache(maxsize=1)
def token_counter(model_data: bytes) -> TokenCounter:
    """The counter that a Python worker keeps between tasks."""
    return TokenCounter(model_data)


def n_tokens(text: Column, model_data: bytes) -> Column:
    """Number of tokens of each non-null text, as a long."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(model_data)
        for texts in batches:
            yield pa.array(counter(texts))

    return count(text)


def count_tokens(docs: DataFrame, model_data: bytes, limit: int) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).

    ``model_data`` is the content of a SentencePiece model file. No begin or end tokens are
    counted, and a special token's name inside a text counts as ordinary text. A null text
    counts as empty and has no tokens. Repeated rows each keep their row; other columns of
    ``docs`` are not read.
    """
    sized = id_and_text(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens(F.col("text"), model_data).alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
