"""Shared helpers: reading corpus tables and walking texts in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` (one Parquet file or folder) under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that other columns can't clash with a
    column an operator adds. A null text reads as the empty text."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def text_key(text: Column | str) -> Column:
    """A content key that, with ``doc_id``, tells apart rows that repeat an id."""
    return F.xxhash64(text)


def slices(batches: Iterator[pa.RecordBatch], chars: int = 1 << 20) -> Iterator[list[list]]:
    """Cut Arrow batches into column lists of about ``chars`` text characters.

    The last column holds the texts. A single text longer than ``chars`` makes a
    slice of its own, so memory follows the longest text, not the batch size.
    """
    for batch in batches:
        columns = batch.columns
        sizes = columns[-1]
        start = held = 0
        for i, n in enumerate(pc.binary_length(sizes).to_pylist()):
            if held and held + (n or 0) > chars:
                yield [c.slice(start, i - start).to_pylist() for c in columns]
                start, held = i, 0
            held += n or 0
        if start < len(sizes):
            yield [c.slice(start).to_pylist() for c in columns]


def let(name: str, value: str, use: str) -> str:
    """SQL for ``use``, in which ``name`` stands for ``value``. The value is computed once,
    however often ``use`` names it, inside the functions of arrays too."""
    return f"transform(array({value}), {name} -> {use})[0]"


def words_of(text: str) -> str:
    """SQL for the words of a text, in order: runs of other characters than ASCII white space."""
    return f"regexp_extract_all({text}, r'([^\\x20\\x09-\\x0D]+)', 1)"
