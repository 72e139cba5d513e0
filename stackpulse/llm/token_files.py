"""Token ids as binary training files.

Documents are tokenized in ascending ``doc_id`` order and written as *shards*: one file
holds the concatenated ids of a run of documents, as 16- or 32-bit integers, with the
document boundaries beside them as an Elias-Fano sequence (`elias_fano`). A training job
can map the id array and find any document by select, without a table of 64-bit offsets.

Layout of a shard, little-endian::

    header   magic "TOKSHARD", place (partition, number in partition), documents without an
             id, ids, bytes per id, smallest document id, bytes of the two sequences below
    doc ids  Elias-Fano: how far each document's id is above the smallest, ascending;
             documents without an id come first and count as the smallest
    bounds   Elias-Fano: where each document ends in this shard's id array
    ids      the id array

Shards are written through Spark's file writer, one file each, so a lost task leaves no
half-written file and any file system that Spark can reach will do. The writer adds one
line-feed byte at the end of a file; the header's lengths leave it out.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackpulse.llm.chunks import joined_ids
from stackpulse.llm.corpus import id_and_text, slices, text_key
from stackpulse.llm.elias_fano import EliasFano

MAGIC = b"TOKSHARD"
HEADER = struct.Struct("<8sIIQQIqQQ")
#: Ids of a shard after which the next document starts a new one.
SHARD_IDS = 4_000_000


@dataclass
class Shard:
    """One file: the ids of a run of documents."""

    place: tuple[int, int]
    doc_ids: np.ndarray
    without_id: int
    ends: EliasFano
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        known = self.doc_ids[self.without_id :]
        least = int(known[0]) if len(known) else 0
        above = np.where(np.arange(len(self.doc_ids)) < self.without_id, 0, self.doc_ids.astype(np.uint64) - np.uint64(least % (1 << 64)))
        parts = EliasFano.encode(above).to_bytes(), self.ends.to_bytes()
        head = HEADER.pack(MAGIC, *self.place, self.without_id, len(self.ids), self.ids.itemsize, least, *map(len, parts))
        return b"".join([head, *parts, self.ids.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        magic, part, number, without_id, n, width, least, names, bounds = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size + names
        doc_ids = EliasFano.from_bytes(data[HEADER.size : at]).values() + np.int64(least)
        ids = np.frombuffer(data, f"<u{width}", n, at + bounds)
        return cls((part, number), doc_ids, without_id, EliasFano.from_bytes(data[at : at + bounds]), ids)

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document of the shard."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def shard_counts(head: bytes) -> tuple[int, int, int]:
    """Place and number of ids, from the first bytes of a shard."""
    _, part, number, _, ids, *_ = HEADER.unpack_from(head)
    return part, number, ids


class Slots(dict):
    """Ids by word. A word asked for the first time gets an empty slot, to be filled later."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytearray:
        self.new.append(word)
        slot = self[word] = bytearray()
        return slot


class WordEncoder:
    """Ids of whole texts by a byte-level tokenizer, as little-endian unsigned 32-bit integers.

    Such a tokenizer cuts a text into units (words with the space before them, numbers, runs
    of marks) and splits each unit apart from the others. So the ids of a text are those of
    its space-separated chunks, and a chunk seen before costs one look-up. New chunks of
    plain units go straight to the tokenizer's model, which takes a quarter of the time of
    letting the tokenizer find the units. Texts with other chunks (several spaces in a row,
    special tokens) are encoded whole.

    keep: chunks remembered at most. Beyond that the half seen last is forgotten, as common
    words come early; this costs time but never changes a result.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
    MARKS = r"!-&(-/:-@\[-`{-~"  # an apostrophe can begin a unit inside a word
    UNIT = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\n")
    PLAIN = re.compile(f" ?[{LETTERS}0-9{MARKS}]+(?:\n[{LETTERS}0-9{MARKS}]+)*")

    def __init__(self, tokenizer, special: list[str], keep: int = 550_000) -> None:
        self.tokenizer, self.special, self.keep = tokenizer, special, keep
        self.first, self.rest = Slots(), Slots()
        # The model sees every byte as a character of its own; the tokenizer says which.
        plain = re.findall(f"[ \n0-9{self.LETTERS}{self.MARKS}]", "".join(map(chr, range(0x250))))
        units = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain}
        tokenize, space = tokenizer.model.tokenize, units[ord(" ")]

        @lru_cache(1 << 15)
        def unit_ids(unit: str) -> bytes:
            # Of the ASCII characters in words, only the space has another name.
            named = unit.replace(" ", space) if unit.isascii() and unit != "\n" else unit.translate(units)
            return array("I", [token.id for token in tokenize(named)]).tobytes()

        self.unit_ids = unit_ids

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _fill(self, slots: Slots, lead: str) -> None:
        """Encode the new chunks; those that can't stand alone keep their empty slot."""
        other = []
        for chunk in slots.new:
            if chunk.isascii() and chunk.isalpha():
                slots[chunk][:] = self.unit_ids(lead + chunk)
            elif self.PLAIN.fullmatch(chunk):
                slots[chunk][:] = b"".join(map(self.unit_ids, self.UNIT.findall(lead + chunk)))
            elif chunk and chunk == chunk.strip():
                other.append(chunk)
        for chunk, ids in zip(other, joined_ids(self._whole([lead + chunk for chunk in other]))):
            slots[chunk][:] = ids
        slots.new = []

    def __call__(self, texts: list[str]) -> list[bytes]:
        for slots in (self.first, self.rest):
            if len(slots) > self.keep:
                for chunk in list(slots)[self.keep // 2 :]:
                    del slots[chunk]
        ids = []
        for text in texts:
            if any(token in text for token in self.special):
                ids.append([b""])
                continue
            head, space, tail = text.partition(" ")
            ids.append([self.first[head], *map(self.rest.__getitem__, tail.split(" ") if space else ())])
        self._fill(self.first, "")
        self._fill(self.rest, " ")
        whole = [i for i, slots in enumerate(ids) if not all(slots)]
        out = [b"".join(slots) for slots in ids]
        for i, found in zip(whole, joined_ids(self._whole([texts[i] for i in whole]))):
            out[i] = found
        return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """Ids of whole texts by a ``tokenizers`` file's content, without special tokens.

    A Python worker keeps its encoder, with the words it has learned, between tasks.
    Byte-level tokenizers without a normalizer are applied word by word; for all others each
    text is encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    special = [t["content"] for t in spec.get("added_tokens") or []]
    units = spec.get("pre_tokenizer") or {}
    splits = units.get("type") == "ByteLevel" and units.get("use_regex", True) and not units.get("add_prefix_space") and not spec.get("normalizer")

    def encode_many(texts: list[str]) -> list[bytes]:
        return joined_ids([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    return WordEncoder(tokenizer, special) if splits else encode_many


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Write the token shards of ``docs`` to the new folder ``path``.

    Each document's ids are followed by ``end_id``. Null texts count as empty.
    Documents without an id come first; rows with the same id are ordered by a hash of
    their text. A task holds one shard, or one document where that is longer.
    """
    size = max([end_id, *json.loads(tokenizer_json)["model"]["vocab"].values()])
    special = [t["id"] for t in json.loads(tokenizer_json).get("added_tokens") or []]
    width = 2 if max([size, *special]) < 1 << 16 else 4
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        arrays: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            known = np.array([i or 0 for i in doc_ids], dtype=np.int64)
            ends = EliasFano.encode(np.cumsum([len(a) for a in arrays]))
            made = Shard((part, number), known, sum(i is None for i in doc_ids), ends, np.concatenate(arrays))
            return pa.RecordBatch.from_arrays([pa.array([made.to_bytes()], pa.binary())], ["shard"])

        held = 0
        for ids, texts in slices(batches):
            for doc_id, data in zip(ids, encode(texts)):
                doc_ids.append(doc_id)
                arrays.append(np.frombuffer(data + end, "<u4").astype(f"<u{width}"))
                held += len(arrays[-1])
                if held >= shard_ids:
                    yield shard()
                    doc_ids, arrays, held, number = [], [], 0, number + 1
        if doc_ids:
            yield shard()

    rows = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", text_key("text"))
    shards = rows.mapInArrow(run, "shard binary").select(F.col("shard").cast("string"))
    shards.write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the token shards under ``path``.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end
    id) and ``ids_crc32`` (unsigned CRC-32 of its ids as little-endian unsigned 32-bit
    integers). No shards give no rows.
    """
    files = spark.read.format("binaryFile").load(path)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shard_counts(head) for head in batch.column(0).to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "number", "ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = Shard.from_bytes(data.as_py())
                ends = shard.ends.values()
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                empty = np.arange(len(ends)) < shard.without_id
                columns = [np.full(len(ends), p) for p in shard.place]
                columns += [pa.array(shard.doc_ids, pa.int64(), mask=empty), starts, ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "number", "doc_id", "at", "n_tokens", "ids_crc32"])

    counts = files.select(F.substring("content", 1, HEADER.size)).mapInArrow(heads, "part long, number long, ids long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file goes through this window, not one per document.
    bases = counts.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    rows = files.select("content").mapInArrow(documents, "part long, number long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(bases, ["part", "number"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
